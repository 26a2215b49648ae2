-- Reference result of search_flatten, in DuckDB SQL over the input tables.
WITH responses AS (
    SELECT DISTINCT response_id, country, fetch_date, query_idx, run_at, body FROM search_responses
),
docs AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM responses
),
classified AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'invalid_json'
                   WHEN json_type(doc) = 'OBJECT' AND json_exists(doc, '$.error') THEN 'api_error'
                   WHEN json_type(doc, '$.tracks') = 'OBJECT' AND json_type(doc, '$.tracks.items') = 'ARRAY' THEN 'ok'
                   ELSE 'no_items' END AS status
    FROM docs
),
hits AS (
    SELECT response_id, country, fetch_date, query_idx, run_at,
           unnest(range(CAST(json_array_length(doc, '$.tracks.items') AS BIGINT))) AS item_pos, doc
    FROM classified WHERE status = 'ok'
),
items AS (
    SELECT response_id, country, fetch_date, query_idx, run_at, CAST(item_pos AS INTEGER) AS item_pos,
           json_extract(doc, '$.tracks.items[' || item_pos || ']') AS item
    FROM hits
),
flat AS (
    SELECT response_id, country, fetch_date, query_idx, run_at, item_pos,
           json_extract_string(item, '$.id') AS track_id,
           CASE WHEN json_exists(item, '$.name') THEN json_extract_string(item, '$.name') ELSE 'Unknown' END AS track_name,
           CASE WHEN json_type(item, '$.artists') = 'ARRAY' AND json_array_length(item, '$.artists') > 0
                THEN json_extract_string(item, '$.artists[0].name') ELSE 'Unknown' END AS artist_name,
           CASE WHEN json_type(item, '$.album') = 'OBJECT' THEN json_extract_string(item, '$.album.name') ELSE 'Unknown' END AS album_name,
           CASE WHEN json_exists(item, '$.duration_ms') THEN CAST(json_extract_string(item, '$.duration_ms') AS INTEGER) ELSE 0 END AS duration_ms
    FROM items WHERE CAST(item AS VARCHAR) <> 'null'
)
SELECT * FROM flat
