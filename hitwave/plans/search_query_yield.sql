-- Reference result of search_query_yield, in DuckDB SQL over the input tables.
WITH params AS (
    SELECT (SELECT max(fetch_date) FROM search_responses) AS as_of, 'US' AS market, 0 AS seed
),
responses AS (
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
),
latest AS (
    SELECT country, fetch_date, max(run_at) AS run_at FROM search_responses GROUP BY country, fetch_date
),
latest_hits AS (
    SELECT f.* FROM flat f JOIN latest l ON f.country = l.country AND f.fetch_date = l.fetch_date AND f.run_at = l.run_at
    WHERE f.item_pos < 10
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY country, fetch_date, track_id ORDER BY query_idx, item_pos, response_id) AS k
    FROM latest_hits
),
ranked AS (
    SELECT * FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY country, fetch_date ORDER BY query_idx, item_pos, response_id) - 1 AS INTEGER) AS rank
        FROM firsts WHERE k = 1) WHERE rank < 50
),
batch AS (
    SELECT DISTINCT r.response_id, r.country, r.fetch_date, r.query
    FROM search_responses r JOIN latest l ON r.country = l.country AND r.fetch_date = l.fetch_date AND r.run_at = l.run_at
),
found AS (SELECT b.country, b.fetch_date, b.query, h.track_id FROM latest_hits h JOIN batch b USING (response_id)),
alone AS (
    SELECT country, min(query) AS query FROM found WHERE track_id IS NOT NULL
    GROUP BY country, fetch_date, track_id HAVING count(DISTINCT query) = 1
),
charted AS (SELECT b.country, b.query FROM ranked k JOIN batch b USING (response_id))
SELECT country, query, count(*) AS n_calls,
       (SELECT count(*) FROM found f WHERE f.country = b.country AND f.query = b.query) AS n_hits,
       (SELECT count(*) FROM charted k WHERE k.country = b.country AND k.query = b.query) AS n_charted,
       (SELECT count(*) FROM alone a WHERE a.country = b.country AND a.query = b.query) AS n_exclusive
FROM batch b GROUP BY country, query
