-- Reference result of artist_collaborations, in DuckDB SQL over the input tables.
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
tracks AS (
    SELECT DISTINCT country, json_extract_string(item, '$.id') AS track_id, json_extract_string(item, '$.artists[*].name') AS artists
    FROM items WHERE json_extract_string(item, '$.id') IS NOT NULL AND json_type(item, '$.artists') = 'ARRAY'
),
names AS (SELECT row_number() OVER () AS k, country, track_id, artists FROM tracks),
artist AS (SELECT DISTINCT k, country, track_id, unnest(artists) AS name FROM names)
SELECT a.name AS artist_a, b.name AS artist_b, count(DISTINCT a.track_id) AS n_tracks, count(DISTINCT a.country) AS n_markets
FROM artist a JOIN artist b ON a.k = b.k AND a.name < b.name GROUP BY ALL
