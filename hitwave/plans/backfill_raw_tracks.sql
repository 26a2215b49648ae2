-- Reference result of backfill_raw_tracks, in DuckDB SQL over the input tables.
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
scored AS (
    SELECT *, CAST(least(99, greatest(50, greatest(50, 95 - rank)
              + ((CAST('0x' || substring(md5(concat_ws('|', CAST((SELECT seed FROM params) AS VARCHAR), track_id, country, strftime(fetch_date, '%Y-%m-%d'))), 1, 8) AS BIGINT)) % 7 - 3))) AS INTEGER) AS popularity
    FROM ranked
),
checked AS (
    SELECT *, CASE WHEN length(track_id) > 100 THEN 'track_id'
                   WHEN length(track_name) > 300 THEN 'track_name'
                   WHEN length(artist_name) > 300 THEN 'artist_name'
                   WHEN length(album_name) > 300 THEN 'album_name'
                   WHEN length(country) > 10 THEN 'country' END AS problem
    FROM scored
),
refused AS (SELECT DISTINCT fetch_date, country FROM checked WHERE problem IS NOT NULL),
requested AS (
    SELECT DISTINCT fetch_date, country FROM search_responses WHERE TRUE
),
rebuilt AS (
    SELECT * FROM requested q WHERE NOT EXISTS (SELECT 1 FROM refused r WHERE r.fetch_date = q.fetch_date AND r.country = q.country)
)
SELECT track_id, track_name, artist_name, album_name, country, popularity, duration_ms, fetch_date FROM raw_tracks t
WHERE NOT EXISTS (SELECT 1 FROM rebuilt b WHERE b.fetch_date = t.fetch_date AND b.country = t.country)
UNION ALL
SELECT track_id, track_name, artist_name, album_name, country, popularity, duration_ms, fetch_date FROM checked c
WHERE EXISTS (SELECT 1 FROM rebuilt b WHERE b.fetch_date = c.fetch_date AND b.country = c.country)
