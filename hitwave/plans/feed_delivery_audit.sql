-- Reference result of feed_delivery_audit, in DuckDB SQL over the input tables.
WITH docs AS (
    SELECT partition, "offset", "timestamp", value, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
    FROM track_messages
),
classified AS (
    SELECT *, CASE WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'invalid_json'
                   WHEN NOT (json_exists(doc, '$.track_id') AND json_exists(doc, '$.track_name') AND json_exists(doc, '$.artist_name')
                             AND json_exists(doc, '$.country') AND json_exists(doc, '$.popularity')) THEN 'missing_key'
                   WHEN json_type(doc, '$.popularity') IS NOT NULL AND json_type(doc, '$.popularity') NOT IN ('UBIGINT', 'BIGINT', 'NULL') THEN 'bad_type'
              END AS reason
    FROM docs
),
decoded AS (
    SELECT partition, "offset", "timestamp", value, reason, reason IS NULL AS valid,
           CASE WHEN reason IS NULL THEN json_extract_string(doc, '$.track_id') END AS track_id,
           CASE WHEN reason IS NULL THEN json_extract_string(doc, '$.track_name') END AS track_name,
           CASE WHEN reason IS NULL THEN json_extract_string(doc, '$.artist_name') END AS artist_name,
           CASE WHEN reason IS NULL THEN json_extract_string(doc, '$.country') END AS country,
           CASE WHEN reason IS NULL THEN CAST(json_extract_string(doc, '$.popularity') AS INTEGER) END AS popularity
    FROM classified
),
sent AS (SELECT CAST("timestamp" AS DATE) AS fetch_date, track_id, track_name, artist_name, country, popularity FROM decoded WHERE valid),
sent_rows AS (SELECT *, count(*) AS n FROM sent GROUP BY ALL),
stored AS (
    SELECT fetch_date, track_id, track_name, artist_name, country, popularity FROM raw_tracks
    WHERE fetch_date BETWEEN (SELECT min(fetch_date) FROM sent) AND (SELECT max(fetch_date) FROM sent)
),
delivered AS (
    SELECT r.fetch_date, r.country, coalesce(s.n, 0) AS n FROM stored r LEFT JOIN sent_rows s
    ON r.fetch_date = s.fetch_date AND r.track_id IS NOT DISTINCT FROM s.track_id AND r.track_name IS NOT DISTINCT FROM s.track_name
       AND r.artist_name IS NOT DISTINCT FROM s.artist_name AND r.country IS NOT DISTINCT FROM s.country AND r.popularity IS NOT DISTINCT FROM s.popularity
),
stray AS (
    SELECT s.* FROM sent_rows s LEFT JOIN (SELECT DISTINCT *, 1 AS found FROM stored) r
    ON r.fetch_date = s.fetch_date AND r.track_id IS NOT DISTINCT FROM s.track_id AND r.track_name IS NOT DISTINCT FROM s.track_name
       AND r.artist_name IS NOT DISTINCT FROM s.artist_name AND r.country IS NOT DISTINCT FROM s.country AND r.popularity IS NOT DISTINCT FROM s.popularity
    WHERE r.found IS NULL
),
parts AS (
    SELECT fetch_date, country, 1 AS is_row, n AS deliveries, 0 AS unmatched FROM delivered
    UNION ALL SELECT fetch_date, country, 0, NULL, n FROM stray
)
SELECT fetch_date, country, sum(is_row) AS n_rows, count(*) FILTER (deliveries = 0) AS n_undelivered,
       min(deliveries) AS min_deliveries, max(deliveries) AS max_deliveries, sum(unmatched) AS n_unmatched
FROM parts GROUP BY fetch_date, country
