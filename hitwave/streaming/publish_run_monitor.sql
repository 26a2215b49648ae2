-- Reference result of publish_run_monitor, in DuckDB SQL over the input tables.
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
steps AS (
    SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (ORDER BY "timestamp") <= INTERVAL 2 MINUTE THEN 0 ELSE 1 END AS begins
    FROM decoded
),
numbered AS (SELECT *, sum(begins) OVER (ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS run FROM steps),
runs AS (
    SELECT run, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS n_messages,
           count(*) FILTER (WHERE NOT valid) AS n_rejected
    FROM numbered GROUP BY run
),
missing AS (
    SELECT r.run, count(*) AS n FROM runs r JOIN raw_tracks t ON t.fetch_date = CAST(r.started_at AS DATE)
    WHERE NOT EXISTS (
        SELECT 1 FROM numbered m WHERE m.run = r.run AND m.valid
          AND m.track_id IS NOT DISTINCT FROM t.track_id AND m.track_name IS NOT DISTINCT FROM t.track_name
          AND m.artist_name IS NOT DISTINCT FROM t.artist_name AND m.country IS NOT DISTINCT FROM t.country
          AND m.popularity IS NOT DISTINCT FROM t.popularity)
    GROUP BY r.run
)
SELECT started_at, ended_at, n_messages, n_rejected, coalesce(n, 0) AS n_missing FROM runs LEFT JOIN missing USING (run)
