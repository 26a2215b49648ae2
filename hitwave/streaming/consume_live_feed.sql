-- Reference result of consume_live_feed, in DuckDB SQL over the input tables.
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
)
SELECT partition, "offset", track_id, track_name, artist_name, country, popularity, "timestamp" AS received_at
FROM decoded WHERE valid
