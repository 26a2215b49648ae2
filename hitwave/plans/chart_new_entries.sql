-- Reference result of chart_new_entries, in DuckDB SQL over the input tables.
WITH staging AS (
    SELECT track_id, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name,
           country, popularity,
           CASE WHEN duration_ms IS NOT NULL THEN CAST(sign(duration_ms) * ((2 * abs(duration_ms) + 600) // 1200) / 100.0 AS DECIMAL(8,2)) END AS duration_min,
           fetch_date
    FROM raw_tracks WHERE track_id IS NOT NULL
)
SELECT t.fetch_date, t.country, t.track_id, t.track_name, t.artist_name, t.popularity
FROM staging t
WHERE EXISTS (SELECT 1 FROM staging p WHERE p.country = t.country AND p.fetch_date = t.fetch_date - INTERVAL 1 DAY)
  AND NOT EXISTS (SELECT 1 FROM staging y WHERE y.country = t.country AND y.track_id = t.track_id
                  AND y.fetch_date = t.fetch_date - INTERVAL 1 DAY)
