-- Reference result of build_artist_stats_mart, in DuckDB SQL over the input tables.
WITH staging AS (
    SELECT track_id, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name,
           country, popularity,
           CASE WHEN duration_ms IS NOT NULL THEN CAST(sign(duration_ms) * ((2 * abs(duration_ms) + 600) // 1200) / 100.0 AS DECIMAL(8,2)) END AS duration_min,
           fetch_date
    FROM raw_tracks WHERE track_id IS NOT NULL
)
SELECT fetch_date, country, artist_name, CAST(count(DISTINCT track_id) AS BIGINT) AS nb_tracks_in_top50,
       CASE WHEN count(popularity) > 0 THEN CAST(((20 * sum(popularity) + count(popularity)) // (2 * count(popularity))) / 10.0 AS DECIMAL(4,1)) END AS avg_popularity
FROM staging GROUP BY fetch_date, country, artist_name
