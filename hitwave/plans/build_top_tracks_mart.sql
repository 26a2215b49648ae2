-- Reference result of build_top_tracks_mart, in DuckDB SQL over the input tables.
WITH staging AS (
    SELECT track_id, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name,
           country, popularity,
           CASE WHEN duration_ms IS NOT NULL THEN CAST(sign(duration_ms) * ((2 * abs(duration_ms) + 600) // 1200) / 100.0 AS DECIMAL(8,2)) END AS duration_min,
           fetch_date
    FROM raw_tracks WHERE track_id IS NOT NULL
),
top_tracks AS (
    SELECT fetch_date, country, track_name, artist_name, popularity, rank FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY fetch_date, country
                   ORDER BY popularity DESC NULLS FIRST, track_id ASC NULLS LAST) AS BIGINT) AS rank
        FROM staging) WHERE rank <= 10
)
SELECT * FROM top_tracks
