-- Reference result of artist_market_debuts, in DuckDB SQL over the input tables.
WITH staging AS (
    SELECT track_id, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name, country, popularity, fetch_date
    FROM raw_tracks WHERE track_id IS NOT NULL
),
daily AS (
    SELECT fetch_date, country, artist_name, CASE WHEN count(popularity) > 0 THEN CAST(((20 * sum(popularity) + count(popularity)) // (2 * count(popularity))) / 10.0 AS DECIMAL(4,1)) END AS score
    FROM staging GROUP BY fetch_date, country, artist_name
)
SELECT artist_name, country, fetch_date AS debut_date, score AS debut_score FROM daily
QUALIFY row_number() OVER (PARTITION BY artist_name, country ORDER BY fetch_date) = 1
