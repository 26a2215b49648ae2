-- Reference result of artist_timeline_global, in DuckDB SQL over the input tables.
WITH params AS (
    SELECT (SELECT max(fetch_date) FROM raw_tracks) AS as_of,
           'US' AS market,
           (SELECT artist_name FROM raw_tracks WHERE artist_name IS NOT NULL
            GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1) AS artist
)
SELECT fetch_date, country, CASE WHEN count(popularity) > 0 THEN CAST(((20 * sum(popularity) + count(popularity)) // (2 * count(popularity))) / 10.0 AS DECIMAL(4,1)) END AS avg_pop FROM raw_tracks
WHERE artist_name = (SELECT artist FROM params) GROUP BY fetch_date, country
