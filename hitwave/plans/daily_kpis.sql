-- Reference result of daily_kpis, in DuckDB SQL over the input tables.
WITH params AS (
    SELECT (SELECT max(fetch_date) FROM raw_tracks) AS as_of,
           'US' AS market,
           (SELECT artist_name FROM raw_tracks WHERE artist_name IS NOT NULL
            GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1) AS artist
),
day AS (SELECT * FROM raw_tracks WHERE fetch_date = (SELECT as_of FROM params))
SELECT CAST(count(DISTINCT track_name) AS BIGINT) AS tracks, CAST(count(DISTINCT artist_name) AS BIGINT) AS artists,
       CAST(count(DISTINCT country) AS BIGINT) AS countries
FROM day
