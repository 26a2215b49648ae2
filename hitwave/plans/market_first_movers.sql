-- Reference result of market_first_movers, in DuckDB SQL over the input tables.
WITH staging AS (
    SELECT track_id, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name, country, popularity, fetch_date
    FROM raw_tracks WHERE track_id IS NOT NULL
),
debuts AS (SELECT track_id, country, min(fetch_date) AS day FROM staging GROUP BY ALL)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS common_tracks, count(*) FILTER (a.day < b.day) AS a_first,
       count(*) FILTER (b.day < a.day) AS b_first, count(*) FILTER (a.day = b.day) AS same_day, avg(b.day - a.day) AS mean_lead_days
FROM debuts a JOIN debuts b ON a.track_id = b.track_id AND a.country < b.country GROUP BY ALL
