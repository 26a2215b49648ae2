-- Reference result of market_chart_overlap, in DuckDB SQL over the input tables.
WITH staging AS (
    SELECT track_id, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name, country, popularity, fetch_date
    FROM raw_tracks WHERE track_id IS NOT NULL
),
charts AS (SELECT DISTINCT fetch_date, country, track_id FROM staging),
sizes AS (SELECT fetch_date, country, count(*) AS n FROM charts GROUP BY ALL),
shared AS (
    SELECT a.fetch_date, a.country AS country_a, b.country AS country_b, count(*) AS n
    FROM charts a JOIN charts b ON a.fetch_date = b.fetch_date AND a.track_id = b.track_id AND a.country < b.country
    GROUP BY ALL
)
SELECT a.fetch_date, a.country AS country_a, b.country AS country_b, coalesce(s.n, 0) AS shared_tracks,
       coalesce(s.n, 0) / (a.n + b.n - coalesce(s.n, 0)) AS overlap
FROM sizes a JOIN sizes b ON a.fetch_date = b.fetch_date AND a.country < b.country
LEFT JOIN shared s ON s.fetch_date = a.fetch_date AND s.country_a = a.country AND s.country_b = b.country
