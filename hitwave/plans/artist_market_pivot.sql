-- Reference result of artist_market_pivot, in DuckDB SQL over the input tables.
WITH params AS (
    SELECT (SELECT max(fetch_date) FROM raw_tracks) AS as_of,
           'US' AS market,
           (SELECT artist_name FROM raw_tracks WHERE artist_name IS NOT NULL
            GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1) AS artist
),
day AS (SELECT * FROM raw_tracks WHERE fetch_date = (SELECT as_of FROM params)),
top AS (
    SELECT artist_name FROM day GROUP BY artist_name
    ORDER BY avg(popularity) DESC NULLS FIRST, artist_name ASC NULLS LAST LIMIT 10
),
presence AS (
    SELECT d.artist_name, d.country, CASE WHEN count(d.popularity) > 0 THEN CAST(((20 * sum(d.popularity) + count(d.popularity)) // (2 * count(d.popularity))) / 10.0 AS DECIMAL(4,1)) END AS avg_pop
    FROM day d WHERE d.artist_name IN (SELECT artist_name FROM top WHERE artist_name IS NOT NULL)
    GROUP BY d.artist_name, d.country
)
SELECT artist_name,
       max(avg_pop) FILTER (WHERE country = 'BR') AS BR, max(avg_pop) FILTER (WHERE country = 'FR') AS FR,
       max(avg_pop) FILTER (WHERE country = 'GB') AS GB, max(avg_pop) FILTER (WHERE country = 'JP') AS JP,
       max(avg_pop) FILTER (WHERE country = 'US') AS US
FROM presence GROUP BY artist_name
