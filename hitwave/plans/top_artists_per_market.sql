-- Reference result of top_artists_per_market, in DuckDB SQL over the input tables.
WITH params AS (
    SELECT (SELECT max(fetch_date) FROM raw_tracks) AS as_of,
           'US' AS market,
           (SELECT artist_name FROM raw_tracks WHERE artist_name IS NOT NULL
            GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1) AS artist
),
day AS (SELECT * FROM raw_tracks WHERE fetch_date = (SELECT as_of FROM params)),
groups AS (
    SELECT country, artist_name, avg(popularity) AS m, CASE WHEN count(popularity) > 0 THEN CAST(((20 * sum(popularity) + count(popularity)) // (2 * count(popularity))) / 10.0 AS DECIMAL(4,1)) END AS avg_pop
    FROM day GROUP BY country, artist_name
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY m DESC NULLS FIRST, artist_name ASC NULLS LAST) AS BIGINT) AS rank FROM groups
)
SELECT country, rank, artist_name, avg_pop FROM ranked WHERE rank <= 5
