-- Reference result of popularity_distribution, in DuckDB SQL over the input tables.
WITH params AS (
    SELECT (SELECT max(fetch_date) FROM raw_tracks) AS as_of,
           'US' AS market,
           (SELECT artist_name FROM raw_tracks WHERE artist_name IS NOT NULL
            GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1) AS artist
),
day AS (SELECT * FROM raw_tracks WHERE fetch_date = (SELECT as_of FROM params)),
refs AS (SELECT * FROM day WHERE country IN ('BR', 'FR', 'GB', 'JP', 'US')),
vals AS (SELECT country, popularity AS v FROM refs WHERE popularity IS NOT NULL),
stats AS (
    SELECT country, count(*) AS n, min(v) AS min_pop, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3, max(v) AS max_pop, avg(v) AS mean_pop
    FROM vals GROUP BY country
)
SELECT s.country, CAST(s.n AS BIGINT) AS n, CAST(s.min_pop AS INTEGER) AS min_pop, CAST(s.q1 AS DOUBLE) AS q1,
       CAST(s.median AS DOUBLE) AS median, CAST(s.q3 AS DOUBLE) AS q3, CAST(s.max_pop AS INTEGER) AS max_pop,
       CAST(s.mean_pop AS DOUBLE) AS mean_pop,
       CAST(min(v.v) FILTER (WHERE v.v >= s.q1 - 1.5 * (s.q3 - s.q1)) AS INTEGER) AS whisker_low,
       CAST(max(v.v) FILTER (WHERE v.v <= s.q3 + 1.5 * (s.q3 - s.q1)) AS INTEGER) AS whisker_high,
       CAST(count(*) FILTER (WHERE v.v < s.q1 - 1.5 * (s.q3 - s.q1) OR v.v > s.q3 + 1.5 * (s.q3 - s.q1)) AS BIGINT) AS n_outliers
FROM stats s JOIN vals v ON v.country = s.country
GROUP BY s.country, s.n, s.min_pop, s.q1, s.median, s.q3, s.max_pop, s.mean_pop
