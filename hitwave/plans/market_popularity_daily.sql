-- Reference result of market_popularity_daily, in DuckDB SQL over the input tables.
WITH daily AS (
    SELECT fetch_date, country, CAST(count(*) AS BIGINT) AS n_rows, CASE WHEN count(popularity) > 0 THEN CAST(((20 * sum(popularity) + count(popularity)) // (2 * count(popularity))) / 10.0 AS DECIMAL(4,1)) END AS avg_pop
    FROM raw_tracks GROUP BY fetch_date, country
)
SELECT d.fetch_date, d.country, k.country_name, d.n_rows, d.avg_pop FROM daily d LEFT JOIN markets k ON k.country = d.country
