-- Reference result of artist_market_spread, in DuckDB SQL over the input tables.
SELECT artist_name, fetch_date, CAST(count(DISTINCT country) AS BIGINT) AS n_markets,
       CAST(count(*) AS BIGINT) AS n_rows, CASE WHEN count(popularity) > 0 THEN CAST(((20 * sum(popularity) + count(popularity)) // (2 * count(popularity))) / 10.0 AS DECIMAL(4,1)) END AS avg_pop
FROM raw_tracks GROUP BY artist_name, fetch_date
