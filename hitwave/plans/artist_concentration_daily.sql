-- Reference result of artist_concentration_daily, in DuckDB SQL over the input tables.
WITH per_artist AS (
    SELECT fetch_date, country, artist_name, count(*) AS n FROM raw_tracks GROUP BY fetch_date, country, artist_name
),
totals AS (SELECT fetch_date, country, sum(n) AS n_rows FROM per_artist GROUP BY fetch_date, country),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_date, country ORDER BY n DESC, artist_name ASC) AS r
    FROM per_artist WHERE artist_name IS NOT NULL
),
leaders AS (SELECT fetch_date, country, sum(n) AS top_rows FROM ranked WHERE r <= 5 GROUP BY fetch_date, country)
SELECT t.fetch_date, t.country, CAST(t.n_rows AS BIGINT) AS n_rows, CAST(coalesce(l.top_rows, 0) AS BIGINT) AS top5_rows,
       CAST(coalesce(l.top_rows, 0) AS DOUBLE) / t.n_rows AS top5_share
FROM totals t LEFT JOIN leaders l ON l.fetch_date = t.fetch_date AND l.country = t.country
