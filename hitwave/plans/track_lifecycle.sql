-- Reference result of track_lifecycle, in DuckDB SQL over the input tables.
WITH staging AS (
    SELECT track_id, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name,
           country, popularity,
           CASE WHEN duration_ms IS NOT NULL THEN CAST(sign(duration_ms) * ((2 * abs(duration_ms) + 600) // 1200) / 100.0 AS DECIMAL(8,2)) END AS duration_min,
           fetch_date
    FROM raw_tracks WHERE track_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_date, country ORDER BY popularity DESC NULLS FIRST, track_id ASC NULLS LAST) AS rank
    FROM staging
),
charted AS (
    SELECT track_id, country, min(fetch_date) AS first_date, max(fetch_date) AS last_date,
           CAST(count(DISTINCT fetch_date) AS BIGINT) AS days_charted, max(popularity) AS best_popularity
    FROM staging GROUP BY track_id, country
),
in_top AS (
    SELECT track_id, country, count(DISTINCT fetch_date) AS days_in_top10, CAST(min(rank) AS BIGINT) AS best_rank
    FROM ranked WHERE rank <= 10 GROUP BY track_id, country
)
SELECT c.track_id, c.country, c.first_date, c.last_date, c.days_charted, c.best_popularity,
       CAST(coalesce(t.days_in_top10, 0) AS BIGINT) AS days_in_top10, t.best_rank
FROM charted c LEFT JOIN in_top t ON t.track_id = c.track_id AND t.country = c.country
