-- Reference result of artist_rising_streaks, in DuckDB SQL over the input tables.
WITH staging AS (
    SELECT track_id, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name,
           country, popularity,
           CASE WHEN duration_ms IS NOT NULL THEN CAST(sign(duration_ms) * ((2 * abs(duration_ms) + 600) // 1200) / 100.0 AS DECIMAL(8,2)) END AS duration_min,
           fetch_date
    FROM raw_tracks WHERE track_id IS NOT NULL
),
daily AS (
    SELECT fetch_date, country, artist_name, CASE WHEN count(popularity) > 0 THEN CAST(((20 * sum(popularity) + count(popularity)) // (2 * count(popularity))) / 10.0 AS DECIMAL(4,1)) END AS pop
    FROM staging GROUP BY fetch_date, country, artist_name
),
history AS (
    SELECT t.fetch_date, t.country, t.artist_name, CAST(t.pop - coalesce(y.pop, t.pop) AS DECIMAL(4,1)) AS momentum_score
    FROM daily t
    LEFT JOIN daily y ON y.country = t.country AND y.artist_name IS NOT DISTINCT FROM t.artist_name
                     AND y.fetch_date = t.fetch_date - INTERVAL 1 DAY
),
rising AS (
    SELECT *, CAST(fetch_date - CAST(row_number() OVER (PARTITION BY country, artist_name ORDER BY fetch_date) AS INTEGER) AS DATE) AS run
    FROM history WHERE momentum_score > 0
),
runs AS (
    SELECT country, artist_name, run, count(*) AS streak_days, max(fetch_date) AS streak_end
    FROM rising GROUP BY country, artist_name, run
)
SELECT country, artist_name, CAST(max(streak_days) AS BIGINT) AS longest_streak,
       arg_max(streak_end, streak_days * 100000 + epoch(streak_end) // 86400) AS streak_end
FROM runs GROUP BY country, artist_name
