-- Reference result of build_artist_momentum_mart, in DuckDB SQL over the input tables.
WITH params AS (
    SELECT (SELECT max(fetch_date) FROM raw_tracks) AS as_of,
           'US' AS market,
           (SELECT artist_name FROM raw_tracks WHERE artist_name IS NOT NULL
            GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1) AS artist
),
staging AS (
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
momentum AS (
    SELECT t.country, t.artist_name, t.pop AS pop_today, y.pop AS pop_yesterday,
           CAST(t.pop - coalesce(y.pop, t.pop) AS DECIMAL(4,1)) AS momentum_score
    FROM daily t
    LEFT JOIN daily y ON y.country = t.country AND y.artist_name IS NOT DISTINCT FROM t.artist_name
                     AND y.fetch_date = t.fetch_date - INTERVAL 1 DAY
    WHERE t.fetch_date = (SELECT as_of FROM params)
)
SELECT * FROM momentum
