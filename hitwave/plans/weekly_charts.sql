-- Reference result of weekly_charts, in DuckDB SQL over the input tables.
WITH staging AS (
    SELECT track_id, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name, country, popularity, fetch_date
    FROM raw_tracks WHERE track_id IS NOT NULL
),
dated AS (SELECT *, CAST(date_trunc('week', fetch_date) AS DATE) AS week_start FROM staging),
weekly AS (
    SELECT week_start, country, track_id, CAST(sum(coalesce(popularity, 0)) AS BIGINT) AS points, count(DISTINCT fetch_date) AS days_charted
    FROM dated GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY week_start, country ORDER BY points DESC, track_id) AS rank FROM weekly),
latest AS (
    SELECT week_start, country, track_id, track_name, artist_name FROM dated
    QUALIFY row_number() OVER (PARTITION BY week_start, country, track_id
                               ORDER BY fetch_date DESC, track_name DESC NULLS LAST, artist_name DESC NULLS LAST) = 1
)
SELECT r.week_start, r.country, r.rank, r.track_id, l.track_name, l.artist_name, r.points, r.days_charted, p.rank AS prev_rank
FROM ranked r JOIN latest l USING (week_start, country, track_id)
LEFT JOIN ranked p ON p.week_start = r.week_start - INTERVAL 7 DAY AND p.country = r.country AND p.track_id = r.track_id
WHERE r.rank <= 10
