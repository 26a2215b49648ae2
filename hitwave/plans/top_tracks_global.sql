-- Reference result of top_tracks_global, in DuckDB SQL over the input tables.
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
top_tracks AS (
    SELECT fetch_date, country, track_name, artist_name, popularity, rank FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY fetch_date, country
                   ORDER BY popularity DESC NULLS FIRST, track_id ASC NULLS LAST) AS BIGINT) AS rank
        FROM staging) WHERE rank <= 10
),
best AS (
    SELECT track_name, artist_name, max(popularity) AS popularity FROM top_tracks
    WHERE fetch_date = (SELECT as_of FROM params) GROUP BY track_name, artist_name
),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY popularity DESC NULLS FIRST, track_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS BIGINT) AS rank FROM best
)
SELECT rank, track_name, artist_name, popularity, CAST(rank AS VARCHAR) || '. ' || substring(track_name, 1, 20) || ' · ' || substring(artist_name, 1, 16) AS label
FROM ranked WHERE rank <= 10
