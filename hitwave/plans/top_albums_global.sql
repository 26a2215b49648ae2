-- Reference result of top_albums_global, in DuckDB SQL over the input tables.
WITH params AS (
    SELECT (SELECT max(fetch_date) FROM raw_tracks) AS as_of,
           'US' AS market,
           (SELECT artist_name FROM raw_tracks WHERE artist_name IS NOT NULL
            GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1) AS artist
),
day AS (SELECT * FROM raw_tracks WHERE fetch_date = (SELECT as_of FROM params)),
groups AS (
    SELECT album_name, min(artist_name) AS artist_name, CAST(count(DISTINCT track_id) AS BIGINT) AS nb_tracks,
           avg(popularity) AS m, CASE WHEN count(popularity) > 0 THEN CAST(((20 * sum(popularity) + count(popularity)) // (2 * count(popularity))) / 10.0 AS DECIMAL(4,1)) END AS avg_pop
    FROM day WHERE TRUE GROUP BY album_name
),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY m DESC NULLS FIRST, album_name ASC NULLS LAST) AS BIGINT) AS rank FROM groups
)
SELECT rank, album_name, artist_name, avg_pop, nb_tracks, CAST(rank AS VARCHAR) || '. ' || substring(album_name, 1, 18) || ' · ' || substring(artist_name, 1, 16) AS label FROM ranked WHERE rank <= 8
