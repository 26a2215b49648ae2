-- Reference result of build_track_catalog, in DuckDB SQL over the input tables.
WITH trimmed AS (
    SELECT track_id, id, fetch_date, duration_ms, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name, trim(album_name, ' ') AS album_name
    FROM raw_tracks WHERE track_id IS NOT NULL
),
numbered AS (SELECT *, row_number() OVER (ORDER BY fetch_date, id) AS age FROM trimmed)
SELECT track_id,
       arg_max(track_name, age) FILTER (track_name NOT IN ('', 'Unknown')) AS track_name,
       arg_max(artist_name, age) FILTER (artist_name NOT IN ('', 'Unknown')) AS artist_name,
       arg_max(album_name, age) FILTER (album_name NOT IN ('', 'Unknown')) AS album_name,
       arg_max(duration_ms, age) FILTER (duration_ms <> 0) AS duration_ms
FROM numbered GROUP BY track_id
