-- Reference result of unify_track_releases, in DuckDB SQL over the input tables.
WITH RECURSIVE named AS (
    SELECT DISTINCT track_id, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name
    FROM raw_tracks WHERE track_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.track_id AS a, b.track_id AS b FROM named a JOIN named b USING (track_name, artist_name)
    WHERE track_name NOT IN ('', 'Unknown') AND artist_name NOT IN ('', 'Unknown')
),
reached(track_id, other) AS (
    SELECT track_id, track_id FROM named
    UNION
    SELECT r.track_id, l.b FROM reached r JOIN links l ON r.other = l.a
)
SELECT track_id, min(other) AS song_id, count(*) AS n_ids FROM reached GROUP BY track_id
