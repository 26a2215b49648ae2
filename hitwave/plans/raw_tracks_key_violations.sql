-- Reference result of raw_tracks_key_violations, in DuckDB SQL over the input tables.
SELECT track_id, country, fetch_date, CAST(count(*) AS BIGINT) AS n
FROM raw_tracks WHERE track_id IS NOT NULL GROUP BY track_id, country, fetch_date HAVING count(*) > 1
