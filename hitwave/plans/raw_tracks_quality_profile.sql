-- Reference result of raw_tracks_quality_profile, in DuckDB SQL over the input tables.
SELECT fetch_date, country, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE track_id IS NULL) AS BIGINT) AS null_track_id,
       CAST(count(*) FILTER (WHERE popularity IS NULL) AS BIGINT) AS null_popularity,
       CAST(count(*) FILTER (WHERE coalesce(starts_with(track_name, ' ') OR ends_with(track_name, ' '), FALSE)
                                OR coalesce(starts_with(artist_name, ' ') OR ends_with(artist_name, ' '), FALSE)) AS BIGINT) AS padded_names,
       CAST(count(*) FILTER (WHERE artist_name = 'Unknown') AS BIGINT) AS unknown_artist
FROM raw_tracks GROUP BY fetch_date, country
