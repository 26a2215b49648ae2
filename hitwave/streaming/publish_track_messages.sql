-- Reference result of publish_track_messages, in DuckDB SQL over the input tables.
WITH params AS (
    SELECT (SELECT max(fetch_date) FROM raw_tracks) AS as_of,
           'US' AS market,
           (SELECT artist_name FROM raw_tracks WHERE artist_name IS NOT NULL
            GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1) AS artist
)
SELECT CAST(json_object('track_id', track_id, 'track_name', track_name, 'artist_name', artist_name,
                        'country', country, 'popularity', popularity) AS VARCHAR) AS value
FROM raw_tracks WHERE fetch_date = (SELECT as_of FROM params)
