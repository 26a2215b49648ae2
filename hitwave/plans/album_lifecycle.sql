-- Reference result of album_lifecycle, in DuckDB SQL over the input tables.
SELECT album_name, country, min(fetch_date) AS first_date, max(fetch_date) AS last_date,
       CAST(count(DISTINCT fetch_date) AS BIGINT) AS days_charted, CAST(count(DISTINCT track_id) AS BIGINT) AS n_tracks,
       max(popularity) AS best_popularity
FROM raw_tracks GROUP BY album_name, country
