-- Reference result of artist_list, in DuckDB SQL over the input tables.
SELECT DISTINCT artist_name FROM raw_tracks
