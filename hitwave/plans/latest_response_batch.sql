-- Reference result of latest_response_batch, in DuckDB SQL over the input tables.
WITH latest AS (
    SELECT country, fetch_date, max(run_at) AS run_at FROM search_responses GROUP BY country, fetch_date
)
SELECT DISTINCT r.response_id, r.country, r.fetch_date, r.query_idx, r.run_at
FROM search_responses r JOIN latest l ON r.country = l.country AND r.fetch_date = l.fetch_date AND r.run_at = l.run_at
