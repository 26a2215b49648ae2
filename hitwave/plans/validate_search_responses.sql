-- Reference result of validate_search_responses, in DuckDB SQL over the input tables.
WITH responses AS (
    SELECT DISTINCT response_id, country, fetch_date, query_idx, run_at, body FROM search_responses
),
docs AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM responses
),
classified AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'invalid_json'
                   WHEN json_type(doc) = 'OBJECT' AND json_exists(doc, '$.error') THEN 'api_error'
                   WHEN json_type(doc, '$.tracks') = 'OBJECT' AND json_type(doc, '$.tracks.items') = 'ARRAY' THEN 'ok'
                   ELSE 'no_items' END AS status
    FROM docs
)
SELECT response_id, country, fetch_date, status,
       CASE WHEN status = 'ok' THEN CAST(json_array_length(doc, '$.tracks.items') AS INTEGER) END AS n_items
FROM classified
