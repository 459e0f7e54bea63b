WITH pairs AS (
    SELECT request_id, code, year,
           row_number() OVER (PARTITION BY code, year ORDER BY requested_at, request_id) = 1 AS is_new
    FROM $requested_metro_years
), costs AS (
    SELECT request_id, requested_at, count(code) AS expected_keys, count(*) FILTER (WHERE is_new) AS missing_keys,
           count(DISTINCT code) FILTER (WHERE is_new) AS rebuilt_metros, count(DISTINCT year) AS years
    FROM run_requests LEFT JOIN pairs USING (request_id)
    GROUP BY ALL
)
SELECT request_id, expected_keys, missing_keys, rebuilt_metros, rebuilt_metros * years AS rows_written,
       (sum(missing_keys) OVER (ORDER BY requested_at, request_id))::BIGINT AS store_rows
FROM costs
