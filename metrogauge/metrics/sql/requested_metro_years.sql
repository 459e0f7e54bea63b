-- Every pair of a known metro and a year that a request names.
SELECT request_id, requested_at, area, code, year, list_no
FROM $metros_by_code
JOIN (SELECT DISTINCT request_id, requested_at, unnest(year_list) AS year FROM run_requests) USING (request_id)
WHERE year IS NOT NULL
