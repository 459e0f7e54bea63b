WITH pairs AS (
    SELECT request_id, code,
           EXISTS (SELECT 1 FROM wage_rows WHERE cbsa_code = code AND data_year = year AND agglvl_code = 40) AS wages,
           EXISTS (SELECT 1 FROM permit_rows WHERE cbsa = code AND data_year = year) AS permits
    FROM $requested_metro_years
)
SELECT request_id, count(code) AS expected_keys, count(*) FILTER (WHERE wages) AS wage_keys,
       count(*) FILTER (WHERE permits) AS permit_keys, count(*) FILTER (WHERE wages AND permits) AS both_keys,
       both_keys = expected_keys AS covered
FROM run_requests LEFT JOIN pairs USING (request_id)
GROUP BY request_id
