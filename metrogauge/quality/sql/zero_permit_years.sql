SELECT area, code, year, previous_permits, wage_index, zoning_pressure, months_reported,
       CASE months_reported WHEN 0 THEN 'no_data' WHEN 12 THEN 'reported_zero' ELSE 'partial' END AS cause
FROM $annual_metrics
JOIN (SELECT code, year + 1 AS year, total_permits AS previous_permits FROM $annual_permits) USING (code, year)
JOIN (SELECT code, year, count(total_permits) AS months_reported FROM $monthly_permits GROUP BY ALL) USING (code, year)
WHERE permit_index = 0
