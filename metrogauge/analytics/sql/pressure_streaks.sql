WITH years AS (
    SELECT *, coalesce(isfinite(zoning_pressure) AND zoning_pressure > 1, false) AS tight FROM $annual_metrics
)
SELECT code, min(year) AS first_year, max(year) AS last_year, count(*) AS streak_years,
       max(zoning_pressure) AS peak_pressure, product(zoning_pressure) AS compound_pressure,
       last_year = 2024 AS ongoing
FROM (SELECT *, sum((NOT tight)::INT) OVER (PARTITION BY code ORDER BY year) AS slack_years FROM years)
WHERE tight
GROUP BY code, slack_years
