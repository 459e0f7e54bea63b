WITH quarters AS (
    SELECT code, year, count(total_wages) AS quarters, sum(total_wages) AS wages FROM $quarterly_wages GROUP BY ALL
), months AS (
    SELECT code, year, count(total_permits) AS months, sum(total_permits) AS units FROM $monthly_permits GROUP BY ALL
), raw AS (
    SELECT 'pressure' AS metric, code, year, zoning_pressure AS raw_value, year - 1 AS compared
    FROM $annual_metrics WHERE year >= 2015
    UNION ALL
    SELECT 'gap', code, year, structural_gap, 2015 FROM $cumulative_metrics
), judged AS (
    SELECT metric, raw.code, raw.year, raw_value,
           CASE WHEN min(quarters) < 4 THEN 'incomplete_wages' WHEN min(months) < 12 THEN 'incomplete_permits'
                WHEN min(wages) <= 0 THEN 'no_wages' WHEN min(units) <= 0 THEN 'no_permits' END AS reason
    FROM raw JOIN (SELECT * FROM quarters JOIN months USING (code, year)) y
      ON y.code = raw.code AND y.year IN (raw.year, compared)
    GROUP BY ALL
)
SELECT metric, code, year, raw_value, if(reason IS NULL, raw_value, NULL) AS published_value, reason FROM judged
