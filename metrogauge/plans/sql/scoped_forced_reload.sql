WITH scope AS (
    SELECT code FROM metros
    WHERE title = (SELECT title FROM metros WHERE title IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, title LIMIT 1)
), offered AS (
    SELECT * FROM $permit_candidates WHERE source = 'cache' OR year IN (2019, 2020)
)
SELECT 'wage' AS source, cbsa_code AS code, year, quarter AS period,
       new_rows IS NOT NULL AND year IN (2019, 2020) AND cbsa_code IN (FROM scope) AS reloaded,
       old_total, if(new_rows > 0 AND year IN (2019, 2020) AND cbsa_code IN (FROM scope), new_total, old_total) AS total
FROM $lake_partitions
WHERE old_rows > 0 OR year IN (2019, 2020) AND cbsa_code IN (FROM scope)
UNION ALL
SELECT 'permit', cbsa, year, month, source <> 'cache',
       max(total_permits) FILTER (WHERE source = 'cache') OVER (PARTITION BY cbsa, year, month), total_permits
FROM offered
QUALIFY source <> 'cache' OR bool_and(source = 'cache') OVER (PARTITION BY year, month)
