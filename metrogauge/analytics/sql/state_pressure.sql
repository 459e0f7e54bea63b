WITH placed AS (
    SELECT *, coalesce(nullif(regexp_split_to_array(title, '[- ]')[1], ''), 'unknown') AS state
    FROM $annual_metrics JOIN metros USING (code)
), totals AS (
    SELECT 'state' AS scope, state, year, count(*) AS metro_count, sum(real_total_wages) AS w, sum(total_permits) AS p
    FROM placed GROUP BY ALL
    UNION ALL
    SELECT 'nation', 'all', year, count(*), sum(real_total_wages), sum(total_permits) FROM placed GROUP BY year
)
SELECT scope, state, year, metro_count, w AS real_total_wages, p AS total_permits,
       nullif((w / lag(w) OVER so_far) / (p / lag(p) OVER so_far + 0), 'nan') AS zoning_pressure
FROM totals
WINDOW so_far AS (PARTITION BY scope, state ORDER BY year)
