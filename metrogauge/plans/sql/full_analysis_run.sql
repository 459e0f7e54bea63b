WITH wages AS (
    SELECT cbsa_code AS code, year, sum(if(old_rows > 0, old_total, new_total))::BIGINT AS nominal
    FROM $lake_partitions WHERE quarter BETWEEN 1 AND 4 GROUP BY ALL
), permits AS (
    SELECT cbsa AS code, year, sum(total_permits)::DOUBLE AS units FROM $permit_forced_reload GROUP BY ALL
), totals AS (
    SELECT area, code, year, coalesce(nominal, 0) AS total_wages, total_wages * coalesce(factor, 1) AS w,
           coalesce(units, 0) AS p
    FROM (SELECT * FROM metros, range(2014, 2025) y(year))
    LEFT JOIN wages USING (code, year) LEFT JOIN permits USING (code, year) LEFT JOIN $price_factors USING (year)
)
SELECT area, code, year, total_wages, w AS real_total_wages, p AS total_permits,
       nullif((w / lag(w) OVER so_far) / (p / lag(p) OVER so_far + 0), 'nan') AS zoning_pressure,
       nullif((w / nth_value(w, 2) OVER so_far) / (p / nth_value(p, 2) OVER so_far + 0), 'nan') AS structural_gap
FROM totals
WINDOW so_far AS (PARTITION BY code ORDER BY year)
