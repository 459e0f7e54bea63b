WITH accepted AS (
    SELECT * FROM $metro_list_changes WHERE change = 'dropped' OR change <> 'retitled' AND new_area IS NOT NULL
), listed AS (
    SELECT code, replace(coalesce(change, 'kept'), 'dropped', 'archived') AS action, coalesce(new_area, area) AS area
    FROM metros FULL JOIN accepted USING (code)
), wages AS (
    SELECT code, year, sum(total_wages)::BIGINT AS nominal
    FROM $first_wage_totals WHERE quarter BETWEEN 1 AND 4 GROUP BY ALL
), permits AS (
    SELECT code, year, sum(total_permits)::DOUBLE AS units
    FROM $first_permit_rows WHERE month BETWEEN 1 AND 12 GROUP BY ALL
), totals AS (
    SELECT code, year, action, area, coalesce(nominal, 0) * coalesce(factor, 1) AS w, coalesce(units, 0) AS p
    FROM (SELECT * FROM listed, range(2014, 2025) y(year))
    LEFT JOIN wages USING (code, year) LEFT JOIN permits USING (code, year) LEFT JOIN $price_factors USING (year)
)
SELECT code, year, action, area, w AS real_total_wages, p AS total_permits,
       nullif((w / lag(w) OVER so_far) / (p / lag(p) OVER so_far + 0), 'nan') AS zoning_pressure,
       nullif((w / nth_value(w, 2) OVER so_far) / (p / nth_value(p, 2) OVER so_far + 0), 'nan') AS structural_gap
FROM totals
WINDOW so_far AS (PARTITION BY code ORDER BY year)
