WITH wages AS (
    SELECT code, year, sum(total_wages)::BIGINT AS nominal
    FROM $first_wage_totals WHERE quarter BETWEEN 1 AND 4 GROUP BY ALL
), permits AS (
    SELECT code, year, sum(total_permits)::DOUBLE AS units
    FROM $first_permit_rows WHERE month BETWEEN 1 AND 12 GROUP BY ALL
), totals AS (
    SELECT request_id, code, year, coalesce(nominal, 0) * coalesce(factor, 1) AS w, coalesce(units, 0) AS p
    FROM $requested_metro_years
    LEFT JOIN wages USING (code, year) LEFT JOIN permits USING (code, year) LEFT JOIN $price_factors USING (year)
)
SELECT request_id, code, year, nth_value(year, 2) OVER whole AS base_year,
       w AS real_total_wages, p AS total_permits,
       nullif((w / lag(w) OVER so_far) / (p / lag(p) OVER so_far + 0), 'nan') AS zoning_pressure,
       nullif((w / nth_value(w, 2) OVER so_far) / (p / nth_value(p, 2) OVER so_far + 0), 'nan') AS structural_gap
FROM totals
WINDOW so_far AS (PARTITION BY request_id, code ORDER BY year),
       whole AS (PARTITION BY request_id, code ORDER BY year
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
