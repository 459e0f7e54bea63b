WITH quarters AS (
    SELECT code, year, quarter, total_wages * coalesce(factor, 1) AS wages
    FROM $quarterly_wages LEFT JOIN $price_factors USING (year) WHERE total_wages IS NOT NULL
), months AS (
    SELECT code, year, month, total_permits AS units FROM $monthly_permits WHERE total_permits IS NOT NULL
), wages AS (
    SELECT q.code, q.year, count(*) AS pairs, nullif(sum(q.wages) / sum(b.wages), 'nan') AS wage_index
    FROM quarters q JOIN quarters b ON b.code = q.code AND b.year = q.year - 1 AND b.quarter = q.quarter
    GROUP BY ALL
), permits AS (
    SELECT m.code, m.year, count(*) AS pairs, nullif(sum(m.units) / sum(b.units), 'nan') AS permit_index
    FROM months m JOIN months b ON b.code = m.code AND b.year = m.year - 1 AND b.month = m.month
    GROUP BY ALL
)
SELECT code, year, coalesce(wages.pairs, 0) AS shared_quarters, wage_index,
       coalesce(permits.pairs, 0) AS shared_months, permit_index,
       nullif(wage_index / (permit_index + 0), 'nan') AS zoning_pressure
FROM (SELECT * FROM metros, range(2014, 2025) y(year))
LEFT JOIN wages USING (code, year) LEFT JOIN permits USING (code, year)
