SELECT area, code, year, quarter, total_wages, w.code IS NOT NULL AS found
FROM (SELECT * FROM metros, range(2014, 2025) y(year), range(1, 5) q(quarter))
LEFT JOIN $first_wage_totals w USING (code, year, quarter)
