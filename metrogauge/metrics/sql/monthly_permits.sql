SELECT area, code, year, (month + 2) // 3 AS quarter, month, total_permits, p.code IS NOT NULL AS found
FROM (SELECT * FROM metros, range(2014, 2025) y(year), range(1, 13) m(month))
LEFT JOIN $first_permit_rows p USING (code, year, month)
