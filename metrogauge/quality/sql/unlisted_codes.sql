SELECT source, code, count(*) AS periods, min(year) AS first_year, max(year) AS last_year,
       coalesce(sum(amount), 0)::BIGINT AS total
FROM (
    SELECT 'wages' AS source, code, year, total_wages AS amount FROM $first_wage_totals
    UNION ALL
    SELECT 'permits', code, year, total_permits FROM $first_permit_rows
)
WHERE code NOT IN (SELECT code FROM metros)
GROUP BY ALL
