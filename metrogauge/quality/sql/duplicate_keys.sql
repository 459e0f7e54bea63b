SELECT source, code, year, period, count(*) AS row_count, count(DISTINCT total) AS distinct_values
FROM (
    SELECT 'wage_totals', cbsa_code, data_year, data_quarter, total_qtrly_wages FROM wage_rows WHERE agglvl_code = 40
    UNION ALL
    SELECT 'permit_rows', cbsa, data_year, data_month, total_units FROM permit_rows WHERE cbsa IS NOT NULL
    UNION ALL
    SELECT 'published', code, year, month, total_permits FROM $replace_by_key
) keyed(source, code, year, period, total)
GROUP BY ALL
HAVING row_count > 1
