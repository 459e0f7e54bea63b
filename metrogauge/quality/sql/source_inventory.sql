SELECT source, year, count(*) AS row_count, count(DISTINCT code) AS areas, count(DISTINCT metros.code) AS listed_areas,
       count(DISTINCT (code, period)) AS area_periods, max(fetched_at) AS last_fetched_at
FROM (
    SELECT 'wages', data_year, cbsa_code, data_quarter, fetched_at FROM wage_rows
    UNION ALL
    SELECT 'permits', data_year, cbsa, data_month, fetched_at FROM permit_rows WHERE cbsa IS NOT NULL
) loaded(source, year, code, period, fetched_at)
LEFT JOIN metros USING (code)
GROUP BY ALL
