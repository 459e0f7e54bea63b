WITH wanted AS (
    SELECT DISTINCT code, year, quarter, printf('C%04d', code // 10) AS area_id,
           format('{}/{}/area/{}.csv', year, quarter, area_id) AS remote_path,
           format('{}_{}_{}.csv', area_id, year, quarter) AS file_name
    FROM $requested_metro_years, range(1, 5) q(quarter)
    WHERE code >= 0 AND year >= 0
)
SELECT *, CASE WHEN EXISTS (SELECT 1 FROM wage_rows
                            WHERE cbsa_code = code AND data_year = year AND data_quarter = quarter) THEN 'loaded'
               WHEN file_name IN (SELECT file_name FROM wage_files) THEN 'landed'
               ELSE 'missing' END AS status
FROM wanted
