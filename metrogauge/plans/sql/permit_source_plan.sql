WITH months AS (
    SELECT year, month, printf('%d%02d', year, month) AS stamp, if(stamp <= '201910', 'txt', 'xls') AS file_format,
           CASE WHEN file_format = 'txt' THEN 'txt/tb3u' WHEN year <= 2023 THEN 'xls/msamonthly_'
                ELSE 'xls/cbsamonthly_' END || stamp || '.' || file_format AS remote_path,
           if(file_format = 'txt', 'tb3u', 'cbsamonthly_') || stamp || '.' || file_format AS landed_name,
           printf('CBSA_%d_%02d.csv', year, month) AS csv_name
    FROM range(2009, 2026) y(year), range(1, 13) m(month)
), landed AS (
    SELECT 'txt' AS kind, file_path FROM permit_report_lines UNION SELECT 'xls', file_path FROM permit_sheet_rows
), counted AS (
    SELECT months.* EXCLUDE (stamp), count(file_path) AS landed_files
    FROM months LEFT JOIN landed ON kind = file_format AND split_part(file_path, '/', -1) = landed_name
    GROUP BY ALL
)
SELECT *, CASE WHEN EXISTS (SELECT 1 FROM permit_rows WHERE data_year = year AND data_month = month) THEN 'cached'
               WHEN landed_files > 0 THEN 'landed' ELSE 'missing' END AS status
FROM counted
