-- The first row of every area and month in each source that may serve that month.
WITH offered AS (
    SELECT 'cache' AS source, '' AS file_path, row_no, data_year AS year, data_month AS month, cbsa,
           metro_name AS name, total_units AS total_permits
    FROM permit_rows
    UNION ALL
    SELECT 'text', file_path, line_no, year, month, if(regexp_full_match(cbsa, '[0-9]+'), cbsa, NULL)::BIGINT,
           name, total
    FROM $convert_permit_reports WHERE year * 100 + month <= 201910
    UNION ALL
    SELECT 'sheet', file_path, row_no, year, month, cbsa, name, total
    FROM $convert_permit_sheets WHERE year * 100 + month >= 201911
)
SELECT cbsa, year, month, source, nullif(trim(name, ' '), '') AS name, total_permits
FROM offered
WHERE cbsa IS NOT NULL AND year >= 2009 AND month BETWEEN 1 AND 12
QUALIFY row_number() OVER (PARTITION BY source, cbsa, year, month ORDER BY file_path, row_no) = 1
