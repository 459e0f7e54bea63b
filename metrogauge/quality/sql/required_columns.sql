(SELECT 'wage' AS source, file_name, unnest(['agglvl_code', 'total_qtrly_wages']) AS missing_column FROM $raw_manifest
 EXCEPT
 SELECT 'wage', file_name, unnest(fields) FROM $wage_file_records WHERE row_no = 0)
UNION ALL
(SELECT 'sheet', file_path, unnest(['CBSA', 'Name', 'Total']) FROM permit_sheet_rows
 EXCEPT
 SELECT 'sheet', file_path, column_name FROM $sheet_column_names)
