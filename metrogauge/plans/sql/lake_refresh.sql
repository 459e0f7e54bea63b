SELECT file_name, cbsa_code, year, quarter,
       CASE WHEN old_rows > 0 THEN 'skipped' WHEN new_rows > 0 THEN 'written' ELSE 'failed' END AS status,
       coalesce(old_rows, new_rows, 0) AS lake_rows, if(old_rows > 0, old_total, new_total) AS total_wages
FROM $raw_manifest LEFT JOIN $lake_partitions USING (cbsa_code, year, quarter)
