SELECT cbsa_code, year, quarter,
       CASE WHEN new_rows IS NULL THEN 'kept' WHEN old_rows IS NULL THEN 'added' ELSE 'replaced' END AS origin,
       coalesce(old_rows, 0) AS rows_before, coalesce(new_rows, old_rows) AS rows_after,
       if(new_rows > 0, new_total, old_total) AS total_wages
FROM $lake_partitions
