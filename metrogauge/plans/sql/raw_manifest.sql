SELECT file_name, split_part(file_name, '_', 1) AS area_id, try_cast(area_id[2:] AS BIGINT) * 10 AS cbsa_code,
       try_cast(split_part(file_name, '_', 2) AS BIGINT) AS year, try_cast(file_name[-5] AS BIGINT) AS quarter
FROM wage_files
WHERE regexp_full_match(file_name, 'C([0-9]{4}|[1-9][0-9]{4,8})_[0-9]{4}_[1-4]\.csv')
