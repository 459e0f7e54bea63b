WITH sound AS MATERIALIZED (
    SELECT * FROM $judged_report_records
    WHERE reason IS NULL AND regexp_full_match(split_part(file_path, '/', -1), 'tb3u[0-9]{4}(0[1-9]|1[0-2])\.txt')
)
SELECT file_path, line_no, file_path[-10:-7]::BIGINT AS year, file_path[-6:-5]::BIGINT AS month,
       codes[1] AS csa, codes[2] AS cbsa, nullif(name, '') AS name,
       numbers[1]::BIGINT AS total, numbers[2]::BIGINT AS units_1, numbers[3]::BIGINT AS units_2,
       numbers[4]::BIGINT AS units_3_4, numbers[5]::BIGINT AS units_5_plus, numbers[6]::BIGINT AS structures_5_plus,
       numbers[7]::DOUBLE AS coverage_pct
FROM sound
