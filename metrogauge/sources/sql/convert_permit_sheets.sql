WITH layouts AS MATERIALIZED (
    SELECT file_path, header_row, list(column_name ORDER BY col_no) AS titles
    FROM $sheet_column_names
    WHERE regexp_full_match(split_part(file_path, '/', -1), 'cbsamonthly_[0-9]{4}(0[1-9]|1[0-2])\.xls')
    GROUP BY ALL
), texts AS (
    SELECT file_path, row_no, layouts.file_path[-10:-7]::BIGINT AS year, layouts.file_path[-6:-5]::BIGINT AS month,
           nullif(cells[list_position(titles, 'Name')], '') AS name,
           [try_cast(regexp_extract(cells[list_position(titles, title)],
                                    '\A[[:space:]]*(-?[0-9]{1,18})(\.0)?[[:space:]]*\z', 1) AS BIGINT)
            FOR title IN ['CSA', 'CBSA', 'Total', 'Total_year_to_date']] AS numbers
    FROM permit_sheet_rows JOIN layouts USING (file_path)
    WHERE row_no > header_row AND list_has_all(titles, ['CBSA', 'Name', 'Total'])
)
SELECT file_path, row_no, year, month, numbers[1] AS csa, numbers[2] AS cbsa, name, numbers[3] AS total,
       numbers[4] AS total_year_to_date
FROM texts
