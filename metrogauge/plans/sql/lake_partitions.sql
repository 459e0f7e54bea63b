-- The size and metro total of every partition, as loaded (old) and as landed (new).
WITH loaded AS (
    SELECT cbsa_code, data_year AS year, data_quarter AS quarter, count(DISTINCT row_no) AS old_rows,
           first(total_qtrly_wages ORDER BY row_no) FILTER (WHERE agglvl_code = 40) AS old_total
    FROM wage_rows GROUP BY ALL
), landed AS (
    SELECT cbsa_code, year, quarter, count(*) AS new_rows,
           first(total_qtrly_wages ORDER BY row_no) FILTER (WHERE agglvl_code = 40) AS new_total
    FROM $wage_csv_scan GROUP BY ALL
)
SELECT * FROM loaded FULL JOIN landed USING (cbsa_code, year, quarter)
