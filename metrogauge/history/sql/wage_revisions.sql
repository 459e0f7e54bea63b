WITH landed AS (
    SELECT cbsa_code, year, quarter, agglvl_code, own_code, industry_code, row_no, total_qtrly_wages
    FROM $wage_csv_scan
    WHERE agglvl_code IS NOT NULL AND own_code IS NOT NULL AND industry_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cbsa_code, year, quarter, agglvl_code, own_code, industry_code
                               ORDER BY row_no) = 1
), compared AS (
    SELECT cbsa_code, year, quarter, agglvl_code, own_code, industry_code,
           CASE WHEN o.row_no IS NULL THEN 'added' WHEN n.row_no IS NULL THEN 'withdrawn' ELSE 'revised' END AS change,
           o.total_qtrly_wages AS old_wages, n.total_qtrly_wages AS new_wages, new_wages - old_wages AS difference
    FROM $first_series_rows o FULL JOIN landed n USING (cbsa_code, year, quarter, agglvl_code, own_code, industry_code)
)
SELECT compared.* FROM compared JOIN $lake_partitions USING (cbsa_code, year, quarter)
WHERE old_rows > 0 AND new_rows > 0 AND (change <> 'revised' OR old_wages IS DISTINCT FROM new_wages)
