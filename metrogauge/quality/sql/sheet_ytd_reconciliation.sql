WITH months AS (
    SELECT cbsa, year, month, total, total_year_to_date FROM $convert_permit_sheets
    WHERE cbsa IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cbsa, year, month ORDER BY file_path, row_no) = 1
), running AS (
    SELECT m.*, coalesce(sum(e.total), 0)::BIGINT AS running_total, count(e.total) AS reported
    FROM months m JOIN months e ON e.cbsa = m.cbsa AND e.year = m.year AND e.month <= m.month
    GROUP BY ALL
)
SELECT * EXCLUDE (reported), reported = month AS complete,
       if(complete, total_year_to_date - running_total, NULL) AS unexplained
FROM running
