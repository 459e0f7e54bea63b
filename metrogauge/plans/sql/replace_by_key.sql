WITH staged AS (
    SELECT area, code, data_year AS year, data_quarter AS quarter, data_month AS month, total_permits, batch_no
    FROM staged_permits
    QUALIFY rank() OVER (PARTITION BY code, data_year, data_quarter, data_month ORDER BY batch_no DESC) = 1
)
SELECT * FROM staged
UNION ALL
SELECT area, code, year, quarter, month, total_permits, 0
FROM $monthly_permits ANTI JOIN staged USING (code, year, quarter, month)
