WITH members AS (SELECT cbsa, group_code FROM $metro_identity_groups),
loans AS (
    SELECT group_code, data_year AS year, data_month AS month, total_units, cbsa AS lender
    FROM permit_rows JOIN members USING (cbsa)
    WHERE cbsa NOT IN (SELECT code FROM metros)
    QUALIFY row_number() OVER (PARTITION BY group_code, data_year, data_month ORDER BY cbsa, row_no) = 1
), years AS (
    SELECT code, year, coalesce(sum(total_permits), 0)::DOUBLE AS own_permits,
           coalesce(sum(if(found, total_permits, total_units)), 0)::DOUBLE AS total_permits,
           count(lender) FILTER (WHERE NOT found) AS borrowed_months
    FROM $monthly_permits LEFT JOIN members ON cbsa = code LEFT JOIN loans USING (group_code, year, month)
    GROUP BY code, year
)
SELECT *, nullif((total_permits / lag(total_permits) OVER (PARTITION BY code ORDER BY year) - 1) * 100,
                 'nan') AS change_permit
FROM years
