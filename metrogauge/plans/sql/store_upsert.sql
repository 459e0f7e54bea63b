WITH arrivals AS (
    SELECT cbsa AS code, data_year, data_month, metro_name AS area, total_units AS total_permits, coverage_pct,
           [0, 0, row_no] AS place
    FROM permit_rows WHERE cbsa IS NOT NULL
    UNION ALL BY NAME
    SELECT code, data_year, data_month, area, total_permits, stage_id, [1, batch_no, stage_id] AS place
    FROM staged_permits
)
SELECT code, data_year AS year, data_month AS month, area, total_permits, coverage_pct, stage_id
FROM arrivals
QUALIFY row_number() OVER (PARTITION BY code, data_year, data_month ORDER BY place DESC) = 1
