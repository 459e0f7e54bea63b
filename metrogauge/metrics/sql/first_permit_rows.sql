-- The first row of every area in every monthly permit file.
SELECT cbsa AS code, data_year AS year, data_month AS month, total_units AS total_permits,
       metro_name, csa, units_1, units_2, units_3_4, units_5_plus
FROM permit_rows
WHERE cbsa IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cbsa, data_year, data_month ORDER BY row_no) = 1
