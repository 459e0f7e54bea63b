-- The first metro-total row of every wage file.
SELECT cbsa_code AS code, data_year AS year, data_quarter AS quarter, total_qtrly_wages AS total_wages,
       month1_emplvl, month2_emplvl, month3_emplvl
FROM wage_rows
WHERE agglvl_code = 40
QUALIFY row_number() OVER (PARTITION BY cbsa_code, data_year, data_quarter ORDER BY row_no) = 1
