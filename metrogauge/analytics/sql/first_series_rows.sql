-- The first row of every series in every wage file.
SELECT * RENAME (data_year AS year, data_quarter AS quarter)
FROM wage_rows
WHERE agglvl_code IS NOT NULL AND own_code IS NOT NULL AND industry_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cbsa_code, data_year, data_quarter, agglvl_code, own_code, industry_code
                           ORDER BY row_no) = 1
