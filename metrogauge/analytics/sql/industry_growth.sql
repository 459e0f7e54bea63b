-- Every series' year beside its real wages of the year before, where both years are complete.
WITH quarters AS (
    SELECT *, if(disclosure_code = 'N', NULL, total_qtrly_wages) AS wages
    FROM $first_series_rows WHERE quarter BETWEEN 1 AND 4
), nominal AS (
    SELECT cbsa_code, agglvl_code, own_code, industry_code, year, count(wages) AS usable_quarters,
           coalesce(sum(wages), 0)::BIGINT AS total_wages
    FROM quarters GROUP BY ALL
), years AS (
    SELECT nominal.*, total_wages * coalesce(factor, 1) AS real_total_wages
    FROM nominal LEFT JOIN $price_factors USING (year)
)
SELECT y.*, y.real_total_wages / b.real_total_wages AS wage_index, b.real_total_wages AS previous_wages
FROM years y LEFT JOIN years b
  ON b.cbsa_code = y.cbsa_code AND b.agglvl_code = y.agglvl_code AND b.own_code = y.own_code
 AND b.industry_code = y.industry_code AND b.year = y.year - 1
 AND y.usable_quarters + b.usable_quarters = 8 AND least(y.total_wages, b.total_wages) > 0
