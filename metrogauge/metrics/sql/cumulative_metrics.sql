-- Adding 0 turns a divisor of minus zero into zero, so that infinity takes the sign of the numerator.
WITH totals AS (SELECT area, code, year, real_total_wages, total_permits FROM $annual_metrics)
SELECT t.*, b.real_total_wages AS base_wage, b.total_permits AS base_permits,
       nullif(t.real_total_wages / base_wage, 'nan') AS cumul_wage_index,
       nullif(t.total_permits / base_permits, 'nan') AS cumul_permit_index,
       nullif(cumul_wage_index / (cumul_permit_index + 0), 'nan') AS structural_gap
FROM totals t LEFT JOIN totals b ON b.code = t.code AND b.year = 2015
WHERE t.year >= 2015
