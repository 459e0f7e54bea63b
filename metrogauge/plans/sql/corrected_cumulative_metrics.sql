WITH corrected AS $corrected_annual_metrics
SELECT g.code, g.year, y.corrected_months, b.corrected_months > 0 AS base_corrected,
       g.total_permits AS old_total_permits, y.total_permits, b.total_permits AS base_permits,
       nullif(y.total_permits / b.total_permits, 'nan') AS cumul_permit_index,
       g.structural_gap AS old_structural_gap,
       nullif(g.cumul_wage_index / (y.total_permits / b.total_permits + 0), 'nan') AS structural_gap
FROM $cumulative_metrics g
JOIN corrected y ON y.code = g.code AND y.year = g.year
JOIN corrected b ON b.code = g.code AND b.year = 2015
