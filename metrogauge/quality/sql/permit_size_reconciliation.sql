SELECT code AS cbsa, year, month, total_permits, units_1 + units_2 + units_3_4 + units_5_plus AS sum_of_sizes,
       CASE WHEN total_permits IS NULL THEN 'no_total'
            WHEN total_permits = 10 * sum_of_sizes THEN 'extra_zero' ELSE 'mismatch' END AS problem
FROM $first_permit_rows
WHERE sum_of_sizes IS NOT NULL AND total_permits IS DISTINCT FROM sum_of_sizes
