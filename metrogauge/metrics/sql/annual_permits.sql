SELECT *, nullif((total_permits / lag(total_permits) OVER (PARTITION BY code ORDER BY year) - 1) * 100,
                 'nan') AS change_permit
FROM (SELECT area, code, year, coalesce(sum(total_permits), 0)::DOUBLE AS total_permits
      FROM $monthly_permits GROUP BY ALL)
