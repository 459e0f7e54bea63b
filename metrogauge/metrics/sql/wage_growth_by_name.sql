SELECT area, code, year, real_total_wages, change_real_wage AS change_by_code,
       nullif((real_total_wages / lag(real_total_wages) OVER by_name - 1) * 100, 'nan') AS change_by_name,
       nullif(lag(code) OVER by_name, code) AS spilled_from
FROM $annual_wages
WINDOW by_name AS (PARTITION BY area ORDER BY code, year)
