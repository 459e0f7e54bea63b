WITH wages AS (
    SELECT code, count(total_wages) AS wage_quarters, coalesce(sum(total_wages), 0)::BIGINT AS base_wages,
           count(*) FILTER (WHERE rivals > 1) AS repeated_quarters
    FROM (SELECT *, (SELECT count(DISTINCT row_no) FROM wage_rows WHERE cbsa_code = code AND data_year = year
                     AND data_quarter = quarter AND agglvl_code = 40) AS rivals
          FROM $quarterly_wages WHERE year = 2015)
    GROUP BY code
), permits AS (
    SELECT code, count(total_permits) AS permit_months, coalesce(sum(total_permits), 0)::BIGINT AS base_permits,
           count(*) FILTER (WHERE rivals > 1) AS repeated_months
    FROM (SELECT *, (SELECT count(DISTINCT row_no) FROM permit_rows
                     WHERE cbsa = code AND data_year = year AND data_month = month) AS rivals
          FROM $monthly_permits WHERE year = 2015)
    GROUP BY code
)
SELECT code, wage_quarters, permit_months, base_wages, base_permits, repeated_quarters, repeated_months,
       CASE WHEN least(base_wages, base_permits) <= 0 THEN 'zero'
            WHEN wage_quarters < 4 OR permit_months < 12 THEN 'partial'
            WHEN repeated_quarters > 0 OR repeated_months > 0 THEN 'repeated' ELSE 'ok' END AS status
FROM wages JOIN permits USING (code)
