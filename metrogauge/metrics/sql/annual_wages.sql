WITH nominal AS (
    SELECT area, code, year, coalesce(sum(total_wages), 0)::BIGINT AS total_wages FROM $quarterly_wages GROUP BY ALL
), restated AS (
    SELECT nominal.*, total_wages * coalesce(factor, 1) AS real_total_wages
    FROM nominal LEFT JOIN $price_factors USING (year)
)
SELECT *, nullif((real_total_wages / lag(real_total_wages) OVER (PARTITION BY code ORDER BY year) - 1) * 100,
                 'nan') AS change_real_wage
FROM restated
