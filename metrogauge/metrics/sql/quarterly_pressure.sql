WITH permits AS (
    SELECT code, year, quarter, if(count(total_permits) = 3, sum(total_permits), NULL)::BIGINT AS total_permits
    FROM $monthly_permits GROUP BY ALL
), quarters AS (
    SELECT code, year, quarter, total_wages * coalesce(factor, 1) AS real_wages, total_permits
    FROM $quarterly_wages JOIN permits USING (code, year, quarter) LEFT JOIN $price_factors USING (year)
)
SELECT q.*,
       if(q.real_wages > 0 AND b.real_wages > 0, q.real_wages / b.real_wages, NULL) AS wage_index,
       if(q.total_permits > 0 AND b.total_permits > 0, q.total_permits / b.total_permits, NULL) AS permit_index,
       wage_index / permit_index AS zoning_pressure
FROM quarters q LEFT JOIN quarters b ON b.code = q.code AND b.year = q.year - 1 AND b.quarter = q.quarter
