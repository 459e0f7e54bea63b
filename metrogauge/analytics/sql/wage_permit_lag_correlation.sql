WITH quarters AS (SELECT *, year * 4 + quarter AS step FROM $quarterly_pressure),
fits AS (
    SELECT code, p.step - w.step AS lag_quarters, count(*) AS n, corr(p.permit_index, w.wage_index) AS r,
           regr_slope(p.permit_index, w.wage_index) AS b,
           least(count(DISTINCT w.wage_index), count(DISTINCT p.permit_index)) > 1 AS varies
    FROM quarters w JOIN quarters p USING (code)
    WHERE w.wage_index IS NOT NULL AND p.permit_index IS NOT NULL
    GROUP BY ALL
)
SELECT code, lag_quarters, coalesce(n, 0) AS pairs, if(n >= 8 AND varies, r, NULL) AS correlation,
       if(n >= 8 AND varies, b, NULL) AS slope
FROM (SELECT * FROM metros, range(9) l(lag_quarters)) LEFT JOIN fits USING (code, lag_quarters)
