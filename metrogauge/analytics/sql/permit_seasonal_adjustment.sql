WITH months AS (
    SELECT code, year, month, total_permits,
           if(list_count(span) = 13, (span[1] + span[13]) / 24 + list_sum(span[2:12]) / 12, NULL) AS trend
    FROM (SELECT *, list(total_permits) OVER (PARTITION BY code ORDER BY year, month
                                              ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) AS span
          FROM $monthly_permits)
), means AS (
    SELECT code, month, avg(total_permits / trend) AS mean FROM months WHERE trend > 0 GROUP BY ALL
), factors AS (
    SELECT code, month, mean / avg(mean) OVER metro AS seasonal_factor FROM means
    WINDOW metro AS (PARTITION BY code)
    QUALIFY count(*) OVER metro = 12 AND avg(mean) OVER metro > 0
)
SELECT *, if(seasonal_factor > 0, total_permits / seasonal_factor, NULL) AS adjusted_permits
FROM months LEFT JOIN factors USING (code, month)
