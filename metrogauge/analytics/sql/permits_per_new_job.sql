WITH employment AS (
    SELECT code, year, avg(employed) AS jobs
    FROM (SELECT code, year, unnest([month1_emplvl, month2_emplvl, month3_emplvl]) AS employed
          FROM $first_wage_totals WHERE quarter BETWEEN 1 AND 4)
    WHERE employed > 0
    GROUP BY ALL HAVING count(*) = 12
)
SELECT code, year, total_permits, jobs, jobs - lag(jobs) OVER (PARTITION BY code ORDER BY year) AS new_jobs,
       1000 * total_permits / jobs AS permits_per_1000_jobs,
       if(new_jobs > 0, total_permits / new_jobs, NULL) AS permits_per_new_job
FROM $annual_permits LEFT JOIN employment USING (code, year)
