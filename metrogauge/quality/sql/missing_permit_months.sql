SELECT area, code, year, month, min(year * 100 + month) OVER gap AS gap_start, count(*) OVER gap AS gap_months
FROM (SELECT *, sum(found::INT) OVER (PARTITION BY code ORDER BY year, month) AS found_so_far FROM $monthly_permits)
WHERE NOT found
WINDOW gap AS (PARTITION BY code, found_so_far)
