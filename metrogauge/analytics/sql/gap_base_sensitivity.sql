WITH usable AS (SELECT code, year, real_total_wages AS w, total_permits AS p FROM $annual_metrics WHERE w > 0 AND p > 0)
SELECT code, year, count(*) AS base_years, min(gap) AS min_gap, median(gap) AS median_gap, max(gap) AS max_gap,
       count(*) FILTER (WHERE gap > 1) AS bases_above_one, min(base_permits) AS smallest_base_permits
FROM (SELECT u.code, u.year, (u.w / b.w) / (u.p / b.p) AS gap, b.p AS base_permits
      FROM usable u JOIN usable b ON b.code = u.code AND b.year < u.year)
GROUP BY ALL
