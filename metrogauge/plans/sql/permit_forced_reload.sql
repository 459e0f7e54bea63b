SELECT cbsa, year, month, source, total_permits,
       max(total_permits) FILTER (WHERE source = 'cache') OVER (PARTITION BY cbsa, year, month) AS cached_total,
       total_permits - cached_total AS revision
FROM $permit_candidates
QUALIFY source <> 'cache' OR bool_and(source = 'cache') OVER (PARTITION BY year, month)
