WITH ranked AS (
    SELECT code, year, zoning_pressure, rank() OVER (PARTITION BY year ORDER BY zoning_pressure DESC) AS pressure_rank,
           count(*) OVER (PARTITION BY year) AS ranked_metros
    FROM $annual_metrics
    WHERE isfinite(zoning_pressure) AND zoning_pressure > 0
)
SELECT r.*, 1 + 10 * (r.pressure_rank - 1) // r.ranked_metros AS decile,
       b.pressure_rank - r.pressure_rank AS rank_change
FROM ranked r LEFT JOIN ranked b ON b.code = r.code AND b.year = r.year - 1
