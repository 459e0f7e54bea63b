WITH parts AS (
    SELECT cbsa_code, year, quarter, sum(total_qtrly_wages) FILTER (WHERE agglvl_code = 41) AS owners,
           sum(total_qtrly_wages) FILTER (WHERE agglvl_code = 44) AS sectors,
           count(*) FILTER (WHERE agglvl_code = 44 AND disclosure_code = 'N') AS hidden
    FROM $first_series_rows GROUP BY ALL
)
SELECT cbsa_code, year, quarter, total_wages, coalesce(owners, 0)::BIGINT AS ownership_wages,
       coalesce(sectors, 0)::BIGINT AS sector_wages, coalesce(hidden, 0) AS withheld_sectors,
       CASE WHEN total_wages IS NULL THEN 'no_total'
            WHEN ownership_wages <> total_wages THEN 'ownership_mismatch'
            WHEN sector_wages = total_wages THEN 'ok'
            WHEN sector_wages < total_wages AND withheld_sectors > 0 THEN 'withheld'
            ELSE 'sector_mismatch' END AS status
FROM (SELECT DISTINCT cbsa_code, data_year AS year, data_quarter AS quarter FROM wage_rows)
LEFT JOIN (SELECT *, code AS cbsa_code FROM $first_wage_totals) USING (cbsa_code, year, quarter)
LEFT JOIN parts USING (cbsa_code, year, quarter)
