WITH corrections AS (
    SELECT code, data_year AS year, data_month AS month, stage_id, total_permits AS corrected
    FROM staged_permits
    QUALIFY row_number() OVER (PARTITION BY code, data_year, data_month ORDER BY batch_no DESC, stage_id DESC) = 1
), years AS (
    SELECT code, year, count(stage_id) AS corrected_months,
           coalesce(sum(if(stage_id IS NULL, total_permits, corrected)), 0)::DOUBLE AS units
    FROM $monthly_permits LEFT JOIN corrections USING (code, year, month)
    GROUP BY ALL
)
SELECT code, year, corrected_months, total_permits AS old_total_permits, units AS total_permits,
       growth AS change_permit, zoning_pressure AS old_zoning_pressure,
       nullif(wage_index / (1 + growth / 100), 'nan') AS zoning_pressure
FROM (SELECT *, nullif((units / lag(units) OVER (PARTITION BY code ORDER BY year) - 1) * 100, 'nan') AS growth
      FROM years)
JOIN $annual_metrics USING (code, year)
