SELECT row_number() OVER (ORDER BY area, year, code) AS row_no, area, code, year, zoning_pressure
FROM $annual_metrics
QUALIFY row_no <= 10
