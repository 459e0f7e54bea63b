SELECT request_id, chart, year,
       list(area || ', ' || code ORDER BY list_no) AS labels,
       list(if(chart = 'gap', structural_gap, zoning_pressure) ORDER BY list_no) AS cells
FROM $request_metrics JOIN $metros_by_code USING (request_id, code), (VALUES ('pressure'), ('gap')) c(chart)
WHERE year >= base_year
GROUP BY ALL
