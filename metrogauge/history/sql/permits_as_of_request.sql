WITH wanted AS (SELECT request_id, requested_at, code, year, month FROM $requested_metro_years, range(1, 13) m(month)),
corrected AS (
    SELECT request_id, w.code, year, month, stage_id, total_permits AS correction
    FROM wanted w JOIN staged_permits s
      ON s.code = w.code AND data_year = year AND data_month = month AND staged_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id, w.code, year, month ORDER BY staged_at DESC, stage_id DESC) = 1
), fetched AS (
    SELECT request_id, code, year, month, total_units
    FROM wanted JOIN permit_rows
      ON cbsa = code AND data_year = year AND data_month = month AND fetched_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id, code, year, month ORDER BY row_no) = 1
)
SELECT request_id, code, year, coalesce(sum(units), 0)::BIGINT AS total_permits, count(units) AS months_known,
       count(stage_id) AS months_corrected
FROM (SELECT *, if(stage_id IS NULL, total_units, correction) AS units
      FROM wanted
      LEFT JOIN corrected USING (request_id, code, year, month)
      LEFT JOIN fetched USING (request_id, code, year, month))
GROUP BY ALL
