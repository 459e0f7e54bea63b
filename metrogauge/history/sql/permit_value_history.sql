WITH moments AS (
    SELECT code, data_year AS year, data_month AS month, staged_at, total_permits FROM staged_permits
    QUALIFY stage_id = max(stage_id) OVER (PARTITION BY code, data_year, data_month, staged_at)
), openings AS (
    SELECT * FROM moments
    WINDOW w AS (PARTITION BY code, year, month ORDER BY staged_at)
    QUALIFY row_number() OVER w = 1 OR total_permits IS DISTINCT FROM lag(total_permits) OVER w
)
SELECT code, year, month, row_number() OVER v AS version_no, total_permits, staged_at AS valid_from,
       lead(staged_at) OVER v AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW v AS (PARTITION BY code, year, month ORDER BY staged_at)
