WITH months AS (
    SELECT code, year, month, count(total_permits) OVER twelve AS months_reported,
           if(months_reported = 12, sum(total_permits) OVER twelve, NULL)::BIGINT AS trailing_permits
    FROM $monthly_permits
    WINDOW twelve AS (PARTITION BY code ORDER BY year, month ROWS 11 PRECEDING)
)
SELECT *, max(trailing_permits) OVER so_far AS peak_permits,
       trailing_permits / nullif(greatest(lag(trailing_permits, 12) OVER so_far, 0), 0) AS yearly_index,
       trailing_permits / nullif(greatest(peak_permits, 0), 0) AS share_of_peak
FROM months
WINDOW so_far AS (PARTITION BY code ORDER BY year, month)
