WITH months AS (
    SELECT code AS cbsa, year * 100 + month AS stamp, lower(trim(metro_name, ' ')) AS name, csa
    FROM $first_permit_rows
    WHERE month BETWEEN 1 AND 12 AND name <> ''
), runs AS (
    SELECT cbsa, name, csa, min(stamp) AS first_month, max(stamp) AS last_month, count(*) AS months_seen
    FROM (SELECT *, row_number() OVER (PARTITION BY cbsa ORDER BY stamp)
                    - row_number() OVER (PARTITION BY cbsa, name, csa ORDER BY stamp) AS run FROM months)
    GROUP BY cbsa, name, csa, run
)
SELECT cbsa, row_number() OVER (PARTITION BY cbsa ORDER BY first_month) AS period_no, * EXCLUDE (cbsa) FROM runs
