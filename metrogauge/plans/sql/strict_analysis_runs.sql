WITH totals_found AS (
    SELECT cbsa_code, data_year AS year, data_quarter AS quarter, true AS is_old FROM wage_rows WHERE agglvl_code = 40
    UNION
    SELECT cbsa_code, year, quarter, false FROM $wage_csv_scan WHERE agglvl_code = 40
), wages AS (
    SELECT cbsa_code AS code, year, count(*) AS quarters, sum(if(is_old, old_total, new_total))::BIGINT AS nominal
    FROM $lake_partitions JOIN totals_found USING (cbsa_code, year, quarter)
    WHERE quarter BETWEEN 1 AND 4 AND is_old = (old_rows IS NOT NULL) GROUP BY ALL
), history AS $permit_forced_reload,
permits AS (SELECT cbsa AS code, year, sum(total_permits)::DOUBLE AS units FROM history GROUP BY ALL),
calendar AS (SELECT year, count(DISTINCT month) AS months FROM history GROUP BY ALL),
runs AS (
    SELECT request_id, count(DISTINCT code) AS metros, count(*) AS pairs,
           sum(4 - coalesce(quarters, 0))::BIGINT AS no_quarter,
           (sum(12 - coalesce(months, 0)) // count(DISTINCT code))::BIGINT AS no_month,
           sum(coalesce(nominal, 0) * coalesce(factor, 1)) AS w, sum(coalesce(units, 0)) AS p
    FROM $requested_metro_years
    LEFT JOIN wages USING (code, year) LEFT JOIN permits USING (code, year)
    LEFT JOIN calendar USING (year) LEFT JOIN $price_factors USING (year)
    GROUP BY ALL
)
SELECT request_id,
       CASE WHEN pairs IS NULL THEN 'empty' WHEN no_quarter > 0 THEN 'no_wages' WHEN no_month > 0 THEN 'no_permits'
            ELSE 'published' END AS status,
       (SELECT count(*) FROM metros m WHERE list_contains(code_list, m.code)) AS metro_count,
       coalesce(len(list_distinct(year_list)), 0) AS year_count,
       coalesce(no_quarter, 0) AS missing_wage_quarters, coalesce(no_month, 0) AS missing_permit_months,
       if(status = 'published', pairs, 0) AS published_rows,
       if(status = 'published', w, NULL) AS real_total_wages, if(status = 'published', p, NULL) AS total_permits
FROM run_requests LEFT JOIN runs USING (request_id)
