WITH classes AS (
    SELECT code, year, unnest(['units_1', 'units_2', 'units_3_4', 'units_5_plus']) AS size_class,
           unnest([units_1, units_2, units_3_4, units_5_plus]) AS homes
    FROM $first_permit_rows JOIN metros USING (code)
    WHERE units_1 + units_2 + units_3_4 + units_5_plus IS NOT NULL
)
SELECT *, units / nullif(sum(units) OVER (PARTITION BY code, year), 0) AS share,
       sum(units) OVER (PARTITION BY year, size_class) / nullif(sum(units) OVER (PARTITION BY year), 0)
           AS national_share,
       share / nullif(national_share, 0) AS concentration
FROM (SELECT code, year, size_class, sum(homes)::BIGINT AS units FROM classes GROUP BY ALL)
