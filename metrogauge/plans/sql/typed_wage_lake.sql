WITH records AS $wage_file_records,
cells AS (
    SELECT year, column_name, nullif(r.fields[list_position(h.fields, column_name)], '') AS field,
           try_cast(regexp_extract(field, '\A(-?[0-9]{1,18})(\.0)?\z', 1) AS BIGINT) AS whole
    FROM $raw_manifest JOIN records h USING (file_name) JOIN records r USING (file_name),
         unnest(list_distinct(h.fields)) titles(column_name)
    WHERE h.row_no = 0 AND r.row_no > 0 AND list_has_all(h.fields, ['agglvl_code', 'total_qtrly_wages'])
      AND column_name <> ''
), types AS (
    SELECT column_name,
           CASE WHEN column_name IN ('industry_code', 'disclosure_code') THEN 'string'
                WHEN column_name IN ('own_code', 'agglvl_code', 'qtrly_estabs', 'month1_emplvl', 'month2_emplvl',
                                     'month3_emplvl', 'total_qtrly_wages', 'avg_wkly_wage') THEN 'bigint'
                WHEN count(field) = 0 THEN 'string'
                WHEN count(whole) = count(field) THEN 'bigint'
                WHEN bool_and(regexp_full_match(field, '-?[0-9]{1,18}(\.[0-9]+)?')) THEN 'double'
                ELSE 'string' END AS data_type
    FROM cells GROUP BY column_name
), figures AS (
    SELECT column_name, year, count(n) + count(x) + count(t) AS filled_rows,
           count(DISTINCT n) + count(DISTINCT x) + count(DISTINCT t) AS distinct_values,
           min(coalesce(n::DOUBLE, x)) AS min_number, max(coalesce(n::DOUBLE, x)) AS max_number,
           min(t) AS min_text, max(t) AS max_text
    FROM (SELECT column_name, year, if(data_type = 'bigint', whole, NULL) AS n,
                 if(data_type = 'double', try_cast(field AS DOUBLE), NULL) AS x,
                 if(data_type = 'string', field, NULL) AS t
          FROM cells JOIN types USING (column_name))
    GROUP BY ALL
)
SELECT column_name, year, data_type, coalesce(filled_rows, 0) AS filled_rows,
       coalesce(distinct_values, 0) AS distinct_values, min_number, max_number, min_text, max_text
FROM (SELECT * FROM types, (SELECT DISTINCT year FROM cells)) LEFT JOIN figures USING (column_name, year)
