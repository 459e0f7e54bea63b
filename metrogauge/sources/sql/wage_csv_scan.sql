WITH records AS $wage_file_records,
texts AS (
    SELECT cbsa_code, year, quarter, r.row_no,
           r.fields[list_position(h.fields, 'own_code')] AS own_code,
           r.fields[list_position(h.fields, 'industry_code')] AS industry_code,
           r.fields[list_position(h.fields, 'agglvl_code')] AS agglvl_code,
           r.fields[list_position(h.fields, 'disclosure_code')] AS disclosure_code,
           r.fields[list_position(h.fields, 'qtrly_estabs')] AS qtrly_estabs,
           r.fields[list_position(h.fields, 'month1_emplvl')] AS month1_emplvl,
           r.fields[list_position(h.fields, 'month2_emplvl')] AS month2_emplvl,
           r.fields[list_position(h.fields, 'month3_emplvl')] AS month3_emplvl,
           r.fields[list_position(h.fields, 'total_qtrly_wages')] AS total_qtrly_wages,
           r.fields[list_position(h.fields, 'avg_wkly_wage')] AS avg_wkly_wage
    FROM $raw_manifest JOIN records h USING (file_name) JOIN records r USING (file_name)
    WHERE h.row_no = 0 AND r.row_no > 0 AND list_has_all(h.fields, ['agglvl_code', 'total_qtrly_wages'])
), typed AS (
    SELECT cbsa_code, year, quarter, row_no,
           nullif(industry_code, '') AS industry_code, nullif(disclosure_code, '') AS disclosure_code,
           try_cast(regexp_extract(COLUMNS('own|agglvl|estabs|emplvl|wage'), '\A(-?[0-9]{1,18})(\.0)?\z', 1) AS BIGINT)
    FROM texts
)
SELECT cbsa_code, year, quarter, row_no, own_code, industry_code, agglvl_code, disclosure_code, qtrly_estabs,
       month1_emplvl, month2_emplvl, month3_emplvl, total_qtrly_wages, avg_wkly_wage
FROM typed
