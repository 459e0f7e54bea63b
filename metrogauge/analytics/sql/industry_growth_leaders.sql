SELECT cbsa_code, year, agglvl_code,
       row_number() OVER (PARTITION BY cbsa_code, year, agglvl_code
                          ORDER BY real_gain DESC, own_code, industry_code) AS gain_rank,
       own_code, industry_code, real_gain,
       real_gain / sum(real_gain) OVER (PARTITION BY cbsa_code, year, agglvl_code) AS gain_share
FROM (SELECT *, real_total_wages - previous_wages AS real_gain FROM $industry_growth)
WHERE agglvl_code IN (44, 48) AND wage_index > 1
QUALIFY gain_rank <= 3
