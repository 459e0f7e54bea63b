WITH compared AS (
    SELECT *, sum(real_total_wages) OVER sector / sum(previous_wages) OVER sector AS sector_growth,
           sum(real_total_wages) OVER nation / sum(previous_wages) OVER nation AS national_growth
    FROM $industry_growth
    WHERE agglvl_code = 44 AND wage_index IS NOT NULL
    WINDOW sector AS (PARTITION BY year, own_code, industry_code), nation AS (PARTITION BY year)
), growth AS (
    SELECT cbsa_code, year, count(*) AS sectors, sum(real_total_wages) / sum(previous_wages) AS actual_index,
           min(national_growth) AS national_index,
           sum(previous_wages * sector_growth) / sum(previous_wages) AS expected
    FROM compared GROUP BY ALL
)
SELECT * EXCLUDE (expected), expected / national_index AS mix_index, actual_index / expected AS local_index FROM growth
