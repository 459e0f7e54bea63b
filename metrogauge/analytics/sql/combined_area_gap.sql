WITH latest AS (
    SELECT cbsa AS code, csa FROM permit_rows WHERE csa IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cbsa ORDER BY data_year DESC, data_month DESC, row_no) = 1
), placed AS (
    SELECT * FROM $cumulative_metrics JOIN latest USING (code) WHERE csa <> 999
), pairs AS (
    SELECT m.code, year, csa, m.structural_gap, o.real_total_wages AS w, o.base_wage AS bw, o.total_permits AS p,
           o.base_permits AS bp, if(o.code <> m.code, 1, NULL) AS other
    FROM placed m JOIN placed o USING (csa, year)
)
SELECT code, year, csa, count(*) AS members, structural_gap,
       nullif((sum(w) / sum(bw)) / (sum(p) / sum(bp) + 0), 'nan') AS combined_gap,
       nullif((sum(other * w) / sum(other * bw)) / (sum(other * p) / sum(other * bp) + 0), 'nan') AS neighbour_gap
FROM pairs
GROUP BY ALL
