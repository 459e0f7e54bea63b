WITH entries AS (
    SELECT code, industry_code,
           total_wages / sqrt(sum(total_wages::DOUBLE * total_wages) OVER (PARTITION BY code)) AS weight
    FROM $industry_annual_wages JOIN metros ON code = cbsa_code
    WHERE year = 2024 AND agglvl_code = 44 AND own_code = 5 AND total_wages > 0
), pairs AS (
    SELECT a.code, b.code AS peer_code,
           round(sum(if(a.industry_code = b.industry_code, a.weight * b.weight, 0)), 12) AS similarity
    FROM entries a JOIN entries b ON a.code <> b.code
    GROUP BY ALL
)
SELECT code, row_number() OVER (PARTITION BY code ORDER BY similarity DESC, peer_code) AS peer_rank, peer_code,
       similarity
FROM pairs
QUALIFY peer_rank <= 5
