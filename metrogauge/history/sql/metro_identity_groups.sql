WITH RECURSIVE names AS (
    SELECT DISTINCT cbsa, nullif(lower(trim(metro_name, ' ')), '') AS name FROM permit_rows WHERE cbsa IS NOT NULL
), reach(cbsa, other) AS (
    SELECT cbsa, cbsa FROM names
    UNION
    SELECT reach.cbsa, b.cbsa FROM reach JOIN names a ON a.cbsa = other JOIN names b ON b.name = a.name
), latest AS (
    SELECT cbsa AS other, max([data_year, data_month]) AS last_seen FROM permit_rows GROUP BY ALL
)
SELECT cbsa, min(other) AS group_code, count(*) AS group_size,
       first(other ORDER BY last_seen DESC, other) AS current_code, min(code) AS listed_code
FROM reach JOIN latest USING (other) LEFT JOIN metros ON code = other
GROUP BY cbsa
