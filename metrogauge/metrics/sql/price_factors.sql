-- What a dollar of each year is worth in 2024.
SELECT data_year AS year, (SELECT cpi FROM price_index WHERE data_year = 2024 AND cpi > 0) / cpi AS factor
FROM price_index
WHERE cpi > 0
