SELECT title, row_number() OVER (PARTITION BY title ORDER BY area, code) AS list_no, code, area
FROM metros
WHERE title IS NOT NULL
QUALIFY list_no <= 8
