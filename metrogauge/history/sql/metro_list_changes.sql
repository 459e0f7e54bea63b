SELECT code,
       CASE WHEN o.code IS NULL THEN 'added' WHEN n.code IS NULL THEN 'dropped'
            WHEN o.area IS DISTINCT FROM n.area THEN 'renamed'
            WHEN o.title IS DISTINCT FROM n.title THEN 'retitled' END AS change,
       o.area AS old_area, o.title AS old_title, n.area AS new_area, n.title AS new_title
FROM metros o
FULL JOIN (SELECT * FROM $build_warehouse QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no) = 1) n
USING (code)
WHERE change IS NOT NULL
