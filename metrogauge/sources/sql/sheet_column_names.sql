WITH stripped AS (
    SELECT file_path, row_no, generate_subscripts(cells, 1) AS col_no,
           regexp_replace(unnest(cells), '\A[[:space:]]+|[[:space:]]+\z', '', 'g') AS cell
    FROM permit_sheet_rows
), labelled AS (
    SELECT file_path, min(row_no) FILTER (WHERE regexp_full_match(cell, '[Cc][Bb]?[Ss][Aa]')) AS label_row
    FROM stripped GROUP BY ALL
), titles AS (
    SELECT file_path, col_no, row_no AS header_row, label_row IS NOT NULL AS by_label,
           if(lower(coalesce(cell, '')) IN ('', 'nan'), 'nan', cell) AS title
    FROM stripped JOIN labelled USING (file_path)
    WHERE row_no = coalesce(label_row, 6)
)
SELECT file_path, col_no, header_row, by_label,
       title || CASE use_no WHEN 1 THEN '' WHEN 2 THEN '_year_to_date' ELSE '_year_to_date_' || (use_no - 1) END
           AS column_name
FROM (SELECT *, row_number() OVER (PARTITION BY file_path, title ORDER BY col_no) AS use_no FROM titles)
