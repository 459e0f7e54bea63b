WITH blanks AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blank),
kept AS (
    SELECT * FROM permit_report_lines, blanks
    WHERE line_no >= 12 AND trim(line_text, blank) <> ''
    QUALIFY NOT bool_or(trim(line_text, blank)[1] = '*') OVER (PARTITION BY file_path ORDER BY line_no)
), paired AS (
    SELECT *, regexp_matches(line_text[50:], '[0-9]') AS whole,
           lead(line_text) OVER (PARTITION BY file_path ORDER BY line_no) AS next_text
    FROM kept
)
SELECT file_path, line_no, trim(line_text[1:9], blank) AS code_text,
       trim(CASE WHEN whole THEN line_text[11:49]
                 WHEN regexp_matches(next_text, '^[0-9]') THEN line_text[11:]
                 ELSE trim(line_text[11:], blank) || ' ' || trim(next_text[1:49], blank) END, blank) AS name,
       trim(CASE WHEN whole THEN line_text[50:]
                 WHEN regexp_matches(next_text, '^[0-9]') THEN ''
                 ELSE next_text[50:] END, blank) AS data_text
FROM paired
WHERE regexp_matches(line_text, '^[0-9]') AND (whole OR next_text IS NOT NULL)
