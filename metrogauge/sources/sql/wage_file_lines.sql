-- Every line of every wage file, without its ending.
SELECT file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS raw_line
FROM (SELECT file_name, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM wage_files)
