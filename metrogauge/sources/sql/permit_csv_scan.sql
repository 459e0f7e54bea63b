WITH lines AS (
    SELECT file_path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT file_path, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM permit_files)
    WHERE regexp_matches(file_path, '(\A|/)CBSA_[0-9]{4}_(0[1-9]|1[0-2])\.csv\z')
), records AS (
    SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS row_no,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines WHERE line <> ''
), headers AS (
    SELECT file_path, fields AS titles, [if(t = '2 Unit', '2 Units', t) FOR t IN fields] AS plural,
           [list_position(plural, t) FOR t IN ['CSA', 'CBSA', 'Name', 'Total', '1 Unit', '2 Units', '3 and 4 Units',
                                               '5 Units or More', 'Num of Structures With 5 Units or More']] AS places,
           [i FOR i IN range(1, len(fields) + 1) IF NOT list_contains(places, i)] AS others
    FROM records WHERE row_no = 0 AND list_has_all(fields, ['CBSA', 'Name', 'Total'])
), bound AS (
    SELECT *, [try_cast(regexp_extract(fields[i], '\A(-?[0-9]{1,18})(\.0)?\z', 1) AS BIGINT) FOR i IN places] AS n
    FROM headers JOIN records USING (file_path) WHERE row_no > 0
)
SELECT file_path, row_no, file_path[-11:-8]::BIGINT AS year, file_path[-6:-5]::BIGINT AS month,
       n[1] AS csa, n[2] AS cbsa, nullif(fields[places[3]], '') AS name, n[4] AS total, n[5] AS units_1,
       n[6] AS units_2, n[7] AS units_3_4, n[8] AS units_5_plus, n[9] AS structures_5_plus,
       [titles[i] FOR i IN others] AS other_names, [nullif(fields[i], '') FOR i IN others] AS other_cells
FROM bound
