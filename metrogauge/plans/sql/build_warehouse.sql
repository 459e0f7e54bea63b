WITH parsed AS (
    SELECT line_no, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
                     FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM metro_list_lines
    QUALIFY row_number() OVER (ORDER BY line_no) > 1
)
SELECT line_no, try_cast(fields[1] AS BIGINT) AS code, nullif(fields[2], '') AS area, nullif(fields[3], '') AS title
FROM parsed
WHERE len(fields) = 3 AND regexp_full_match(fields[1], ' *[0-9]{1,18} *')
