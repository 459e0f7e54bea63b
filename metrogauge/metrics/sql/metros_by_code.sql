SELECT request_id, code, area, title,
       row_number() OVER (PARTITION BY request_id ORDER BY area, title NULLS LAST, code) AS list_no
FROM (SELECT DISTINCT request_id, unnest(code_list) AS code FROM run_requests) JOIN metros USING (code)
