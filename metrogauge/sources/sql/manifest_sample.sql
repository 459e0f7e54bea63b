SELECT * FROM $raw_manifest WHERE year = 2019 ORDER BY file_name LIMIT 10
