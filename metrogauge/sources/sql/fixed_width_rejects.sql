SELECT file_path, line_no, code_text, name, data_text, reason FROM $judged_report_records WHERE reason IS NOT NULL
