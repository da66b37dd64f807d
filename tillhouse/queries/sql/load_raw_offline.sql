-- uses: extracts
SELECT file_path, source_row_num, * EXCLUDE (source_name, is_new, file_path, source_row_num) FROM offline_extract_rows
