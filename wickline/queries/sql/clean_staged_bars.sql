WITH
${staged_rows},
${typed_rows}
SELECT * EXCLUDE (file_path, row_in_file) FROM typed_rows
