WITH
${staged_rows},
${typed_rows}
SELECT * FROM typed_rows
