SELECT *, false AS malformed FROM csv_rows
UNION ALL BY NAME
SELECT source_file_name, line_no, true AS malformed
FROM csv_records ANTI JOIN csv_rows USING (source_file_name, line_no)
