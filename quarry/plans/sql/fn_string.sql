SELECT file_name, line_no,
       length(line) AS line_length,
       trim(substring(line, 1, 15)) AS first_field,
       replace(trim(substring(line, 136, 15)), '-', '') AS ssn_digits,
       string_split_regex(file_name, '[-.]')[1] AS file_year,
       string_split_regex(file_name, '[-.]')[2] AS file_batch
FROM order_file_lines
WHERE file_name LIKE '%.txt'
