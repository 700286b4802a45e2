WITH {order_tables}
SELECT sales_rep_id,
       COUNT(*) AS lines,
       COUNT(DISTINCT ingest_file_name) AS files,
       COUNT(DISTINCT sales_rep_ssn) AS ssn_spellings,
       COALESCE(bool_or(contains(sales_rep_ssn, '-')) AND bool_or(NOT contains(sales_rep_ssn, '-')), false) AS dashed_and_plain,
       COUNT(DISTINCT struct_pack(a := TRY_CAST(replace(sales_rep_ssn, '-', '') AS BIGINT), b := sales_rep_first_name,
                                  c := sales_rep_last_name, d := sales_rep_address, e := sales_rep_city,
                                  f := sales_rep_state, g := TRY_CAST(sales_rep_zip AS INTEGER))) AS rep_records
FROM raw
GROUP BY sales_rep_id
