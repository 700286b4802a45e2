SELECT CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS problem,
       CAST(NULL AS VARCHAR) AS expected_type, CAST(NULL AS VARCHAR) AS actual_type
WHERE false
