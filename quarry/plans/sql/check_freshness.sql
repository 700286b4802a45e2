SELECT CAST(0 AS BIGINT) AS violations
