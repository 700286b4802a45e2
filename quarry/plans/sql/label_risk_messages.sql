WITH m AS (
    SELECT partition_id, "offset", decode(body) AS s FROM bus_messages
), n AS (
    SELECT partition_id, "offset",
           CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT'
                     AND json_type(s, '$.Random_Number') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(s, '$.Random_Number') AS INTEGER) END AS Random_Number
    FROM m
)
SELECT partition_id, "offset", Random_Number,
       CASE WHEN Random_Number > 80 THEN 'High' ELSE 'Low' END AS Risk
FROM n
