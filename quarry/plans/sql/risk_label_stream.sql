WITH m AS (
    SELECT decode(body) AS s FROM bus_messages
), n AS (
    SELECT CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT'
                     AND json_type(s, '$.Random_Number') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(s, '$.Random_Number') AS INTEGER) END AS Random_Number
    FROM m
)
SELECT CASE WHEN Random_Number IS NULL THEN '{"Risk":"Low"}'
            ELSE '{"Random_Number":' || Random_Number || ',"Risk":"'
                 || CASE WHEN Random_Number > 80 THEN 'High' ELSE 'Low' END || '"}' END AS body
FROM n
