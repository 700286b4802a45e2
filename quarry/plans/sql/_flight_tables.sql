trav_src AS (
    SELECT booking_id,
           CASE WHEN json_type(travellerdetails) = 'OBJECT' THEN '[' || travellerdetails || ']'
                ELSE travellerdetails END AS arr
    FROM flight_bookings
    WHERE json_valid(travellerdetails) AND json_type(travellerdetails) IN ('ARRAY', 'OBJECT')
), travellers AS (
    SELECT booking_id, CAST(i - 1 AS INTEGER) AS pax_pos,
           json_extract_string(x, '$.title') AS title,
           json_extract_string(x, '$.first_name') AS first_name,
           json_extract_string(x, '$.last_name') AS last_name,
           json_extract_string(x, '$.pax_type') AS pax_type,
           json_extract_string(x, '$.dob') AS dob,
           json_extract_string(x, '$.frequent_flyer_no') AS frequent_flyer_no
    FROM trav_src, unnest(CAST(arr AS JSON[])) WITH ORDINALITY AS u(x, i)
), segments_raw AS (
    SELECT booking_id, CAST(i - 1 AS INTEGER) AS seg_pos, x
    FROM (SELECT * FROM flight_bookings WHERE json_valid(bookjson) AND json_type(bookjson) = 'ARRAY') b,
         unnest(CAST(bookjson AS JSON[])) WITH ORDINALITY AS u(x, i)
), segments AS (
    SELECT booking_id, seg_pos,
           json_extract_string(x, '$.flight_no') AS flight_no,
           json_extract_string(x, '$.origin') AS origin,
           json_extract_string(x, '$.destination') AS destination,
           json_extract_string(x, '$.dep_date') AS dep_date,
           json_extract_string(x, '$.cabin') AS cabin
    FROM segments_raw
), baggage_src AS (
    SELECT booking_id, seg_pos,
           CASE WHEN json_type(x, '$.ssrcode_baggage') = 'OBJECT' THEN '[' || json_extract(x, '$.ssrcode_baggage') || ']'
                WHEN json_type(x, '$.ssrcode_baggage') = 'ARRAY' THEN CAST(json_extract(x, '$.ssrcode_baggage') AS VARCHAR) END AS arr
    FROM segments_raw
), meal_src AS (
    SELECT booking_id, seg_pos,
           CASE WHEN json_type(x, '$.ssrcode_meal') = 'OBJECT' THEN '[' || json_extract(x, '$.ssrcode_meal') || ']'
                WHEN json_type(x, '$.ssrcode_meal') = 'ARRAY' THEN CAST(json_extract(x, '$.ssrcode_meal') AS VARCHAR) END AS arr
    FROM segments_raw
), fare_src AS (
    SELECT booking_id, seg_pos,
           CASE WHEN json_type(x, '$.fare') = 'OBJECT' THEN '[' || json_extract(x, '$.fare') || ']'
                WHEN json_type(x, '$.fare') = 'ARRAY' THEN CAST(json_extract(x, '$.fare') AS VARCHAR) END AS arr
    FROM segments_raw
), tax_src AS (
    SELECT booking_id, seg_pos,
           CASE WHEN json_type(x, '$.fare_tax_1') = 'OBJECT' THEN '[' || json_extract(x, '$.fare_tax_1') || ']'
                WHEN json_type(x, '$.fare_tax_1') = 'ARRAY' THEN CAST(json_extract(x, '$.fare_tax_1') AS VARCHAR) END AS arr
    FROM segments_raw
),
baggage AS (
    SELECT booking_id, seg_pos, CAST(i - 1 AS INTEGER) AS bag_pos,
           json_extract_string(e, '$.code') AS Code,
           TRY_CAST(json_extract_string(e, '$.fare') AS DOUBLE) AS Fare,
           TRY_CAST(json_extract_string(e, '$.originalfare') AS DOUBLE) AS OriginalFare
    FROM baggage_src, unnest(CAST(arr AS JSON[])) WITH ORDINALITY AS u(e, i)
), meals AS (
    SELECT booking_id, seg_pos, CAST(i - 1 AS INTEGER) AS meal_pos,
           json_extract_string(e, '$.code') AS code,
           json_extract_string(e, '$.desc') AS "desc",
           TRY_CAST(json_extract_string(e, '$.fare') AS DOUBLE) AS fare
    FROM meal_src, unnest(CAST(arr AS JSON[])) WITH ORDINALITY AS u(e, i)
), fares AS (
    SELECT booking_id, seg_pos, CAST(i - 1 AS INTEGER) AS fare_pos,
           json_extract_string(e, '$.currency') AS currency,
           TRY_CAST(json_extract_string(e, '$.base') AS DOUBLE) AS base,
           TRY_CAST(json_extract_string(e, '$.total') AS DOUBLE) AS total
    FROM fare_src, unnest(CAST(arr AS JSON[])) WITH ORDINALITY AS u(e, i)
), taxes AS (
    SELECT booking_id, seg_pos, CAST(i - 1 AS INTEGER) AS tax_pos,
           json_extract_string(e, '$.code') AS code,
           TRY_CAST(json_extract_string(e, '$.amount') AS DOUBLE) AS amount
    FROM tax_src, unnest(CAST(arr AS JSON[])) WITH ORDINALITY AS u(e, i)
)
