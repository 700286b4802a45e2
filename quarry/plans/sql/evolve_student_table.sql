WITH t1 AS (
    SELECT Name, Age, Course, CAST(NULL AS VARCHAR) AS Category FROM student_roster
    UNION ALL
    SELECT Name, Age, Course, 'Student' FROM student_roster
), t2 AS (
    SELECT *, CAST(NULL AS VARCHAR) AS State FROM t1
    UNION ALL
    SELECT *, CASE WHEN Age > 22 THEN 'UP' ELSE 'MP' END FROM t1
), t3 AS (
    SELECT * FROM t2
    UNION ALL
    SELECT Name, CASE WHEN Age = 21 THEN 20 ELSE Age END, Course, Category, State FROM t2
)
SELECT * FROM t3
UNION ALL
SELECT replace(Name, 'Kapil', 'Kajal'), Age, Course, Category, State FROM t3
