SELECT Name, Age, Course, CAST(NULL AS VARCHAR) AS Category FROM student_roster
UNION ALL
SELECT Name, Age, Course, 'Student' FROM student_roster
