"""DuckDB reference queries for the school jobs."""

from sluicebox.functions.sql import count_if, total

LOAD_COUNTS = f"""
WITH s AS (
    SELECT *, greatest(length(first_name), length(last_name), length(email) - 50, 0) > 50 AS long
    FROM students
),
c AS (SELECT *, greatest(length(course_name), length(instructor), 0) > 100 AS long FROM courses),
judged(table_name, long, orphan) AS (
    SELECT 'students', long, false FROM s
    UNION ALL
    SELECT 'courses', long, false FROM c
    UNION ALL
    SELECT 'enrollments', coalesce(length(grade), 0) > 1,
           student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM s WHERE NOT long)
           OR course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM c WHERE NOT long)
    FROM enrollments
)
SELECT table_name, count(long) AS rows_read, {count_if("long")} AS too_long,
       {count_if("orphan AND NOT long")} AS orphans,
       {count_if("NOT orphan AND NOT long")} AS rows_loaded, rows_loaded AS rows_stored
FROM (SELECT unnest(['students', 'courses', 'enrollments']) AS table_name)
LEFT JOIN judged USING (table_name) GROUP BY table_name
"""

GRADES_BY_COURSE = f"""
SELECT course_id, course_name, count(enrollment_id) AS enrollment_count,
       count(DISTINCT student_id) AS student_count,
       {count_if("grade = 'A'")} AS grade_a, {count_if("grade = 'B'")} AS grade_b,
       {count_if("grade = 'C'")} AS grade_c, {count_if("grade = 'D'")} AS grade_d,
       {count_if("grade = 'F'")} AS grade_f, count(enrollment_id) - count(grade) AS ungraded,
       count(grade) - grade_a - grade_b - grade_c - grade_d - grade_f AS other_grades
FROM courses LEFT JOIN enrollments USING (course_id) GROUP BY course_id, course_name
"""

CREDITS_BY_STUDENT = f"""
WITH taken AS (
    SELECT student_id, course_id, credits, max(enrollment_date) AS enrolled
    FROM enrollments JOIN courses USING (course_id) GROUP BY ALL
)
SELECT student_id, first_name, last_name, count(course_id) AS course_count,
       {total("credits")} AS total_credits, max(enrolled) AS last_enrolled
FROM students LEFT JOIN taken USING (student_id) GROUP BY ALL
"""
