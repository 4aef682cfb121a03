"""DuckDB SQL equivalents of the people queries."""

from sluicebox.functions.sql import GATE_STATUS_SQL, count_if, first_word, total

_CSV_ROUND_TRIP_COLUMNS = """
    id, nullif(name, '') AS name, age, salary, nullif(occupations, '') AS occupations,
    nullif(address, '') AS address, nullif(education_level, '') AS education_level,
    nullif(department, '') AS department, experience_years"""

_PROCESSED_CTE = f"""
processed AS (
    SELECT {_CSV_ROUND_TRIP_COLUMNS},
           CASE WHEN salary >= 70000 THEN 'High' WHEN salary >= 50000 THEN 'Medium' ELSE 'Low' END
               AS salary_category,
           {first_word("address")} AS city,
           CASE WHEN age < 30 THEN 'Young' WHEN age < 50 THEN 'Middle-aged' ELSE 'Senior' END
               AS age_category,
           CASE WHEN experience_years < 3 THEN 'Junior' WHEN experience_years < 7 THEN 'Middle'
                ELSE 'Senior' END AS experienced_person
    FROM people
)"""

_SUMMARY_CTE = f"""
cities AS (
    SELECT city, count(*) AS n FROM kept WHERE city IS NOT NULL
    GROUP BY city ORDER BY n DESC, city LIMIT 5
),
summary AS (
    SELECT count(*) AS total_records, (SELECT count(*) FROM people) - count(*) AS rejected_records,
           avg(salary) AS avg_salary, avg(age) AS avg_age,
           {count_if("salary_category = 'High'")} AS high_salary_count,
           {count_if("salary_category = 'Medium'")} AS medium_salary_count,
           {count_if("salary_category = 'Low'")} AS low_salary_count,
           {count_if("age_category = 'Young'")} AS young_count,
           {count_if("age_category = 'Middle-aged'")} AS middle_aged_count,
           {count_if("age_category = 'Senior'")} AS senior_count,
           count(DISTINCT city) AS unique_cities,
           (SELECT coalesce(list(city ORDER BY n DESC, city), []) FROM cities) AS top_cities,
           (SELECT coalesce(list(n ORDER BY n DESC), []) FROM cities) AS top_city_counts
    FROM kept
)"""

_SALARY_AGGREGATES = """
    count(*) AS headcount, avg(salary) AS mean_salary, min(salary) AS min_salary,
    max(salary) AS max_salary"""

PROCESSED_PEOPLE = f"WITH {_PROCESSED_CTE} SELECT * FROM processed"

VALIDATED_SUMMARY = f"""
WITH {_PROCESSED_CTE},
kept AS (
    FROM processed
    WHERE name || address || education_level || department IS NOT NULL AND age BETWEEN 16 AND 100
      AND salary BETWEEN 20000 AND 150000 AND experience_years BETWEEN 0 AND 48
),
{_SUMMARY_CTE}
SELECT * FROM summary
"""

SUMMARY_LINES = f"""
WITH {_PROCESSED_CTE}, kept AS (FROM processed), {_SUMMARY_CTE},
ranking AS (
    SELECT string_agg(printf('''%s'': %d', city, n), ', ' ORDER BY n DESC, city) FROM cities
),
report AS (
    SELECT [
        'Сводка по обработанным данным:',
        printf('Всего записей: %d', total_records),
        printf('Средняя зарплата: %.2f рублей', coalesce(avg_salary, 'nan'::DOUBLE)),
        printf('Средний возраст: %.2f лет', coalesce(avg_age, 'nan'::DOUBLE)),
        printf('Высокая зарплата: %d чел.', high_salary_count),
        printf('Средняя зарплата: %d чел.', medium_salary_count),
        printf('Низкая зарплата: %d чел.', low_salary_count),
        printf('Молодые (до 30): %d чел.', young_count),
        printf('Среднего возраста (30-49): %d чел.', middle_aged_count),
        printf('Пожилые (50+): %d чел.', senior_count),
        printf('Уникальных городов: %d', unique_cities),
        concat('Топ-5 городов: {{', (FROM ranking), '}}')
    ] AS lines
    FROM summary
)
SELECT generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM report
"""

INPUT_CHECKS = f"""
WITH counted AS (
    SELECT MAP {{
        'the file has rows': (count(*) = 0)::BIGINT,
        'the name column exists': 0,
        'the address column exists': 0,
        'name is present': {count_if("coalesce(name, '') = ''")},
        'address is present': {count_if("coalesce(address, '') = ''")},
        'education_level is present': {count_if("coalesce(education_level, '') = ''")},
        'department is present': {count_if("coalesce(department, '') = ''")},
        'age is 16 to 100': count(*) - {count_if("age BETWEEN 16 AND 100")},
        'salary is 20000 to 150000': count(*) - {count_if("salary BETWEEN 20000 AND 150000")},
        'experience_years is 0 to 48': count(*) - {count_if("experience_years BETWEEN 0 AND 48")}
    }} AS found
    FROM people
),
checks AS (
    SELECT unnest(range(1, 11))::INT AS check_no, unnest(map_keys(found)) AS check_name,
           unnest(map_values(found)) AS violations
    FROM counted
)
SELECT *, {GATE_STATUS_SQL} FROM checks
"""

MOST_FREQUENT_VALUES = f"""
WITH {_PROCESSED_CTE},
cells AS (
    SELECT unnest(['city', 'name', 'occupations', 'education_level', 'department']) AS column_name,
           unnest([city, name, occupations, education_level, department]) AS top_value
    FROM processed
)
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, top_value)::INT AS place,
       top_value, count(*) AS frequency
FROM cells WHERE top_value IS NOT NULL GROUP BY column_name, top_value QUALIFY place <= 5
"""

SALARIES_BY_AGE = f"""
WITH {_PROCESSED_CTE}
SELECT age_category, {_SALARY_AGGREGATES},
       {count_if("salary_category = 'High'")} AS high_count,
       {count_if("salary_category = 'Medium'")} AS medium_count,
       {count_if("salary_category = 'Low'")} AS low_count
FROM processed GROUP BY age_category
"""

DEPARTMENT_STATISTICS = f"""
SELECT department, {_SALARY_AGGREGATES}, avg(age) AS mean_age, avg(experience_years) AS mean_experience
FROM people WHERE department != '' GROUP BY department
"""

DEPARTMENT_TOTALS = f"""
SELECT nullif(department, '') AS department, count(*) AS row_count, {total("salary")} AS salary_sum
FROM people GROUP BY 1
"""

EXPERIENCED_PEOPLE = (
    f"SELECT {_CSV_ROUND_TRIP_COLUMNS} FROM people WHERE experience_years > 3"
)

ANOMALOUS_PEOPLE = """
WITH ranked AS (
    SELECT *, quantile_cont(salary, 0.25) OVER () AS q1, quantile_cont(salary, 0.75) OVER () AS q3,
           count(id) OVER (PARTITION BY id) AS holders
    FROM people
)
SELECT id, age, salary, experience_years, holders > 1 AS repeated_id,
       coalesce(experience_years > age - 17, false) AS impossible_experience,
       coalesce(salary < q1 - 1.5 * (q3 - q1) OR salary > q3 + 1.5 * (q3 - q1), false)
           AS salary_outlier
FROM ranked WHERE repeated_id OR impossible_experience OR salary_outlier
"""

BRANCH_DIFFERENCES = f"""
SELECT * FROM (
    SELECT * EXCLUDE (is_csv), {count_if("is_csv")} AS csv_rows,
           {count_if("NOT is_csv")} AS json_rows
    FROM (SELECT {_CSV_ROUND_TRIP_COLUMNS}, true AS is_csv FROM people
          UNION ALL SELECT *, false FROM people)
    GROUP BY ALL
)
WHERE csv_rows != json_rows
"""
