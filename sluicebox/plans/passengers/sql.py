"""DuckDB SQL equivalents of the passenger jobs."""

from sluicebox.functions.sql import count_if, parse_number_sql
from sluicebox.sources.records import MISSING_MARKERS

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'

_SPLIT_CTE = f"""
split AS (
    SELECT *, regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS well_quoted,
           [if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(field, ''))
            FOR field IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] AS fields
    FROM passenger_lines
)"""

_RECORDS_CTE = f"""
{_SPLIT_CTE},
records AS (
    SELECT file_name, line_no,
           [if(field IN {("", *MISSING_MARKERS)}, NULL, field) FOR field IN fields] AS fields
    FROM split WHERE line_text != '' AND well_quoted AND len(fields) <= 6
)"""


def _parse_integer_sql(expr: str, sql_type: str) -> str:
    return rf"if(regexp_full_match({expr}, ' *[+-]?\d+ *'), try_cast({expr} AS {sql_type}), NULL)"


def _parse_double_sql(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return (
        f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS DOUBLE), NULL)"
    )


NAMES_BY_SEX_AND_CLASS = f"""
WITH {_RECORDS_CTE},
passengers AS (
    SELECT fields[4] AS sex, {_parse_double_sql("fields[2]")} AS class, (fields[3] IS NOT NULL)::INT AS named
    FROM records WHERE fields[4] IS NOT NULL AND fields[2] IS NOT NULL
)
SELECT sex, (sum(named) FILTER (class = 1))::BIGINT AS class_1,
       (sum(named) FILTER (class = 2))::BIGINT AS class_2,
       (sum(named) FILTER (class = 3))::BIGINT AS class_3
FROM passengers GROUP BY sex
"""

INFERRED_COLUMNS = f"WITH {_RECORDS_CTE} " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {column_no} AS column_no,
           CASE WHEN count(value) > count({_parse_double_sql("value")}) THEN 'text'
                WHEN count(value) = nullif(count({_parse_integer_sql("value", "BIGINT")}), 0) THEN 'integer'
                ELSE 'number' END AS inferred_type,
           count(value) AS present_count, {count_if("value IS NULL")} AS missing_count,
           coalesce(if(inferred_type = 'text', sum(length(value)), sum({_parse_double_sql("value")})), 0)
               AS total
    FROM (SELECT fields[{column_no}] AS value FROM records)
    """
    for column_no, name in enumerate(
        ("Survived", "Pclass", "Name", "Sex", "Age", "Fare"), 1
    )
)

VALID_FILE_ROWS = f"""
WITH {_SPLIT_CTE},
typed AS (
    SELECT file_name, {_parse_integer_sql("fields[1]", "INT")} AS survived,
           {_parse_integer_sql("fields[2]", "INT")} AS pclass, fields[3] AS name, fields[4] AS sex,
           {parse_number_sql("fields[5]", "DECIMAL(10,2)")} AS age,
           {parse_number_sql("fields[6]", "DECIMAL(10,2)")} AS fare,
           well_quoted AND len(fields) = 6
               AND list_count([survived, pclass, age, fare]) = list_count(fields[:2] || fields[5:])
               AS sound
    FROM split
)
SELECT * EXCLUDE (sound) FROM typed QUALIFY bool_and(sound) OVER (PARTITION BY file_name)
"""

# Baseline for the survival model: the training-set survival rate for each sex and class.
SURVIVAL_RATES = f"""
WITH {_RECORDS_CTE},
passengers AS (
    SELECT file_name, line_no, fields[4] AS sex, fields[2] AS class, line_no % 5 = 0 AS held_out,
           {_parse_double_sql("fields[1]")} AS label, if(label IN (0, 1), label, NULL)::INT AS survived,
           if(held_out, NULL, survived) AS seen
    FROM records
)
SELECT file_name, line_no, survived, held_out,
       coalesce(avg(seen) FILTER (sex || class IS NOT NULL) OVER (PARTITION BY sex, class),
                avg(seen) OVER ()) AS rate
FROM passengers
"""
