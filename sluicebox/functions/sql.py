"""DuckDB equivalents of the column functions, used in the reference SQL for tests."""

# Characters with the Unicode White_Space property.
_WHITE_SPACE = r"\t-\r\x{85}\p{Z}"

_TIMESTAMP_PATTERN = (
    r"(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)"
    r"(Z|[+-](0\d|1[0-5]):[0-5]\d)?"
)


def parse_date_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'
                     THEN try_cast({text} AS DATE) END"""


def parse_month_sql(text: str) -> str:
    return f"CASE WHEN {parse_date_sql(text)} IS NOT NULL THEN {text}[:7] END"


def parse_timestamp_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') AND {text} >= '0001'
                    THEN try_cast(regexp_extract({text}, '{_TIMESTAMP_PATTERN}', 1) AS TIMESTAMP) END"""


def parse_number_sql(text: str, sql_type: str = "DOUBLE") -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?\d+(\.\d+)? *')
                     THEN try_cast({text} AS {sql_type}) END"""


def first_word(text: str) -> str:
    return f"nullif(regexp_extract({text}, '[^{_WHITE_SPACE}]+'), '')"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def total(value: str) -> str:
    return f"coalesce(sum({value}), 0)::BIGINT"


def verdict(violations: str) -> str:
    return f"if({violations} = 0, 'passed', 'failed')"


VALUE_STATS_SQL = """
    count(value) AS value_count, avg(value) AS mean,
    list_stddev_samp([it - min(value) FOR it IN list(value)]) AS stddev,
    min(value) AS minimum, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75, max(value) AS maximum"""

GATE_STATUS_SQL = f"""
    {verdict("violations")} AS status,
    coalesce(check_no = min(check_no) FILTER (violations > 0) OVER (), false) AS stops_job"""
