"""DuckDB reference queries for the student jobs."""

import string

_VALID_SIGNUPS_CTE = """
fitting AS (
    FROM student_signups
    WHERE greatest(length(name), length(email), 0) <= 100 AND coalesce(length(phone), 0) <= 15
)"""

_LOWER_EMAIL = (
    f"translate(email, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_EMAIL_KEY = f"nullif(nullif(trim({_LOWER_EMAIL}, ' '), ''), 'none@campus.example')"


def _numbered_signups_sql(loaded_at: str) -> str:
    return f"""
    WITH {_VALID_SIGNUPS_CTE}
    SELECT (SELECT coalesce(max(id), 0) FROM student_roster)
               + row_number() OVER (ORDER BY signup_no) AS id,
           name, age, TIMESTAMP '{loaded_at}' AS created_at, email, phone, registration_date
    FROM fitting
    """


FULL_ROSTER = "SELECT * FROM student_roster"

ROSTER_WITH_SIGNUPS = f"{_numbered_signups_sql('2026-01-01')} UNION ALL {FULL_ROSTER}"

RELOADED_ROSTER = _numbered_signups_sql("2026-01-02")

SIGNUPS_WITH_NEW_EMAILS = f"""
WITH {_VALID_SIGNUPS_CTE}
SELECT * FROM fitting ANTI JOIN student_roster USING (email)
QUALIFY email IS NULL OR signup_no = min(signup_no) OVER (PARTITION BY email)
"""

ROSTER_WITH_LATEST_CONTACTS = f"""
WITH latest AS (
    SELECT {_EMAIL_KEY} AS contact, phone AS new_phone, registration_date AS new_date
    FROM student_signups WHERE length(phone) <= 15
    QUALIFY signup_no = max(signup_no) OVER (PARTITION BY contact)
)
SELECT id, name, age, created_at, email, coalesce(new_phone, phone) AS phone,
       coalesce(new_date, registration_date) AS registration_date
FROM student_roster LEFT JOIN latest ON contact = {_EMAIL_KEY}
"""

SUMMARY_METRICS = """
SELECT 'Количество студентов ' AS label, count(name)::DOUBLE AS metric_value FROM student_roster
UNION ALL
SELECT 'Cредний возраст', (sum(age) * 1000 // nullif(count(age), 0) * 0.001)::DECIMAL(18,2)::DOUBLE
FROM student_roster
"""

AGE_DISTRIBUTION = """
SELECT age, count(*) AS student_count, count(*) / (SELECT count(*) FROM student_roster) AS share
FROM student_roster GROUP BY age
"""

SIGNUP_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT signup_no, 'email ' || {_EMAIL_KEY} AS contact FROM student_signups
    UNION ALL
    SELECT signup_no, nullif(nullif(regexp_replace(phone, '[^0-9]', '', 'g'), ''), '999000000000')
    FROM student_signups
),
reach(signup_no, reached) AS (
    SELECT signup_no, signup_no FROM student_signups
    UNION
    SELECT reach.signup_no, far.signup_no
    FROM reach JOIN contacts near ON near.signup_no = reached JOIN contacts far USING (contact)
)
SELECT signup_no, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY signup_no
"""
