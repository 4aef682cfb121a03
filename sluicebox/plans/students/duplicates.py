"""Entity resolution: identify signups that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sluicebox.operators.components import link_rows
from sluicebox.plans.students.model import email_key, phone_key


def group_duplicate_signups(signups: DataFrame) -> DataFrame:
    """Return each ``signup_no`` with its duplicate group's ID (the first signup) and size.

    People change their email and phone at different times, so a match on either links two signups.
    Groups are the connected components formed by those links.
    """
    match_keys = {"email": email_key(col("email")), "phone": phone_key(col("phone"))}
    return link_rows(signups.withColumns(match_keys), "signup_no", list(match_keys))
