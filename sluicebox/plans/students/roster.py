"""Inserts, updates and schema migration for the student table."""

import logging
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from sluicebox.execution import run_concurrently
from sluicebox.functions.times import timestamp_ntz_literal
from sluicebox.operators import loading
from sluicebox.operators.conform import validate_for_table
from sluicebox.operators.joins import lookup
from sluicebox.operators.ranking import last_per_key
from sluicebox.plans.students.model import ROSTER, SIGNUP, email_key
from sluicebox.sources import catalog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SignupAudit:
    """Signup counts by load outcome, and the table's row count after the load."""

    rows_read: int
    set_aside: int
    skipped: int
    inserted: int
    rows_stored: int


def insert_signups(
    signups: DataFrame,
    table: str,
    loaded_at: datetime,
    quarantine: str,
    *,
    run: str | None = None,
    unique: str | None = None,
    truncate: bool = False,
    strict: bool = False,
) -> tuple[DataFrame, SignupAudit]:
    """Append signups in ``signup_no`` order with new IDs; return those inserted and the audit.

    The append is atomic: readers see either all of the new rows or none of them.

    Args:
        loaded_at: The ``created_at`` value for the new rows.
        quarantine: Output path for signups that exceed the table's column length limits.
        run: Idempotency key that makes the load safe to retry after a failure at any point. Once
            its rows are visible, a retry is a no-op. Rejected rows go to the ``run=<name>``
            subdirectory of ``quarantine``.
        unique: Column to deduplicate on, such as ``email``. Signups whose value already exists in
            the table or in an earlier signup are skipped, which also makes reruns safe. If
            omitted, all valid signups are appended.
        truncate: Truncate the table first. Previous IDs are not reused.
        strict: Fail on an invalid signup before modifying the table.
    """
    spark = signups.sparkSession
    catalog.create_table(spark, table, ROSTER)
    validation = validate_for_table(signups, SIGNUP)
    if run is not None:
        quarantine = f"{quarantine}/run={quote(run, safe='')}"
        if catalog.has_appended(spark, table, run):
            log.info("%s: %s is loaded already", table, run)
            noop_audit = SignupAudit(
                0, 0, 0, 0, catalog.read_table(spark, table).count()
            )
            return validation.accepted.limit(0), noop_audit
    rows_read, rows_quarantined = run_concurrently(
        spark, signups.count, lambda: validation.quarantine(quarantine, strict)
    )
    if truncate:
        loading.truncate_preserving_id_sequence(spark, table, ROSTER.key)
    insert_df = validation.accepted
    if unique is not None:
        existing_df = catalog.read_table(spark, table)
        insert_df = loading.drop_key_conflicts(
            insert_df, existing_df, unique, ["signup_no"]
        )
    defaults = {"created_at": timestamp_ntz_literal(loaded_at)}
    rows_inserted = loading.insert_with_ids(
        insert_df, table, ROSTER.key, ["signup_no"], defaults, run
    )

    rows_skipped = rows_read - rows_quarantined - rows_inserted
    audit = SignupAudit(
        rows_read,
        rows_quarantined,
        rows_skipped,
        rows_inserted,
        spark.table(table).count(),
    )
    log.info("%s: %s", table, audit)
    return insert_df, audit


def update_contacts(signups: DataFrame, table: str) -> int:
    """Update student phones from the latest signup per email; return the matched student count.

    The registration date is also updated unless the signup's is null. Signups whose phone is null
    or too long for the column are ignored. A failed update leaves the table unchanged.
    """
    join_key = email_key(col("email")).alias("contact")
    valid_df = validate_for_table(signups, ROSTER.only("phone")).accepted.filter(
        "phone IS NOT NULL"
    )
    candidates_df = valid_df.select(
        join_key,
        "signup_no",
        col("phone").alias("new_phone"),
        col("registration_date").alias("new_date"),
    )
    latest_df = last_per_key(candidates_df, ["contact"], ["signup_no"])
    roster = catalog.read_table(signups.sparkSession, table)
    updated_df = lookup(
        roster.select("*", join_key), latest_df, ["contact"], derived=True
    ).withColumns(
        {
            "phone": coalesce("new_phone", "phone"),
            "registration_date": coalesce("new_date", "registration_date"),
        }
    )
    written_df = catalog.replace_rows(
        updated_df.select(*roster.columns, "signup_no"), table
    )
    rows_matched = written_df.filter("signup_no IS NOT NULL").count()
    log.info("%s: %d students matched a signup", table, rows_matched)
    return rows_matched


def migrate_schema(spark: SparkSession, table: str) -> list[str]:
    """Idempotently add missing contact columns to a legacy student table; return their names."""
    added_columns = catalog.add_missing_columns(spark, table, ROSTER)
    log.info("%s: added the columns %s", table, added_columns)
    return added_columns
