"""Profile and validate landed batches before loading. Each scan processes all batches together."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
)

from sluicebox.execution import checkpoint, run_concurrently, materialize
from sluicebox.functions.parsing import is_plain_number, matches, parse_timestamp_utc
from sluicebox.functions.times import format_utc
from sluicebox.operators.checks import find_duplicate_keys, verdict
from sluicebox.operators.joins import lookup
from sluicebox.operators.profile import describe
from sluicebox.operators.ranking import top_per_group
from sluicebox.plans.orders.model import MINIMUM_AMOUNT, ORDERS, stage_orders
from sluicebox.sources.files import replace_output
from sluicebox.sources.landing import BATCH_CSV
from sluicebox.sources.reports import write_json


def preview_batches(
    batches: DataFrame, n: int = 5, order_by: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Return the first ``n`` rows of each batch, with their position in ``place``."""
    return top_per_group(batches, ["batch_file"], n, order_by)


def describe_batches(batches: DataFrame) -> DataFrame:
    """Return summary statistics with exact quartiles for the numeric columns of each batch.

    A column is omitted for any batch in which it contains text other than a plain number.
    """
    return describe(batches, ["order_id", "customer_id", "amount"], by=["batch_file"])


def time_ranges(batches: DataFrame) -> DataFrame:
    """Return the earliest and latest UTC timestamp of each batch with a parseable ``order_ts``."""
    parsed = batches.select(
        "batch_file", parse_timestamp_utc(col("order_ts")).alias("instant")
    )
    ranges = parsed.groupBy("batch_file").agg(
        expr("count(instant) AS readable_rows"),
        expr("count(*) - count(instant) AS unreadable_rows"),
        expr("min(instant) AS earliest"),
        expr("max(instant) AS latest"),
    )
    iso_cols = {
        f"{bound}_iso": format_utc(col(bound)) for bound in ("earliest", "latest")
    }
    return ranges.filter("readable_rows > 0").withColumns(iso_cols)


def write_profile(batches: DataFrame, out_dir: str, order_by: Sequence[str]) -> None:
    """Write each batch's preview rows, numeric statistics and time range to ``out_dir`` as JSON."""
    run_concurrently(
        batches.sparkSession,
        lambda: write_json(
            preview_batches(batches, 5, order_by).drop(*order_by), f"{out_dir}/preview"
        ),
        lambda: write_json(describe_batches(batches), f"{out_dir}/statistics"),
        lambda: write_json(time_ranges(batches), f"{out_dir}/time_range"),
    )


def score_batches(batches: DataFrame) -> DataFrame:
    """Count the violations of each orders table rule per batch, and add a verdict."""
    rules = {
        "missing_ids": "order_id IS NULL OR customer_id IS NULL",
        "bad_times": "order_ts IS NULL",
        "bad_amounts": "amount IS NULL",
        "low_amounts": f"amount < {MINIMUM_AMOUNT}",
        "long_statuses": "had_status AND status IS NULL",
    }
    staged = stage_orders(batches.withColumn("had_status", col("status").isNotNull()))
    counts = staged.groupBy("batch_file").agg(
        expr("count(*) AS row_count"),
        *[
            expr(f"count_if({predicate}) AS {name}")
            for name, predicate in rules.items()
        ],
    )
    dup_ids = find_duplicate_keys(
        batches.filter("order_id IS NOT NULL"), ["batch_file", "order_id"]
    )
    dup_ids = dup_ids.groupBy("batch_file").agg(expr("count(*) AS repeated_ids"))
    scored = counts.join(dup_ids, "batch_file", "left").fillna(0, ["repeated_ids"])
    return scored.withColumn("verdict", verdict(*rules, "repeated_ids"))


def find_duplicate_batches(batches: DataFrame) -> DataFrame:
    """Return each duplicate batch with the earliest batch that has the same rows, in any order.

    Batches are fingerprinted by row count and two sums of 64-bit row hashes. These are partially
    aggregated in each task, which avoids shuffling rows or comparing batches pairwise.
    """
    row = to_json(struct(*ORDERS.names))
    sums = [
        F.sum(xxhash64(lit(salt), row).cast("decimal(28,0)")).alias(salt)
        for salt in "ab"
    ]
    hashes = checkpoint(
        batches.groupBy("batch_file").agg(count("*").alias("row_count"), *sums)
    )
    keys = ["row_count", "a", "b"]
    originals = hashes.groupBy(*keys).agg(F.min("batch_file").alias("first_sent_as"))
    duplicates = lookup(hashes, originals, keys, derived=True).filter(
        "batch_file != first_sent_as"
    )
    return duplicates.select("batch_file", "first_sent_as", "row_count")


def route_batches(batches: DataFrame, out_dir: str) -> DataFrame:
    """Copy each batch to a ``rows/route=...`` partition, then return the saved routing decisions.

    A batch whose amounts are all 1 or less goes to ``reject``. Otherwise, it goes to
    ``manual_review`` if any amount is 1 or less, missing or non-numeric, and to ``process`` if not.
    """
    amount = col("amount")
    # Match on the string, because 1.00000000000000000001 rounds to 1 as a double.
    is_small = matches(
        amount, r" *(?:-\d+(?:\.\d+)?|\+?0+(?:\.\d+)?|\+?0*1(?:\.0+)?) *"
    )
    counts = batches.groupBy("batch_file").agg(
        count("*").alias("row_count"),
        count_if(is_small).alias("small_amounts"),
        count_if(amount.isNull() | ~is_plain_number(amount)).alias("missing_amounts"),
    )
    route = """CASE WHEN small_amounts = row_count THEN 'reject'
                    WHEN small_amounts + missing_amounts > 0 THEN 'manual_review'
                    ELSE 'process' END"""
    routes = materialize(counts.withColumn("route", expr(route)), f"{out_dir}/routes")
    routed = lookup(batches, routes.select("batch_file", "route"), ["batch_file"])
    replace_output(
        routed, f"{out_dir}/rows", "csv", ["route"], **BATCH_CSV.write_options()
    )
    return routes
