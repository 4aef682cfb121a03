"""Generate deterministic order batches of any size for load testing."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_add

from sluicebox.functions.draws import DeterministicRandom
from sluicebox.functions.times import timestamp_ntz_literal, format_utc, to_utc

STATUSES = ("NEW", "PROCESSING", "COMPLETED")


def generate_orders(
    spark: SparkSession, num_rows: int, seed: int, run_at: datetime
) -> DataFrame:
    """Generate orders in the source system's format, with ``order_ts`` as text ending in +00:00.

    IDs increment from ``run_at`` in epoch milliseconds. Timestamps start at ``run_at`` and decrease
    by one second per row.
    """
    first_id = (to_utc(run_at) - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(
        milliseconds=1
    )
    index = col("id")
    rng = DeterministicRandom(index + first_id, seed)
    order_ts = timestamp_add("SECOND", -index, timestamp_ntz_literal(run_at))
    cents = rng.integer("amount", 10_00, 500_00).cast("decimal(10,0)")
    return spark.range(num_rows).select(
        (index + first_id).alias("order_id"),
        format_utc(order_ts, separator=" ").alias("order_ts"),
        rng.integer("customer", 1, 1_000).alias("customer_id"),
        (cents / 100).cast("decimal(12,2)").alias("amount"),
        rng.choice("status", STATUSES).alias("status"),
    )
