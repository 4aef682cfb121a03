"""Run a streaming query with a ``foreachBatch`` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame

MicroBatchHandler = Callable[[DataFrame, int], object]

_IDLE_SECONDS = 5


def run_stream(
    stream_df: DataFrame,
    handler: MicroBatchHandler,
    state_dir: str,
    trigger_interval: str | None,
    mode: str = "append",
    meanwhile: Callable[[], object] = lambda: None,
) -> None:
    """Call ``handler(df, epoch_id)`` per micro-batch, resuming from the ``state_dir`` checkpoint.

    With a ``trigger_interval`` such as ``"1 minute"``, this runs until the query is stopped.
    Without one, it processes all available data and returns. After a failure, the unfinished epoch
    is replayed with the same rows.

    Args:
        mode: Output mode. ``complete`` passes the full aggregation result on every trigger.
        meanwhile: Callback invoked every few seconds, concurrently with ``handler``, while a query
            with a ``trigger_interval`` runs.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(handler).trigger(**trigger).outputMode(mode)
    )
    query = writer.option("checkpointLocation", f"{state_dir}/checkpoint").start()
    try:
        while not query.awaitTermination(_IDLE_SECONDS):
            if trigger_interval:
                meanwhile()
    finally:
        query.stop()
