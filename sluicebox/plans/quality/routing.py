"""Route the sales inputs to processing branches based on data quality rules."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluicebox.execution import map_concurrently, create_small_df
from sluicebox.plans.sales.inputs import open_input
from sluicebox.sources.files import replace_output
from sluicebox.sources.reports import write_json

# A dataset is processed if at least one row matches its filter. Orders are therefore skipped only
# when every amount is 1 or less; a single null amount is enough to qualify.
ROUTE_FILTERS = {"customers": "true", "orders": "amount > 1 OR amount IS NULL"}

FALLBACK_ROUTE = "process_end_branch"


def route_inputs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    handler: Callable[[str, DataFrame], None] | None = None,
) -> DataFrame:
    """Process each qualifying dataset, write the routes to ``routes.json`` and return them.

    Args:
        input_dir: Directory containing ``customers.csv`` and ``orders.csv``. Columns are matched
            by header name, and a missing column fails the job before anything is written.
        handler: Called with the name and DataFrame of each selected dataset. Defaults to writing
            it as Parquet in ``output_dir``.
    """
    conditions = {
        name: ("true", predicate) for name, predicate in ROUTE_FILTERS.items()
    }
    inputs = map_concurrently(
        spark,
        conditions,
        lambda name: open_input(spark, input_dir, name, conditions[name]),
    )

    def write_parquet(name: str, df: DataFrame) -> None:
        replace_output(df, f"{output_dir}/{name}.parquet", "parquet")

    def route_dataset(name: str) -> tuple[str, bool, int, int]:
        row_count, qualifying_count = inputs[name].count(conditions[name])
        if qualifying_count:
            (handler or write_parquet)(name, inputs[name].rows())
        return (
            f"process_{name}_branch",
            qualifying_count > 0,
            row_count,
            qualifying_count,
        )

    routes = list(map_concurrently(spark, ROUTE_FILTERS, route_dataset).values())
    routes.append(
        (FALLBACK_ROUTE, not any(selected for _, selected, *_ in routes), None, None)
    )
    schema = "route string, selected boolean, row_count bigint, qualifying_rows bigint"
    routes_df = create_small_df(spark, routes, schema)
    write_json(routes_df.coalesce(1), f"{output_dir}/routes.json")
    return routes_df
