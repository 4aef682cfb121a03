import pytest
from pyspark.sql.functions import col

from sluicebox.execution import create_small_df
from sluicebox.session import build_session
from sluicebox.workspace import Workspace
from tests.awkward import write_edge_case_dataset, write_empty_dataset
from tests.support import override_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "sluicebox-tests",
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_dataset(folder)
    return folder


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    write_empty_dataset(folder)
    return folder


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_df(spark, rows, schema)


@pytest.fixture(scope="session")
def evaluate(frame):
    """Return a helper that applies a column function to a list of values."""

    def apply(function, values, sql_type="string"):
        result_df = frame(f"value {sql_type}", zip(values)).select(
            function(col("value"))
        )
        return [row[0] for row in result_df.collect()]

    return apply


@pytest.fixture
def work(spark, tmp_path):
    """Return a workspace rooted at ``tmp_path``, so the test can access its files directly."""
    return Workspace(spark, str(tmp_path), Workspace.scratch(spark).database)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test with and without automatic broadcast joins, as on small and large inputs."""
    threshold = "10MB" if request.param == "broadcast" else "-1"
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        yield request.param
