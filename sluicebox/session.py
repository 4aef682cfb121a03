"""SparkSession factory with default settings tuned for these jobs.

Results do not depend on these settings: every library function also works in a caller-provided
session, in any time zone and with ANSI mode on or off.
"""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow CSV encodings such as windows-1251.
    "spark.sql.legacy.javaCharsets": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each job runs dozens of short queries, so cache their generated code and skip capturing the
    # Python call site for every column expression.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds JARs to a session, and a per-session class loader slows every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution resends the plan description to listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "sluicebox",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession; ``master`` defaults to the one set by ``spark-submit``."""
    conf = SparkConf().setAppName(app_name)
    conf.setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    if master is not None:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
