"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output. See each stage's docstring for edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sluicebox.execution import materialize
from sluicebox.llm.decontamination import drop_contaminated
from sluicebox.llm.line_dedup import drop_repeated_lines
from sluicebox.llm.near_dedup import drop_near_duplicates
from sluicebox.llm.quality import drop_low_quality
from sluicebox.llm.queries import packing_plan
from sluicebox.sources.datasets import read_dataset
from sluicebox.workspace import scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null, empty or short text.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, recompute ``n_chars``, and drop documents that lose all their words.

    The first occurrence of each line is kept. Rows with a null id or no words are unchanged, and
    identical rows produce identical output.
    """
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    aliases = [f"c{position}" for position in range(len(docs.columns))]
    text_col, n_chars_col = (
        aliases[docs.columns.index(name)] for name in ("text", "n_chars")
    )
    recounted_df = deduped_df.toDF(*aliases).withColumn(
        n_chars_col, length(text_col).cast("long")
    )
    return recounted_df.toDF(*docs.columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of documents with at least 80% similarity.

    Documents with no words never match, and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the dataset's ``benchmark``.

    Null and empty texts are kept. Each row is evaluated on its own text, regardless of its id.
    """
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences, returning one row per chunk.

    Null or empty text yields only the EOS token. Duplicate rows and null ids are packed as usual.
    """
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the dataset's ``documents`` and return the final stage's output.

    Each stage writes Parquet to a subdirectory of ``output`` (shared scratch space by default),
    which the next stage reads as its input.
    """
    docs = read_dataset(spark, sf_dir, "documents")
    output = output or scratch_path(spark)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
