"""Extract the main text of web pages using shallow text features (Kohlschütter et al., 2010).

A decision tree classifies each block from its own and its neighbours' word counts and link
densities, and from its enclosing markup. The tree is trained on a small labelled table and then
applied as a column expression, so pages are never shuffled.
"""

import csv
import re
from collections.abc import Iterator, Sequence
from importlib import resources

import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from sluicebox.execution import create_small_df
from sluicebox.llm.frames import Columns, map_batches, select_and_cast
from sluicebox.llm.html_blocks import FURNITURE, MAIN, split_blocks

_BLOCK_SCHEMA = "zone string, heading boolean, words int, link_words int"


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and all ``blocks`` in each row's ``html`` (empty if null)."""

    def parse_batch(batch: pa.RecordBatch) -> Columns:
        blocks = [split_blocks(page or "") for page in batch["html"].to_pylist()]
        return {"page_id": batch["page_id"], "url": batch["url"], "blocks": blocks}

    schema = (
        f"page_id long, url string, blocks array<struct<text string, {_BLOCK_SCHEMA}>>"
    )
    return map_batches(
        select_and_cast(pages, page_id="long", url="string", html="string"),
        parse_batch,
        schema,
    )


def labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load the built-in training data: hand-written blocks from typical page layouts."""
    lines = (
        resources.files(__package__)
        .joinpath("labelled_blocks.csv")
        .read_text()
        .splitlines()
    )
    rows = [
        (
            page,
            position,
            zone,
            heading == "1",
            int(words),
            int(link_words),
            content == "1",
        )
        for position, (page, _, zone, heading, words, link_words, content) in enumerate(
            csv.reader(lines[1:])
        )
    ]
    return create_small_df(
        spark, rows, f"page string, position int, {_BLOCK_SCHEMA}, content boolean"
    )


def train_block_tree(
    train_df: DataFrame, max_depth: int = 7
) -> DecisionTreeClassificationModel:
    """Fit the tree on data in the :func:`labelled_blocks` schema, with all blocks of each page."""
    block = struct("position", "zone", "heading", "words", "link_words", "content")
    pages = train_df.groupBy("page").agg(
        sort_array(collect_list(block)).alias("blocks")
    )

    def build_example(block: Column, position: Column) -> Column:
        features = array(*_build_block_features(block, position)).alias("features")
        return struct(features, block["content"].cast("double").alias("label"))

    examples = _with_page_features(pages).select(
        inline(transform("blocks", build_example))
    )
    examples = examples.withColumn("features", array_to_vector("features")).coalesce(1)
    return DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=2, seed=0
    ).fit(examples)


def extract_main_text(
    pages: DataFrame, tree: DecisionTreeClassificationModel | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text``: the page's content blocks in order, one per line.

    Menus, headers, footers, sidebars, notices, ads, forms, comments, scripts and styles are
    removed. Null or empty ``html``, or a page without content, produces empty text. Duplicate rows
    and rows with a null id or URL are preserved. Empty input produces an empty DataFrame.
    """
    tree = tree or train_block_tree(labelled_blocks(pages.sparkSession))
    tree_lines = tree.toDebugString.splitlines()[1:]

    def is_content(block: Column, position: Column) -> Column:
        return _tree_to_column(iter(tree_lines), _build_block_features(block, position))

    text = array_join(F.filter("blocks", is_content)["text"], "\n")
    return _with_page_features(extract_page_blocks(pages)).select(
        "page_id", "url", text.alias("text")
    )


def _with_page_features(pages: DataFrame) -> DataFrame:
    """Add ``has_main``, using ``explode`` so Spark evaluates it once per page, not per block."""
    has_main = exists("blocks", lambda block: block["zone"] == MAIN)
    return pages.withColumn("has_main", explode(array(has_main)))


def _build_block_features(block: Column, position: Column) -> list[Column]:
    # Ordinal encoding: 0 = boilerplate, 1 = outside the main zone, 2 = no main zone, 3 = main zone.
    zone_rank = when(block["zone"] == FURNITURE, 0).when(block["zone"] == MAIN, 3)
    features = [zone_rank.when(col("has_main"), 1).otherwise(2), block["heading"]]
    for neighbour in (block, get("blocks", position - 1), get("blocks", position + 1)):
        features += [
            neighbour["words"],
            try_divide(neighbour["link_words"], neighbour["words"]),
        ]
    return [coalesce(feature.cast("double"), lit(0.0)) for feature in features]


def _tree_to_column(tree_lines: Iterator[str], features: Sequence[Column]) -> Column:
    """Compile the subtree at the next line of ``toDebugString`` output to a column expression."""
    line = next(tree_lines).strip()
    if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
        return lit(float(line.removeprefix("Predict: ")) == 1)
    left = _tree_to_column(tree_lines, features)
    next(tree_lines)
    right = _tree_to_column(tree_lines, features)
    return when(features[int(split[1])] <= float(split[2]), left).otherwise(right)
