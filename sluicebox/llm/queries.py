"""Queries that run each corpus operator on a dataset's full tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    size,
    sort_array,
    transform,
)

from sluicebox.llm.decontamination import flag_contaminated
from sluicebox.llm.html_text import extract_main_text
from sluicebox.llm.language_model import score_texts, train_language_model
from sluicebox.llm.licenses import scan_licenses
from sluicebox.llm.line_dedup import dedup_lines
from sluicebox.llm.near_dedup import group_near_duplicates
from sluicebox.llm.packing import pack_pieces, tokenize_pieces
from sluicebox.llm.quality import assess_quality
from sluicebox.llm.token_counts import count_tokens
from sluicebox.llm.toxicity import score_toxicity, train_toxicity_model
from sluicebox.sources.datasets import read_dataset
from sluicebox.workspace import scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_ID = 1
NEAR_DUPLICATE_THRESHOLD = 0.85
TOXICITY_THRESHOLD = 0.3
# License phrases whose exact matches are reported separately from all other matches.
BASE_PHRASES = ["under the mit license", "apache license version 2", "cc by nc"]


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and locate the overlap."""
    benchmark = read_dataset(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    return dedup_lines(_read_documents(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, using an empty cache if ``cache_dir`` is omitted."""
    docs = _read_documents(spark, data_dir)
    counts = count_tokens(docs, COUNTING_TOKENIZER, cache_dir or scratch_path(spark))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(read_dataset(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), NEAR_DUPLICATE_THRESHOLD
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, filter result and probability of being good."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = assess_quality(_read_documents(spark, data_dir))
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of four folds of labels from training."""
    docs = _read_documents(spark, data_dir)
    labels = read_dataset(spark, data_dir, "labels")
    model = train_toxicity_model(docs, labels.filter(~_is_held_out(4)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out(4), "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on six of seven folds."""
    docs = _read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~_is_held_out(7)))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document.

    ``score`` is the best match's edit similarity (1 - edits / phrase length), or 0 with no match.
    """

    def join_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("matches")
    base_matches = F.filter(
        matches, lambda m: (m["edits"] == 0) & m["phrase"].isin(BASE_PHRASES)
    )
    similarities = transform(matches, lambda m: 1 - m["edits"] / length(m["phrase"]))
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        join_labels(base_matches).alias("base_labels"),
        join_labels(matches).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        "matches",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_plan(_read_documents(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each chunk's token ids with a checksum."""
    chunks = tokenize_pieces(docs, PACKING_TOKENIZER, SEQUENCE_LENGTH, END_ID)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents")


def _is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the one fold in ``num_folds`` held out from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(2).alias("held_out")
