"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The labelled sample is split into folds. Each fold is featurized with a lexicon learned on the other
folds, which avoids target leakage and matches how the lexicon behaves on unseen text. One fold is
held out from tree training and used for calibration.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_distinct,
    desc,
    lit,
    log,
    log1p,
    pmod,
    row_number,
    when,
    xxhash64,
)

from sluicebox.execution import checkpoint, materialize, create_small_df
from sluicebox.llm.frames import Columns, map_batches, select_and_cast, select_texts
from sluicebox.llm.toxic_features import FEATURES, Lexicon, Vocabulary

_FOLDS = 5
_CALIBRATION_FOLD = 0
# Sentinel fold with no rows, so its out-of-fold lexicon is learned from the full sample.
_NO_FOLD = _FOLDS
_BATCH_BYTES = 4 << 20

# Minimum log-likelihood ratio for a lexicon term. The toxic rate of texts containing the term must
# also be at least halfway between the sample's base rate and 1.
_MIN_EVIDENCE = 6.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. If training lacks a class, it has no trees and predicts ``toxic_share``."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 30_000,
    max_terms: int = 20_000,
    trees: int = 25,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train a toxicity model on the full text of labelled documents.

    ``labels_df`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored, and
    an ID with several labels is toxic if any is positive. Null text is treated as empty, and
    duplicate rows count once.

    Args:
        max_rows: Maximum number of labelled IDs to sample, keeping those with the smallest hashes.
        max_terms: Maximum lexicon size, keeping the terms with the highest log-likelihood ratios.
    """
    sample_df = materialize(_sample_labelled_docs(docs_df, labels_df, max_rows))
    is_train = col("fold") != _CALIBRATION_FOLD
    base_rate, num_classes = sample_df.agg(
        avg("label"), count_distinct(when(is_train, col("label")))
    ).first()
    if num_classes < 2:
        return ToxicityModel(base_rate or 0.0)

    lexicons = _learn_lexicons(sample_df, base_rate, max_terms)
    # The features are only a few megabytes, so use one sorted partition for reproducible training.
    features_df = _with_features(sample_df, lexicons)
    features_df = checkpoint(features_df.repartition(1).sortWithinPartitions("lot"))
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, maxBins=128, stepSize=0.2, seed=0
    )
    gbt_model = classifier.fit(features_df.filter(is_train))

    # Add (0, 0) and (1, 1) to keep the curve increasing when a class is rare or absent in the fold.
    endpoints_df = create_small_df(
        docs_df.sparkSession, [(0.0, 0.0), (1.0, 1.0)], "raw double, label double"
    )
    holdout_df = _with_raw_score(features_df.filter(~is_train), gbt_model).select(
        "raw", "label"
    )
    calibrator = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
        holdout_df.union(endpoints_df)
    )
    return ToxicityModel(base_rate, lexicons[_NO_FOLD], gbt_model, calibrator)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, a toxicity probability based only on the row's full text.

    Null text is treated as empty, and identical texts get the same score. Each input row produces
    one output row, including duplicates and null IDs. Empty input produces empty output.
    """
    texts_df = select_texts(docs_df)
    if model.trees is None:
        return texts_df.select("doc_id", lit(model.toxic_share).alias("score"))
    features_df = _with_features(
        texts_df.withColumn("fold", lit(_NO_FOLD)), {_NO_FOLD: model.lexicon}
    )
    scored_df = model.calibration.transform(_with_raw_score(features_df, model.trees))
    return scored_df.select("doc_id", "score")


def _sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels_df = select_and_cast(labels_df, doc_id="long", toxic="int").dropna()
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(col("toxic") > 0).cast("double").alias("label")
    )
    sampled_labels_df = doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sample_df = (
        select_texts(docs_df).join(broadcast(sampled_labels_df), "doc_id").distinct()
    )
    # Assign duplicate texts to the same fold to prevent leakage across folds.
    fold = pmod(xxhash64("text"), lit(_FOLDS)).cast("int").alias("fold")
    return sample_df.select(
        "text", "label", fold, xxhash64("doc_id", "text").alias("lot")
    )


def _learn_lexicons(
    sample_df: DataFrame, base_rate: float, max_terms: int
) -> dict[int, Lexicon]:
    """Learn a lexicon of toxic terms for each fold from the texts in the other folds."""
    count_columns = [
        f"{label}{fold}" for fold in range(_FOLDS) for label in ("clean", "toxic")
    ]

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        terms, term_indices, text_indices = Vocabulary(batch["text"]).term_holders()
        column_indices = (
            2 * batch["fold"].to_numpy() + batch["label"].to_numpy().astype(int)
        )[text_indices]
        counts = np.bincount(
            column_indices * len(terms) + term_indices,
            minlength=len(count_columns) * len(terms),
        )
        return {
            "term": terms,
            **dict(zip(count_columns, counts.reshape(len(count_columns), len(terms)))),
        }

    def build_out_of_fold_sum(fold: int, label: str) -> str:
        return " + ".join(
            f"{label}{other_fold}" for other_fold in range(_FOLDS) if other_fold != fold
        )

    schema = ", ".join(["term string", *(f"{name} int" for name in count_columns)])
    term_counts = map_batches(
        sample_df, count_doc_frequencies, schema, _BATCH_BYTES
    ).groupBy("term")
    term_counts = term_counts.agg(*[F.sum(name).alias(name) for name in count_columns])
    fold_structs_sql = ", ".join(
        f"({fold} AS fold, {build_out_of_fold_sum(fold, 'toxic')} AS toxic, {build_out_of_fold_sum(fold, 'clean')} AS clean)"
        for fold in range(_FOLDS + 1)
    )
    candidates_df = term_counts.filter(
        f"{build_out_of_fold_sum(_NO_FOLD, 'toxic')} > 1"
    )
    candidates_df = candidates_df.selectExpr(
        "term", f"inline(array({fold_structs_sql}))"
    ).filter("toxic > 1")

    toxic_count = col("toxic")
    clean_count = col("clean")
    smoothed_rate = (toxic_count + base_rate / 10) / (
        toxic_count + clean_count + 1 / 10
    )
    log_likelihood_ratio = toxic_count * log(
        smoothed_rate / base_rate
    ) + clean_count * log((1 - smoothed_rate) / (1 - base_rate))
    rank = row_number().over(
        Window.partitionBy("fold").orderBy(desc("evidence"), "term")
    )
    lexicon_table = (
        candidates_df.withColumn("evidence", log_likelihood_ratio)
        .filter(
            (col("evidence") >= _MIN_EVIDENCE) & (smoothed_rate >= (1 + base_rate) / 2)
        )
        .withColumn("rank", rank)
        .filter(col("rank") <= max_terms)
        .select("fold", "term", log1p(col("evidence") / _MIN_EVIDENCE).alias("weight"))
        .toArrow()
    )
    fold_tables = (
        lexicon_table.filter(pc.field("fold") == fold) for fold in range(_FOLDS + 1)
    )
    return {
        fold: Lexicon(table["term"].combine_chunks(), table["weight"].to_numpy())
        for fold, table in enumerate(fold_tables)
    }


def _with_features(df: DataFrame, lexicons: dict[int, Lexicon]) -> DataFrame:
    """Replace ``text`` with a ``features`` vector, using the lexicon for each row's ``fold``."""
    passthrough_fields = [(name, dtype) for name, dtype in df.dtypes if name != "text"]

    def extract_features(batch: pa.RecordBatch) -> Columns:
        folds = batch["fold"].to_numpy()
        matrix = np.zeros((len(batch), len(FEATURES)))
        for fold in np.unique(folds):
            features = Vocabulary(batch["text"].filter(folds == fold)).features(
                lexicons[fold]
            )
            matrix[folds == fold] = np.column_stack(
                [features[name] for name in FEATURES]
            )
        vectors = pa.FixedSizeListArray.from_arrays(matrix.ravel(), len(FEATURES))
        return {
            **{name: batch[name] for name, _ in passthrough_fields},
            "features": vectors,
        }

    schema = ", ".join([*map(" ".join, passthrough_fields), "features array<double>"])
    features_df = map_batches(df, extract_features, schema, _BATCH_BYTES)
    return features_df.withColumn("features", array_to_vector("features"))


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw", vector_to_array("probability")[1]
    )
