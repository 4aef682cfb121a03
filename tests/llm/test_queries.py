"""Test queries on the sample tables against SQL, ground-truth labels, or Python reference implementations."""

import html
import re
import zlib

import numpy as np
import pytest

from sluicebox.llm import queries, sql
from tests.llm import plain
from tests.llm.test_packing import sequence_lengths
from tests.llm.test_token_counts import BYTES, WORDS, load_reference_encoder
from tests.support import assert_matches_sql, to_multiset, dataset_path, run_duckdb


def table(sql_text, dataset="sf0.001"):
    return dict(zip(*run_duckdb(sql_text, dataset_path(dataset)).to_pydict().values()))


@pytest.fixture(scope="module")
def texts():
    return table("SELECT doc_id, text FROM documents")


def is_held_out(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 2


def test_near_duplicate_groups(spark):
    data_dir = dataset_path("sf0.001")
    assert_matches_sql(
        queries.near_copy_groups(spark, data_dir), sql.NEAR_DUPLICATE_GROUPS, data_dir
    )


def test_license_labels(spark):
    labeled_df = queries.license_labels(spark, dataset_path("sf0.01"))
    assert_matches_sql(
        labeled_df.select(labeled_df.columns[:6]),
        sql.EXACT_NOTICES,
        dataset_path("sf0.01"),
    )
    exact_match_labels = {
        row.labels for row in labeled_df.filter("score = 1").collect()
    }
    assert {"gpl", "all-rights-reserved"} < exact_match_labels


def test_quality_verdicts(spark):
    quality_df = queries.quality_verdicts(spark, dataset_path("sf0.001"))
    assert_matches_sql(
        quality_df.drop("kept", "quality"), sql.QUALITY_COUNTS, dataset_path("sf0.001")
    )
    labels = table("SELECT doc_id, quality FROM labels")
    labeled_rows = [
        row
        for row in quality_df.filter("NOT base_failed").collect()
        if row.doc_id in labels
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in labeled_rows]) > 0.97


def test_benchmark_leaks(spark, texts):
    def normalize(text):
        return " ".join(plain.alphanumeric_words(text.lower()))

    items = list(map(normalize, table("SELECT item_id, text FROM benchmark").values()))
    expected = {
        i: any(item in normalize(text) for item in items) for i, text in texts.items()
    }
    flagged_df = queries.benchmark_leaks(spark, dataset_path("sf0.001")).select(
        "doc_id", "contaminated"
    )
    assert dict(flagged_df.collect()) == expected and any(expected.values())


def test_deduplicated_lines(spark, texts):
    result_df = queries.deduplicated_lines(spark, dataset_path("sf0.001")).select(
        "doc_id", "removed"
    )
    assert dict(result_df.collect()) == plain.repeated_lines(texts.items(), 0.8)


def test_token_counts(spark, texts):
    counts = dict(
        zip(texts, map(len, map(load_reference_encoder(BYTES), texts.values())))
    )
    expected = [
        (i, len(text.encode()), counts[i], counts[i] > 512) for i, text in texts.items()
    ]
    assert to_multiset(
        queries.token_counts(spark, dataset_path("sf0.001"))
    ) == to_multiset(expected)


def test_page_texts(spark):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = table("SELECT page_id, html FROM pages", "sf0.01")
    expected = {page_id: extract_article_text(page) for page_id, page in pages.items()}
    result_df = queries.page_texts(spark, dataset_path("sf0.01")).drop("url")
    assert to_multiset(result_df) == to_multiset(
        (page_id, text, len(text)) for page_id, text in expected.items()
    )


def test_toxicity_on_held_out_labels(spark):
    labels = table("SELECT doc_id, toxic FROM labels", "sf0.1")
    rows = queries.toxicity_scores(spark, dataset_path("sf0.1")).collect()
    assert all(
        row[1:4:2] == (is_held_out(row.doc_id, 4), row.score >= 0.3) for row in rows
    )
    held_out_rows = [
        (labels[r.doc_id], *r[2:]) for r in rows if r.held_out and r.doc_id in labels
    ]
    toxic, score, predicted = np.array(held_out_rows).T
    assert predicted[toxic == 1].mean() > 0.9 and toxic[predicted == 1].mean() > 0.9
    assert np.mean((score - toxic) ** 2) < 0.015


def test_language_model_scores(spark, texts):
    training_texts = [
        text for doc_id, text in texts.items() if not is_held_out(doc_id, 7)
    ]
    scorer = plain.build_ngram_scorer(training_texts, (0.001, 0.01))
    n_training_tokens = sum(len(plain.words(text)) + 1 for text in training_texts)
    rows = queries.language_model_scores(spark, dataset_path("sf0.001")).collect()
    assert len(rows) == len(texts)
    for doc_id, *actual in rows:
        n_tokens, n_known, base_score, full_score = scorer(texts[doc_id])
        expected_scores = pytest.approx(base_score), pytest.approx(full_score, rel=0.01)
        assert actual == [
            is_held_out(doc_id, 7),
            n_tokens,
            n_known,
            n_training_tokens,
            *expected_scores,
        ]


def test_packed_pieces(spark, texts):
    encode = load_reference_encoder(WORDS)
    pieces = queries.packed_pieces(spark, dataset_path("sf0.001")).collect()
    token_ids = {
        doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text in texts.items()
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + 4096]
        )
    packed_lengths = sequence_lengths(pieces, 4096)
    assert (
        sum(packed_lengths)
        == sum(map(len, token_ids.values()))
        > 4096 * (len(packed_lengths) - 1)
    )
