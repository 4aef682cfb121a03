import random
from collections import Counter

import pytest

from sluicebox.llm.quality import ABSTAIN, KEEP, REJECT, assess_quality, fit_label_model
from tests.llm import plain
from tests.support import to_multiset, capture_metrics

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts_match_reference_without_python_udfs(spark, corpus):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "A",
        "😀#",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        None,
        "",
        "a b c",
        "a a a a",
        "x " * 100_000,
        plain.generate_text(0, 100_000),
    ]
    docs = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    with capture_metrics(spark) as metrics:
        actual = to_multiset(
            assess_quality(corpus(docs)).select("doc_id", *COUNT_COLUMNS)
        )
    assert actual == to_multiset(
        (doc_id, *plain.compute_quality_counts(text)) for doc_id, text in docs
    )
    assert not [
        name for name in metrics.operators if "Python" in name or "Arrow" in name
    ]


def test_rejects_low_quality_text_but_tolerates_single_reject_vote(corpus):
    def make_text(seed, template="{}", count=200):
        words = plain.generate_words(seed, count)
        return " ".join(
            template.format(word if i % 4 else "the") for i, word in enumerate(words)
        )

    good_texts = [make_text(seed) for seed in range(60)] + [
        make_text(0, count=50),
        make_text(1) + "\nagain" * 5,
    ]
    # Synthetic low-quality texts: all caps, symbols, table cells, repetition, and one word below the minimum.
    bad_texts = [make_text(n, "{}!!").upper() for n in range(3)] + [
        make_text(n, "{}$$$") for n in range(3)
    ]
    bad_texts += ["x | ".join(plain.generate_words(n, 100)) for n in range(3)]
    bad_texts += ["spam " * 200, make_text(0, count=49), None]
    rows = (
        assess_quality(corpus(enumerate(good_texts + bad_texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [True] * len(good_texts) + [False] * len(
        bad_texts
    )
    assert [row.base_failed for row in rows[len(good_texts) :]] == [False] * 9 + [
        True
    ] * 3
    assert REJECT in rows[len(good_texts) - 1].votes and set(rows[-1].votes) == {
        ABSTAIN
    }


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def sample_vote(is_good, accuracy):
        if rng.random() < 0.3:
            return ABSTAIN
        return KEEP if is_good == (rng.random() < accuracy) else REJECT

    true_labels = (rng.random() < 0.7 for _ in range(20_000))
    model = fit_label_model(
        Counter(tuple(sample_vote(t, a) for a in accuracies) for t in true_labels), 5
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.04)
    assert model.good_share == pytest.approx(0.7, abs=0.05)
