"""Tests for toxicity scoring. The insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sluicebox.llm.toxic_features import FEATURES, Lexicon, Vocabulary
from sluicebox.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm import plain
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id long, toxic int"


def test_extracts_expected_features():
    texts = ["You ID10T!! go home", "you", "idiot a b c you", " snarkle snarky ", ""]
    lexicon = Lexicon(pa.array(["snarkle", "snark "]), np.array([2.0, 1.0]))
    features = Vocabulary(pa.array(texts)).features(lexicon)
    assert set(features) == set(FEATURES) and not any(
        values[-1] for values in features.values()
    )
    expected = {
        "insult_density": [0.25, 0, 0.2, 0],
        "second_person_density": [0.25, 1, 0.2, 0],
        "aimed_density": [0.25, 0, 0, 0],
        "capitals_rate": [0.25, 0, 0, 0],
        "punctuation_rate": [0.5, 0, 0, 0],
        "disguise_rate": [0.25, 0, 0, 0],
        "weighted_word_density": [0, 0, 0, 1],
        "stem_hits": [0, 0, 0, 2],
    }
    assert {name: features[name][:-1].tolist() for name in expected} == expected


@pytest.mark.parametrize("length", range(3, 8))
def test_learned_stem_matches_unseen_words(length):
    lexicon = Lexicon(pa.array(["zörblaxian"[:length] + " "]), np.array([1.0]))
    features = Vocabulary(
        pa.array(["a Zörblaxish remark", "a zöology remark"])
    ).features(lexicon)
    assert features["stem_hits"].tolist() == [1, 0]


def test_learns_new_insults_and_detects_them_in_unseen_texts(corpus, frame):
    rng = random.Random(0)
    insults = ["zorblax", "quuxhead", "frobnit", "xyzzoid"]

    def make_text(seed, toxic):
        words = plain.generate_words(seed, 100) + rng.choices(insults, k=3 * toxic)
        return " ".join(rng.sample(words, len(words)))

    labels = [(n, int(n % 5 == 0)) for n in range(500)]
    docs = [(n, make_text(n, toxic)) for n, toxic in labels]
    unseen_text = docs[400][1]
    edge_cases = [
        (500, None),
        (501, ""),
        (400, unseen_text),
        (None, unseen_text),
        (502, f"{unseen_text} " * 1000),
    ]
    training_labels_df = frame(
        LABELS_SCHEMA, [*labels[:400], (0, 0), (1, None), (None, 1), (500, 0), (999, 1)]
    )
    model = train_toxicity_model(
        corpus(docs + edge_cases), training_labels_df, max_rows=300, trees=4
    )
    rows = score_toxicity(corpus(docs + edge_cases), model).collect()

    scores = dict(rows)
    assert len(rows) == len(docs + edge_cases) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [round(scores[n]) for n, _ in labels[400:]] == [
        toxic for _, toxic in labels[400:]
    ]
    assert (
        scores[500] == scores[501] < 0.3 < scores[502] and scores[None] == scores[400]
    )
    assert score_toxicity(corpus([]), model).isEmpty()


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)])
def test_falls_back_to_base_rate_when_a_class_is_missing(corpus, frame, labels, score):
    docs_df = corpus([(1, "a"), (2, None)])
    model = train_toxicity_model(docs_df, frame(LABELS_SCHEMA, labels))
    assert to_multiset(score_toxicity(docs_df, model)) == to_multiset(
        [(1, score), (2, score)]
    )
