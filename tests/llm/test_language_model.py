import bisect

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.llm import language_model
from sluicebox.llm.elias_fano import EliasFano, PackedInts
from sluicebox.llm.language_model import (
    QUANTIZATION_STEP,
    LanguageModel,
    score_texts,
    train_language_model,
)
from tests.llm import plain

numbers = st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1), max_size=200)


@settings(max_examples=300, deadline=None, database=None)
@given(numbers, numbers)
def test_encoded_sequence_lookups_match_list_lookups(values, targets):
    packed = PackedInts(PackedInts.encode(np.array(values, np.int64)))
    assert packed.take(np.arange(len(values))).tolist() == values
    values, targets = sorted(values), targets + values
    sequence = EliasFano(EliasFano.encode(np.array(values, np.int64)))
    assert sequence.take(np.arange(len(values))).tolist() == values
    indices, is_match = sequence.successor(np.array(targets, np.int64))
    assert indices.tolist() == [
        bisect.bisect_left(values, target) for target in targets
    ]
    assert is_match.tolist() == [target in values for target in targets]


def test_elias_fano_uses_log_mean_gap_plus_two_bits_per_value():
    assert 8 * EliasFano.encode(np.arange(1, 10_001) * 256).nbytes < 10_000 * 10.1


@pytest.mark.parametrize(
    "weights, head", [((0.5,), 1000), ((0.001, 0.01), 20), ((0.1, 0.3, 2), 0)]
)
def test_scores_match_reference(spark, corpus, work, monkeypatch, weights, head):
    monkeypatch.setattr(language_model, "_HEAD_WORDS", head)
    monkeypatch.setattr(language_model, "_ID_SPARSITY", 1 << 20)
    texts = [
        " ".join(plain.generate_words(seed, 3 * seed, longest=2)) for seed in range(60)
    ]
    training = [
        *enumerate(texts[:50]),
        (50, None),
        (51, "a a a a"),
        *[(None, "Ka LO\tmi")] * 2,
    ]
    held_out = [
        *enumerate(texts[50:], 100),
        (200, "never met"),
        (201, plain.generate_text(99, 30_000)),
    ]
    held_out += [(200, "the same id again"), (None, "another text without an id")]
    train_language_model(
        corpus(training), work.path("a model"), weights, shard_tokens=800
    )
    model = LanguageModel.load(spark, work.path("a model"))
    assert model.shards == 5

    reference_scorer = plain.build_ngram_scorer([text for _, text in training], weights)
    actual = score_texts(corpus(training + held_out), model).collect()
    expected = [
        (doc_id, *reference_scorer(text)) for doc_id, text in training + held_out
    ]
    sorted_results = (
        sorted(rows, key=lambda row: repr(row[:2])) for rows in (actual, expected)
    )
    for row, (doc_id, n_tokens, n_known, base_score, score) in zip(
        *sorted_results, strict=True
    ):
        assert row[:4] == (doc_id, n_tokens, n_known, pytest.approx(base_score))
        assert row.score == pytest.approx(score, abs=n_tokens * QUANTIZATION_STEP / 2)


def test_handles_empty_training_and_scoring_inputs(corpus):
    model = train_language_model(corpus([]))
    assert score_texts(corpus([(1, "a b")]), model).collect() == [(1, 3, 0, 0.0, 0.0)]
    assert score_texts(corpus([]), model).isEmpty()
