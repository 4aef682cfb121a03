import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from sluicebox.llm.linking import link_within_groups
from sluicebox.llm.minhash import Signatures, shingle_sets
from sluicebox.llm.near_dedup import group_near_duplicates
from tests.llm import plain
from tests.support import to_multiset, override_conf


def mutate_words(words, indices):
    return " ".join(
        f"{w}{indices[0]}x" if i in indices else w for i, w in enumerate(words)
    )


def test_near_duplicate_groups_match_brute_force(corpus):
    rng = random.Random(0)
    base_words = plain.generate_words(1, 140)
    chain_words = plain.generate_words(2, 300)
    texts = [plain.generate_text(seed, 60) for seed in range(10, 30)]
    # A near-threshold cluster too large for one tile, and a transitive chain with disjoint ends.
    texts += [
        mutate_words(base_words, rng.sample(range(140), rng.randint(0, 3)))
        for _ in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    # Threshold boundary cases: 85 and 84 shared shingles out of 100.
    unique_words = [f"w{n}" for n in range(104)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:89]),
        " ".join(unique_words[16:]),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        "a " * 7,
    ]
    texts += [
        "a a a a a",
        plain.generate_text(3, 60_000),
        plain.generate_text(3, 59_000),
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    edge_case_docs = [docs[0], (None, texts[0]), (None, texts[0])]

    expected = plain.near_copy_groups(docs, 0.85)
    expected += [expected[0], *[(None, 56, None, True)] * 2]
    assert to_multiset(
        group_near_duplicates(corpus(docs + edge_case_docs), 0.85, block=16)
    ) == to_multiset(expected)


def test_oversized_groups_preserve_connectivity_with_broadcast_disabled(spark, frame):
    rng = random.Random(1)
    rows = [(node % 3, node, 1, rng.randrange(150)) for node in range(200)] + [
        (9, 0, 1, 5)
    ]

    def build_match_predicate(batch, tile):
        values = batch["value"].to_numpy()
        return lambda left, right: abs(values[left] - values[right]) <= 2

    members_df = frame("group long, id long, weight long, value long", rows)
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        edges = link_within_groups(
            members_df, build_match_predicate, block=10
        ).collect()
    pairs = itertools.combinations(rows, 2)
    expected = [
        (a[1], b[1]) for a, b in pairs if a[0] == b[0] and abs(a[3] - b[3]) <= 2
    ]
    assert plain.connected_components(range(200), edges) == plain.connected_components(
        range(200), expected
    )


@pytest.mark.parametrize(
    "scheme", [Signatures(3, 4), Signatures(2, 5, 2, 16), Signatures(4, 3, 0, 1)]
)
def test_signatures_within_hamming_radius_share_a_key(scheme):
    symbols = np.array(list(itertools.product([0, 1], repeat=scheme.length)))
    signatures = symbols.astype(np.uint16 if scheme.bits > 8 else np.uint8)
    keys = scheme.keys(pa.array([row.tobytes() for row in signatures]))
    has_shared_key = (keys == keys[0]).any(axis=1)
    assert has_shared_key[symbols.sum(axis=1) <= scheme.radius].all()
    assert not has_shared_key[symbols.sum(axis=1) == scheme.radius + 1].all()


def test_signature_distances_are_binomial_and_within_radius():
    scheme = Signatures.for_similarity(0.85)
    n_pairs = 2000
    texts = [
        " ".join(f"{p}-{n}" for n in range(end))
        for p in range(n_pairs)
        for end in (104, 89)
    ]
    symbols = scheme.symbols(scheme.sign(*shingle_sets(pa.array(texts), 5)))
    distances = (symbols[::2] != symbols[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.15 * scheme.length, rel=0.03)
    assert distances.var() == pytest.approx(0.15 * 0.85 * scheme.length, rel=0.15)
    assert distances.max() <= scheme.radius
