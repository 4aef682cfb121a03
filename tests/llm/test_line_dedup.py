import random

import pytest

from sluicebox.llm.line_dedup import dedup_lines
from tests.llm import plain
from tests.support import to_multiset


def near_duplicate_lines(rng):
    """Generate lines of varied length, with many pairs just above or below the Jaccard threshold."""
    lines = [
        " ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 14))) for _ in range(300)
    ]
    for seed, (length, count) in enumerate(
        [(10, 40), (60, 150), (85, 30), (170, 30), (1500, 10)]
    ):
        base_words = [f"{word}{seed}" for word in plain.generate_words(seed, length, 6)]
        for _ in range(count):
            sampled = rng.sample(base_words, length - rng.randint(0, length // 5))
            lines.append(
                " ".join(
                    sampled + plain.generate_words(rng.random(), rng.randint(0, 3))
                )
            )
    rng.shuffle(lines)
    return lines


@pytest.mark.parametrize(
    "threshold, slice_size", [(0.8, 100_000), (0.8, 40), (0.45, 100_000)]
)
def test_removed_lines_match_brute_force(corpus, threshold, slice_size):
    rng = random.Random(slice_size)
    lines = near_duplicate_lines(rng)
    ids = rng.sample(range(-200, 200), len(lines) // 5)
    docs = [
        (doc_id, "\n".join(lines[5 * i : 5 * i + 5])) for i, doc_id in enumerate(ids)
    ]
    result_df = dedup_lines(corpus(docs), threshold=threshold, slice_size=slice_size)
    removed = dict(result_df.select("doc_id", "removed").collect())
    assert removed == plain.repeated_lines(docs, threshold)


def test_large_near_duplicate_cluster_keeps_only_first_line(corpus, either_join):
    prefix = " ".join(f"word{n}" for n in range(40))
    cluster_docs = [(n, f"{prefix} own{n}\nline{n}") for n in range(3_000)]
    # The first matches only the cluster's last member; the second is just below threshold for all.
    boundary_docs = [
        (3_000, " ".join([prefix, "own2999", *(f"near{n}" for n in range(10))])),
        (3_001, " ".join([prefix, *(f"far{n}" for n in range(10))])),
    ]
    result_df = dedup_lines(corpus(cluster_docs + boundary_docs)).select(
        "doc_id", "removed"
    )
    assert dict(result_df.collect()) == {
        n: [0] if 0 < n <= 3_000 else [] for n, _ in cluster_docs + boundary_docs
    }


def test_handles_edge_case_rows(corpus):
    long_line = plain.generate_text(0, 50_000)
    many_lines = "\n".join(f"n{n % 20_000}" for n in range(50_000))
    cases = [
        (1, "a b c d\n\n \nA  B c d\r\n\nx", "a b c d\n\n \n\nx", 6, 1),
        (2, "d c b a e\na b c f", "a b c f", 2, 1),
        (3, "x", "", 1, 1),
        (4, None, None, 0, 0),
        (5, "", "", 1, 0),
        *[(6, "twice\nx", "twice", 2, 1)] * 2,
        (6, "x\nsame id", "same id", 2, 1),
        (None, "x\nx", "x\nx", 2, 0),
        (7, f"{long_line}\n{long_line} more", long_line, 2, 1),
        (8, many_lines, many_lines[: many_lines.index("\nn0")], 50_000, 30_000),
    ]
    result_df = dedup_lines(corpus(case[:2] for case in cases)).drop("removed")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *rest) for doc_id, _, *rest in cases
    )
