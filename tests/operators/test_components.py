import random
from collections import Counter
from unittest import mock

import pytest

from sluicebox.operators import components
from tests.support import to_multiset


def group_by_label_propagation(rows):
    labels = {row[0]: row[0] for row in rows}
    while True:
        min_label_by_key = {}
        for row_id, *keys in rows:
            for key in enumerate(keys):
                min_label_by_key[key] = min(
                    min_label_by_key.get(key, row_id), labels[row_id]
                )
        next_labels = {
            row_id: min(
                [
                    row_id,
                    *(
                        min_label_by_key[key]
                        for key in enumerate(keys)
                        if key[1] is not None
                    ),
                ]
            )
            for row_id, *keys in rows
        }
        if next_labels == labels:
            sizes = Counter(labels.values())
            return to_multiset(
                (row_id, root, sizes[root]) for row_id, root in labels.items()
            )
        labels = next_labels


def linked(frame, rows):
    return to_multiset(
        components.link_rows(frame("id long, a int, b int", rows), "id", ["a", "b"])
    )


def test_random_graph_with_hot_key_matches_label_propagation(frame, either_join):
    rng = random.Random(3)
    key_pool = [*[None] * 100, *[0] * 100, *range(400)]
    rows = [
        (row_id, rng.choice(key_pool), rng.randrange(400)) for row_id in range(-50, 450)
    ]
    assert linked(frame, rows) == group_by_label_propagation(rows)


@pytest.mark.parametrize(
    "ids, most_joins",
    [(range(1000), 20), (random.Random(4).sample(range(1000), 1000), 50)],
    ids=["in order", "shuffled"],
)
def test_long_chain_converges_within_join_limit(frame, ids, most_joins):
    rows = [(row_id, i // 2, (i + 1) // 2) for i, row_id in enumerate(ids)]
    with mock.patch.object(components, "lookup", wraps=components.lookup) as lookup_spy:
        assert linked(frame, rows) == to_multiset((row_id, 0, 1000) for row_id in ids)
    assert lookup_spy.call_count < most_joins
