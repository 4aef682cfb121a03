import random

from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.llm.decontamination import find_leaks, flag_contaminated
from sluicebox.llm.tiling import greedy_string_tiling
from tests.llm import plain
from tests.support import to_multiset

ITEMS_SCHEMA = "item_id long, text string"
tokens = st.integers(-1, 1)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(tokens, max_size=30),
    st.lists(tokens | st.none(), max_size=40),
    st.integers(1, 4),
)
def test_greedy_string_tiling_matches_reference(item, text, min_length):
    assert greedy_string_tiling(item, text, min_length) == plain.greedy_tiles(
        item, text, min_length
    )


def test_find_leaks_matches_brute_force(corpus, frame):
    rng = random.Random(0)
    boilerplate = "which of the following is true of".split()
    items = [
        boilerplate * (n % 2) + plain.generate_words(n, rng.randint(3, 40))
        for n in range(12)
    ]
    docs = []
    for doc_id in range(120):
        item = rng.choice(items)
        boundaries = sorted(
            {0, len(item), *rng.choices(range(len(item)), k=rng.randint(0, 6))}
        )
        passages = [
            item[a:b] for a, b in zip(boundaries, boundaries[1:]) if rng.random() < 0.8
        ]
        passages += [boilerplate, plain.generate_words(100 + doc_id, 20)]
        rng.shuffle(passages)
        docs.append([word for passage in passages for word in passage])

    expected = {}
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            tiles = plain.greedy_tiles(item, doc, 4)
            if 2 * sum(length for *_, length in tiles) >= len(item):
                expected[doc_id, item_id] = tiles
    benchmark_df = frame(ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    leaks = find_leaks(corpus(enumerate(map(" ".join, docs))), benchmark_df).collect()
    assert {(leak.doc_id, leak.item_id): leak.tiles for leak in leaks} == expected
    assert len(leaks) == len(expected) > 50


def test_handles_edge_case_rows(corpus, frame):
    item = "École one two three four five six seven"
    items = [(2, item), (1, item), (1, item), (3, None), (4, "too short"), (None, "")]
    benchmark_df = frame(ITEMS_SCHEMA, items)
    clean = (False, 0, 0.0, None)
    contaminated = (True, 2, 1.0, 1)
    cases = [
        (1, "Four, five; SIX - seven!\nécole one two three.", *contaminated),
        (2, "one two three four", True, 2, 0.5, 1),
        (3, "one two three, and five six seven are too short", *clean),
        (4, None, *clean),
        (5, "", *clean),
        *[(6, item, *contaminated)] * 2,
        (6, "same id", *clean),
        (None, item, *contaminated),
        (None, "no id", *clean),
        (7, f"{plain.generate_text(0, 200_000)} {item}", *contaminated),
    ]
    flagged_df = flag_contaminated(corpus(case[:2] for case in cases), benchmark_df)
    assert to_multiset(flagged_df.drop("tiles")) == to_multiset(
        (doc_id, *rest) for doc_id, _, *rest in cases
    )


def test_empty_benchmark_flags_no_documents(corpus, frame):
    flagged_df = flag_contaminated(corpus([(1, "a b c d e")]), frame(ITEMS_SCHEMA, []))
    assert to_multiset(flagged_df) == to_multiset([(1, False, 0, 0.0, None, None)])
