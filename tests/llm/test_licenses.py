"""Tests for license scanning. The notices are synthetic, and some are intentionally misspelled."""

import random

from sluicebox.llm.licenses import LicenseNotice, scan_licenses
from tests.llm import plain


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_best_match_agrees_with_brute_force(corpus):
    rng = random.Random(0)
    notice = LicenseNotice("x", "free to use and share", 3)
    texts = []
    for _ in range(300):
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, 5)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(["", "e", "é", " "])
        texts.append(" ".join(rng.sample(["to", "".join(chars), "a"], 3)))

    for row in scan_licenses(corpus(enumerate(texts)), [notice]).collect():
        words = texts[row.doc_id].split()
        spans = [span for width in range(1, 10) for span in plain.windows(words, width)]
        min_edits = min(edit_distance(" ".join(span), notice.phrase) for span in spans)
        assert [match.edits for match in row.matches] == [min_edits] * (
            min_edits <= notice.edits
        )


def test_reports_matches_with_spans(corpus):
    filler = plain.generate_text(0, 100_000)
    cases = {
        "😀 É: under the\nMIT  License.": [("mit", 0, 2, "under the\nMIT  License")],
        "Under teh MIT license": [("mit", 2, 0, "Under teh MIT license")],
        "GNU Genral Public Licence v3": [("gpl", 2, 0, "GNU Genral Public Licence")],
        "CC-BY-NC cc by nc": [
            ("cc-by-nc", 0, 0, "CC-BY-NC"),
            ("cc-by-nc", 0, 3, "cc by nc"),
        ],
        f"{filler} cc_by_nc": [("cc-by-nc", 0, 100_000, "cc_by_nc")],
        "under the MPL license, Apache License version 1, acc by nc, cc by ncé": [],
        "": [],
        None: [],
    }
    docs = [*enumerate(cases), (None, ""), (None, "")]
    rows = scan_licenses(corpus(docs)).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in docs]
    for row, (_, text) in zip(rows, docs):
        assert row.n_words == len(plain.alphanumeric_words(text))
        actual = [
            (m.label, m.edits, m.word, text[m.start : m.end]) for m in row.matches
        ]
        assert actual == cases[text]


def test_handles_empty_input(corpus):
    assert scan_licenses(corpus([])).isEmpty()
