"""Detect short license notices in texts, using fuzzy matching to tolerate typos.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly.
An Aho-Corasick automaton finds all seeds, and the fuzzy regex runs only around those hits.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from sluicebox.llm.frames import Columns, map_partitions, select_texts
from sluicebox.llm.words import ALPHANUMERIC_TABLE


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license.

    ``edits`` is the maximum edit distance (character insertions, deletions or substitutions). The
    words in ``exact`` distinguish it from similar licenses and must match exactly.
    """

    label: str
    phrase: str
    edits: int = 0
    exact: str = ""


# Common short notices and their license labels.
NOTICES = (
    LicenseNotice("mit", "under the mit license", 2, "mit"),
    LicenseNotice(
        "mit", "permission is hereby granted free of charge to any person", 5
    ),
    LicenseNotice("mit", "spdx license identifier mit", 2, "mit"),
    LicenseNotice("apache-2", "apache license version 2", 2, "2"),
    LicenseNotice("apache-2", "spdx license identifier apache 2", 3, "2"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("gpl", "gnu general public license", 2),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("cc-by", "cc by 4 0"),
    LicenseNotice("cc-by", "creative commons attribution 4 0", 3, "4"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "licensed under cc by nc", 2, "nc"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 3),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc0", "cc0 1 0 universal", 1, "cc0"),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 1),
)

_SCHEMA = """
    doc_id long, n_words long,
    matches array<struct<label string, phrase string, edits int, word long, start long, end long>>
"""


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``matches`` of the notices in each row's full text.

    Texts and phrases are normalized to ASCII-lowercased words separated by single spaces. A word is
    a run of ASCII letters, digits and non-ASCII characters. A match spans whole words and includes
    its ``label``, ``phrase``, number of ``edits``, 0-based first ``word`` index, and ``start`` and
    ``end`` code point offsets in the original text. Matches are sorted by word index. All exact
    matches are reported. A fuzzy match is dropped if it overlaps a better match of the same notice,
    with ties going to the earlier match.

    Null or empty text has no words and no matches. Duplicate rows and null ids are preserved.
    """
    notices = [
        notice._replace(phrase=_normalize_text(notice.phrase.encode()))
        for notice in notices
    ]
    if not notices or any(len(notice.phrase) <= notice.edits for notice in notices):
        raise ValueError(
            "give at least one notice, each longer than the edits that it allows"
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        scanner = _LicenseScanner(notices)
        for batch in batches:
            counts, matches = zip(
                *map(scanner.scan, batch["text"].cast(pa.binary()).to_pylist())
            )
            yield {"doc_id": batch["doc_id"], "n_words": counts, "matches": matches}

    return map_partitions(select_texts(docs), scan_partition, _SCHEMA)


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]):
        self.seeds = ahocorasick.Automaton()
        self.patterns = {}
        for notice in notices:
            phrase, num_seeds = notice.phrase, notice.edits + 1
            for i in range(num_seeds):
                start = len(phrase) * i // num_seeds
                end = len(phrase) * (i + 1) // num_seeds
                seed = phrase[start:end]
                self.seeds.add_word(seed, [*self.seeds.get(seed, []), (notice, end)])
            self.patterns[notice] = [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(num_seeds)
            ]
        self.seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        normalized = _normalize_text(text)
        candidates = {}
        for end_index, seed_entries in self.seeds.iter(normalized):
            for notice, seed_end in seed_entries:
                candidates.setdefault(notice, set()).add(end_index + 1 - seed_end)
        spans = sorted(
            (start, end, edits, notice)
            for notice, starts in candidates.items()
            for edits, start, end in self._best_spans(notice, normalized, starts)
        )
        return normalized.count(" ") + bool(normalized), (
            _locate_matches(spans, normalized, text) if spans else []
        )

    def _best_spans(
        self, notice: LicenseNotice, normalized: str, candidates: set[int]
    ) -> Iterator[tuple]:
        """Yield ``(edits, start, end)`` for the best matches near the candidate start offsets."""
        patterns = self.patterns[notice]
        required_words = set(notice.exact.split())
        verified = []
        for start, end in _whole_word_spans(
            normalized, candidates, len(notice.phrase), notice.edits
        ):
            span = normalized[start:end]
            if required_words <= set(span.split(" ")) and patterns[-1].fullmatch(span):
                edits = next(
                    n for n, pattern in enumerate(patterns) if pattern.fullmatch(span)
                )
                verified.append((edits, start, end))
        covered_offsets = set()
        for edits, start, end in sorted(verified):
            if not edits or covered_offsets.isdisjoint(range(start, end)):
                covered_offsets.update(range(start, end))
                yield edits, start, end


def _normalize_text(text: bytes) -> str:
    normalized = text.translate(ALPHANUMERIC_TABLE).strip(b" ")
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    return normalized.decode(errors="replace")


def _whole_word_spans(
    normalized: str, candidates: set[int], length: int, tolerance: int
) -> Iterator[tuple[int, int]]:
    """Yield whole-word spans within ``tolerance`` of a candidate start offset and of ``length``."""
    shifts = range(-tolerance, tolerance + 1)
    for start in {candidate + shift for candidate in candidates for shift in shifts}:
        if start == 0 or 0 < start < len(normalized) and normalized[start - 1] == " ":
            for end in (start + length + shift for shift in shifts):
                if end == len(normalized) or normalized[end : end + 1] == " ":
                    yield start, end


def _locate_matches(spans: list[tuple], normalized: str, text: bytes) -> list[tuple]:
    """Map spans in the normalized text to word indices and offsets in the original text."""
    spaces = np.flatnonzero(_is_space(normalized))
    uncollapsed = text.translate(ALPHANUMERIC_TABLE).decode(errors="replace")
    word_boundaries = np.flatnonzero(
        np.diff(_is_space(uncollapsed), prepend=True, append=True)
    )
    matches = []
    for start, end, edits, notice in spans:
        first_word, last_word = np.searchsorted(spaces, [start, end])
        original_span = (
            word_boundaries[2 * first_word],
            word_boundaries[2 * last_word + 1],
        )
        matches.append((notice.label, notice.phrase, edits, first_word, *original_span))
    return matches


def _is_space(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" ")
