"""Dense features for toxicity classification, computed once per distinct token in a batch."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluicebox.llm.arrays import lengths_to_offsets, offsets_to_row_indices, reduce_rows

# Common English insults and swear words. Others, in any language, are learned from the labels.
INSULTS = """
    asshole bastard bitch clown crap creep damn disgusting dumb filth fool fuck fucking garbage
    idiot idiots imbecile jerk loser losers moron morons pathetic scum shit stupid trash ugly
    useless worthless
""".split()

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're u ur dich dir dein deine euch tu toi vous votre tú tus usted
""".split()

# Character substitutions used to evade word filters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_OBFUSCATION_PATTERN = r"\pL[013457@$*._!]+\pL|^[013457@]\pL{3}"

_STEM_LENGTHS = range(3, 8)
_PROXIMITY_WINDOW = 3

FEATURES = """
    log_words insult_density word_density weighted_word_density strongest_word word_hits
    stem_density weighted_stem_density strongest_stem stem_hits second_person_density
    aimed_density capitals_rate exclamation_rate punctuation_rate disguise_rate
""".split()


class Lexicon(NamedTuple):
    """Learned words and prefix stems with their weights. A trailing space marks a stem."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, terms: pa.Array) -> np.ndarray:
        return np.append(self.weights, 0)[
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        ]


class Vocabulary:
    """Dictionary-encoded tokens for a batch of texts."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        self.written = encoded.dictionary
        token_ids = encoded.indices.to_numpy()
        non_empty = _to_numpy_mask(pc.not_equal(self.written, ""))[token_ids]
        token_offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        self.words = token_ids[non_empty]
        self.offsets = lengths_to_offsets(reduce_rows(np.add, non_empty, token_offsets))

        normalized = pc.utf8_lower(pc.ascii_trim(self.written, string.punctuation))
        is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
        self.disguised = _to_numpy_mask(is_obfuscated)
        self.plain = pc.replace_with_mask(
            normalized, is_obfuscated, _deobfuscate(normalized.filter(is_obfuscated))
        )

    def stems(self) -> list[pa.Array]:
        prefixes = (
            pc.utf8_slice_codeunits(self.plain, 0, length) for length in _STEM_LENGTHS
        )
        return [pc.binary_join_element_wise(prefix, "", " ") for prefix in prefixes]

    def term_holders(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct terms (words and stems) and the unique (term, text) index pairs."""
        terms = pa.concat_arrays([self.plain, *self.stems()]).dictionary_encode()
        term_ids = terms.indices.to_numpy().reshape(
            len(_STEM_LENGTHS) + 1, len(self.plain)
        )
        pairs = np.sort(
            term_ids[:, self.words].astype(np.int64) << 32
            | offsets_to_row_indices(self.offsets),
            None,
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return terms.dictionary, pairs >> 32, pairs & 0xFFFFFFFF

    def features(self, lexicon: Lexicon) -> dict[str, np.ndarray]:
        """Compute ``FEATURES`` for each text. All are 0 for a text with no tokens."""
        is_insult = _to_numpy_mask(pc.is_in(self.plain, pa.array(INSULTS)))
        is_second_person = _to_numpy_mask(pc.is_in(self.plain, pa.array(SECOND_PERSON)))
        term_weights = {
            "word": lexicon.weigh(self.plain),
            "stem": np.max([lexicon.weigh(stems) for stems in self.stems()], axis=0),
        }
        is_toxic = is_insult | (term_weights["word"] > 0) | (term_weights["stem"] > 0)
        trimmed = pc.ascii_trim(self.written, string.punctuation)
        punctuation_counts = pc.subtract(
            pc.binary_length(self.written), pc.binary_length(trimmed)
        ).to_numpy()
        is_all_caps = pc.and_(
            pc.utf8_is_upper(trimmed), pc.greater(pc.utf8_length(trimmed), 1)
        )
        token_counts = np.diff(self.offsets)

        def reduce_per_text(
            token_values: np.ndarray, ufunc: np.ufunc = np.add
        ) -> np.ndarray:
            return reduce_rows(ufunc, token_values[self.words], self.offsets).astype(
                float
            )

        def mean_per_text(token_values: np.ndarray) -> np.ndarray:
            return reduce_per_text(token_values) / np.maximum(token_counts, 1)

        features = {
            "log_words": np.log1p(token_counts),
            "insult_density": mean_per_text(is_insult),
            "second_person_density": mean_per_text(is_second_person),
            "aimed_density": self._near(is_toxic, is_second_person)
            / np.maximum(token_counts, 1),
            "capitals_rate": mean_per_text(_to_numpy_mask(is_all_caps)),
            "exclamation_rate": mean_per_text(
                _to_numpy_mask(pc.ends_with(self.written, "!"))
            ),
            "punctuation_rate": mean_per_text(punctuation_counts),
            "disguise_rate": mean_per_text(self.disguised),
        }
        for term_type, weights in term_weights.items():
            features[f"{term_type}_density"] = mean_per_text(weights > 0)
            features[f"weighted_{term_type}_density"] = mean_per_text(weights)
            features[f"strongest_{term_type}"] = reduce_per_text(weights, np.maximum)
            features[f"{term_type}_hits"] = reduce_per_text(weights > 0)
        return features

    def _near(self, target_mask: np.ndarray, context_mask: np.ndarray) -> np.ndarray:
        """Count each text's target tokens within ``_PROXIMITY_WINDOW`` of a context token."""
        target_positions = np.flatnonzero(target_mask[self.words])
        context_positions = np.flatnonzero(context_mask[self.words])
        text_indices = np.searchsorted(self.offsets, target_positions, "right") - 1
        start = np.maximum(
            target_positions - _PROXIMITY_WINDOW, self.offsets[text_indices]
        )
        end = np.minimum(
            target_positions + _PROXIMITY_WINDOW + 1, self.offsets[text_indices + 1]
        )
        has_context = np.searchsorted(context_positions, end) > np.searchsorted(
            context_positions, start
        )
        return np.bincount(text_indices[has_context], minlength=len(self.offsets) - 1)


def _deobfuscate(words: pa.Array) -> pa.Array:
    for symbol, letter in _LEETSPEAK_MAP.items():
        words = pc.replace_substring(words, symbol, letter)
    return pc.replace_substring_regex(
        pc.replace_substring(words, "!", "i"), "[*._]", ""
    )


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
