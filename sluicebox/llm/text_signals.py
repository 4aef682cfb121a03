"""Text quality signals, computed with native column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on are as with by be this at from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les un une du en que qui dans pour pas au sur par est avec
    el y los del se las por con no una su para es al lo como
""".split()


def with_signals(texts: DataFrame) -> DataFrame:
    """Replace ``text``, which must not be null, with its quality signal columns.

    Words are split on ASCII whitespace. ``word_chars`` counts the code points in words,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by trigrams that occur more than once. The other columns are self-explanatory.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = texts.withColumns(
        {
            "words": regexp_extract_all(text, lit(r"\S+"), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    signal_exprs = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words, 3),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_letterless_words": regexp_count(text, lit(r"(?<!\S)[^\p{L}\s]++(?!\S)")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_exclamations": regexp_count(text, lit("!")),
    }
    signals = tokenized.withColumns(
        {name: expr.cast("long") for name, expr in signal_exprs.items()}
    )
    return signals.drop("text", "words", "lines")


def _count_repeated_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams of ``ngram_size`` words that occur more than once.

    Each n-gram is packed into a sort key with its hash in the high bits and its position in the low
    bits. Sorting makes equal n-grams adjacent, and their words are compared to confirm the match.
    This takes O(n log n) per row and needs no shuffle.
    """
    num_ngrams = size(words) - ngram_size + 1

    def count_covered_words(mask: Column) -> Column:
        def build_key(start: Column) -> Column:
            ngram_hash = xxhash64(
                *[get(words, start + offset) for offset in range(ngram_size)]
            )
            return ngram_hash.bitwiseOR(mask) - mask + start

        def get_position(key: Column) -> Column:
            return key.bitwiseAND(mask).cast("int")

        def get_ngram(key: Column) -> Column:
            return F.slice(words, get_position(key) + 1, ngram_size)

        def find_repeat_starts(keys: Column) -> Column:
            def equals_previous(key: Column, index: Column) -> Column:
                previous = get(keys, index - 1)
                same_hash = key.bitwiseOR(mask) == previous.bitwiseOR(mask)
                return same_hash & (get_ngram(key) == get_ngram(previous))

            def get_match_positions(key: Column, index: Column) -> Column:
                pair = array(get_position(get(keys, index - 1)), get_position(key))
                return when(equals_previous(key, index), pair)

            return array_distinct(
                flatten(array_compact(transform(keys, get_match_positions)))
            )

        starts = _let(
            sort_array(transform(sequence(lit(0), num_ngrams - 1), build_key)),
            find_repeat_starts,
        )
        covered_positions = transform(
            starts, lambda start: sequence(start, start + ngram_size - 1)
        )
        return size(array_distinct(flatten(covered_positions)))

    position_mask = F.pow(lit(2), length(F.bin(num_ngrams))).cast("long") - 1
    return when(num_ngrams > 1, _let(position_mask, count_covered_words)).otherwise(0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return transform(array(value), body)[0]
