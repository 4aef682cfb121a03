"""Quality filtering by weak supervision, in native expressions only.

Each rule votes to keep a text, votes to reject it, or abstains. How often each rule casts each vote
on good and on bad texts is estimated without labels, by expectation-maximization (Dawid and Skene,
1979). A text is then judged by its posterior probability of being good, so that one stray vote
doesn't condemn it.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from sluicebox.execution import materialize
from sluicebox.llm.frames import select_keyed_texts, drop_rows_by_key
from sluicebox.llm.text_signals import with_signals

REJECT, ABSTAIN, KEEP = VOTES = range(3)

# Twelve rules have at most 3 ** 12 patterns of votes, which is all that the estimate collects.
MAX_RULES = 12


@dataclass(frozen=True)
class QualityRule:
    """A SQL expression over the text signals, and the conditions on it that cast either vote."""

    name: str
    measure: str
    rejects: str
    keeps: str

    def vote(self) -> Column:
        """A measure that meets neither condition, or is null, abstains."""
        rejects, keeps = (
            expr(f"{self.measure} {test}") for test in (self.rejects, self.keeps)
        )
        return when(rejects, REJECT).when(keeps, KEEP).otherwise(ABSTAIN)


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", "> 0.1", "< 0.02"),
    QualityRule(
        "non_letters", "try_divide(n_non_letters, word_chars)", "> 0.2", "< 0.08"
    ),
    QualityRule(
        "letterless_words", "try_divide(n_letterless_words, n_words)", "> 0.2", "< 0.08"
    ),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", "> 0.25", "< 0.1"),
    QualityRule(
        "exclamations", "try_divide(n_exclamations, n_words)", "> 0.1", "< 0.02"
    ),
    QualityRule(
        "word_length", "try_divide(word_chars, n_words)", "NOT BETWEEN 3 AND 10", "< 7"
    ),
    QualityRule("stop_words", "try_divide(n_stop_words, n_words)", "< 0.05", "> 0.15"),
    QualityRule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", "> 0.4", "< 0.2"
    ),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", "> 0.4", "< 0.2"),
    QualityRule(
        "vocabulary", "try_divide(n_distinct_words, sqrt(n_words))", "< 3", "> 5"
    ),
)

# What is believed of any rule before seeing data: its shares of the three votes on good and on bad
# texts. The belief weighs as much as half a percent of the corpus and a few texts more, so that
# "bad" keeps its meaning in a corpus without bad texts.
_BELIEF_ON_GOOD = (0.02, 0.13, 0.85)
_BELIEF_ON_BAD = (0.45, 0.15, 0.4)
_BELIEF_SHARE, _BELIEF_TEXTS = 0.005, 5


@dataclass(frozen=True)
class LabelModel:
    """The share of good texts, and each rule's shares of the three votes on good and bad ones."""

    good_share: float
    on_good: Sequence[Sequence[float]]
    on_bad: Sequence[Sequence[float]]

    def accuracies(self) -> list[float]:
        """For each rule, how often it is right when it doesn't abstain."""
        p, q = self.good_share, 1 - self.good_share
        return [
            (p * good[KEEP] + q * bad[REJECT])
            / (1 - p * good[ABSTAIN] - q * bad[ABSTAIN])
            for good, bad in zip(self.on_good, self.on_bad)
        ]

    def log_odds(self) -> tuple[float, list[list[float]]]:
        """The log odds of being good before any vote, and what each vote of each rule adds."""
        weights = [
            [math.log(good[vote] / bad[vote]) for vote in VOTES]
            for good, bad in zip(self.on_good, self.on_bad)
        ]
        return math.log(self.good_share / (1 - self.good_share)), weights

    def posterior(self, votes: Column) -> Column:
        prior, weights = self.log_odds()
        odds = sum(
            (lit(row)[votes[rule]] for rule, row in enumerate(weights)), lit(prior)
        )
        return 1 / (1 + exp(-odds))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_quality: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Every row's key, text signals, ``votes``, ``quality``, ``base_failed`` and ``kept``.

    A text with under ``min_words`` words, or more than ``max_repeat_percent`` of them in repeated
    phrases, has ``base_failed``. Any other is kept if its ``quality`` is ``min_quality`` or more.

    Null and empty texts have no words, so all rules abstain. Repeated rows and null ids get a row
    each, and each counts in the estimate. No rows give no rows.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    signals = materialize(with_signals(select_keyed_texts(docs)))
    voted = signals.withColumn("votes", array(*[rule.vote() for rule in rules]))
    patterns = {
        tuple(votes): count for votes, count in voted.groupBy("votes").count().collect()
    }
    model = fit_label_model(patterns, len(rules))

    words = col("n_words")
    failed = (words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * words
    )
    judged = voted.withColumns(
        {"quality": model.posterior(col("votes")), "base_failed": failed}
    )
    return judged.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_quality)
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """The rows, with all their columns, that :func:`assess_quality` keeps under ``options``."""
    return drop_rows_by_key(docs, assess_quality(docs, **options).filter("NOT kept"))


def fit_label_model(
    patterns: Mapping[tuple[int, ...], int],
    rules: int,
    steps: int = 200,
    tolerance: float = 1e-9,
) -> LabelModel:
    """Estimate the model from how many texts got each pattern of votes."""
    patterns = sorted(patterns.items())
    texts = sum(count for _, count in patterns)
    weight = _BELIEF_SHARE * texts + _BELIEF_TEXTS

    def vote_shares(
        counts: Sequence[float], belief: Sequence[float]
    ) -> list[list[float]]:
        tallies = [[weight * share for share in belief] for _ in range(rules)]
        for (votes, _), count in zip(patterns, counts):
            for tally, vote in zip(tallies, votes):
                tally[vote] += count
        return [[count / sum(tally) for count in tally] for tally in tallies]

    model = LabelModel(0.5, [_BELIEF_ON_GOOD] * rules, [_BELIEF_ON_BAD] * rules)
    for _ in range(steps):
        prior, weights = model.log_odds()
        good = [
            count
            / (
                1
                + math.exp(-prior - sum(row[vote] for row, vote in zip(weights, votes)))
            )
            for votes, count in patterns
        ]
        bad = [count - part for (_, count), part in zip(patterns, good)]
        before, share = model.good_share, (sum(good) + weight) / (texts + 2 * weight)
        on_good = vote_shares(good, _BELIEF_ON_GOOD)
        on_bad = vote_shares(bad, _BELIEF_ON_BAD)
        model = LabelModel(share, on_good, on_bad)
        if abs(share - before) < tolerance:
            break
    return model
