"""Naive reference implementations of the corpus operators, used as test oracles."""

import math
import random
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne su ta ri po de va gu the of and é ßa".split()


def generate_words(seed, count, longest=4):
    """Generate synthetic words with roughly the lexical diversity of prose."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, longest)))
        for _ in range(count)
    ]


def generate_text(seed, count):
    return " ".join(generate_words(seed, count))


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_words(text):
    return words((text or "").translate(_LOWER))


def alphanumeric_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def meets_jaccard_threshold(left, right, threshold):
    ratio = Fraction(str(threshold))
    overlap = len(left & right)
    return (
        overlap * ratio.denominator
        >= (len(left) + len(right) - overlap) * ratio.numerator
        > 0
    )


def shingles(text):
    tokens = lower_words(text)
    return set(windows(tokens, 5) or [tuple(tokens)]) if tokens else set()


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def near_copy_groups(docs, threshold):
    sets = {doc_id: shingles(text) for doc_id, text in docs}
    pairs = (
        (a, b) for a in sets for b in sets if a < b and not sets[a].isdisjoint(sets[b])
    )
    roots = connected_components(
        sets,
        [
            (a, b)
            for a, b in pairs
            if meets_jaccard_threshold(sets[a], sets[b], threshold)
        ],
    )
    return [
        (doc_id, len(sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def repeated_lines(docs, threshold):
    """Return, per document, the indices of near-duplicates of any earlier line in the corpus."""
    seen, removed = [], {}
    for doc_id, text in sorted(docs):
        removed[doc_id] = []
        for line_no, line in enumerate((text or "").split("\n")):
            tokens = set(lower_words(line))
            size_filtered = (
                other for other in seen if threshold * len(other) <= len(tokens) + 1
            )
            candidates = (
                other
                for other in size_filtered
                if len(tokens & other) + 1 >= threshold * len(tokens)
            )
            if any(
                meets_jaccard_threshold(tokens, other, threshold)
                for other in candidates
            ):
                removed[doc_id].append(line_no)
            seen.append(tokens)
    return removed


def greedy_tiles(item, text, min_length):
    item, text, tiles = list(item), list(text), []

    def get_match_length(i, t):
        pairs = zip(item[i:] + [None], text[t:] + [None])
        return next(n for n, (a, b) in enumerate(pairs) if a is None or a != b)

    while True:
        starts = (
            (i, t) for i, a in enumerate(item) for t, b in enumerate(text) if a == b
        )
        neg_length, i, t = min(
            ((-get_match_length(i, t), i, t) for i, t in starts), default=(0, 0, 0)
        )
        if -neg_length < min_length:
            return sorted(tiles)
        item[i : i - neg_length] = text[t : t - neg_length] = [None] * -neg_length
        tiles.append((i, t, -neg_length))


def compute_quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(tokens, 3)
    counts = Counter(trigrams)
    repeated = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def build_ngram_scorer(training_texts, weights):
    """Build a scorer returning (token count, known token count, unigram score, n-gram score)."""
    ngram_counts = Counter()
    context_counts = Counter()

    def extract_ngrams(text):
        return windows(
            [None] * len(weights) + lower_words(text) + [None], len(weights) + 1
        )

    for ngram in (ngram for text in training_texts for ngram in extract_ngrams(text)):
        for start in range(len(ngram)):
            ngram_counts[ngram[start:]] += 1
            context_counts[ngram[start:-1]] += 1
    total = context_counts[()] + sum(len(ngram) == 1 for ngram in ngram_counts) + 1

    def score(text):
        sums = defaultdict(int)
        for ngram in extract_ngrams(text):
            unigram_prob, orders = (ngram_counts[ngram[-1:]] + 1) / total, list(
                enumerate(weights, 2)
            )
            numerator = unigram_prob + sum(
                weight * ngram_counts[ngram[-n:]] for n, weight in orders
            )
            denominator = 1 + sum(
                weight * context_counts[ngram[-n:-1]] for n, weight in orders
            )
            terms = (
                1,
                ngram_counts[ngram[-1:]] > 0,
                math.log10(unigram_prob),
                math.log10(numerator / denominator),
            )
            for index, term in enumerate(terms):
                sums[index] += term
        return tuple(sums.values())

    return score
