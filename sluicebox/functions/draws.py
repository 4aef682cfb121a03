"""Deterministic random values for synthetic data.

``rand(seed)`` depends on the partitioning. Hashing the row key does not, so the output is the same
across task retries and cluster sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def hash_bucket(num_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash the columns uniformly to a bucket from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*cols), lit(num_buckets))


@dataclass(frozen=True)
class DeterministicRandom:
    """Uniform random values determined by ``key`` and ``seed``; different tags are independent."""

    key: Column
    seed: int

    def integer(self, tag: str, low: int, high: Column | int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return hash_bucket(high - low + 1, lit(f"{self.seed}:{tag}"), self.key) + low

    def choice(self, tag: str, options: Sequence[str]) -> Column:
        return lit(list(options))[self.integer(tag, 0, len(options) - 1)]
