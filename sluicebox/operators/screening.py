"""Quarantine invalid rows instead of dropping them."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sluicebox.errors import DataQualityError
from sluicebox.execution import write_and_count
from sluicebox.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationSplit:
    """Accepted rows, and rejected rows with their original values and a ``reject_reason``."""

    accepted: DataFrame
    rejected: DataFrame

    def require_clean(self) -> DataFrame:
        """Return accepted rows; raise ``DataQualityError`` with a sample if any were rejected."""
        if (sample_row := self.rejected.first()) is not None:
            values = sample_row.asDict()
            raise DataQualityError(f"{values.pop('reject_reason')}: {values}")
        return self.accepted

    def quarantine(self, path: str, strict: bool = False) -> int:
        """Overwrite the Parquet output at ``path`` with the rejected rows and return their count.

        With ``strict``, any rejected row raises ``DataQualityError`` before anything is written.
        """
        if strict:
            self.require_clean()
        rejected = self.rejected.limit(0) if strict else self.rejected
        count = write_and_count(
            rejected, lambda df: files.replace_output(df, path, "parquet")
        )
        log.info("%d rows set aside in %s", count, path)
        return count

    def add_to_quarantine(self, path: str, keys: Sequence[str]) -> int:
        """Append rejected rows whose ``keys`` are not already in ``path``; return their count."""
        spark = self.rejected.sparkSession
        rejected = self.rejected
        if files.exists(spark, path):
            existing = spark.read.schema(rejected.schema).parquet(path)
            rejected = rejected.join(existing.select(*keys), list(keys), "left_anti")
        count = write_and_count(
            rejected, lambda df: df.write.parquet(path, mode="append")
        )
        log.info("%d more rows set aside in %s", count, path)
        return count


def split_rejected_rows(df: DataFrame) -> ValidationSplit:
    """Split rows into accepted (null ``reject_reason``) and rejected."""
    accepted = df.filter("reject_reason IS NULL").drop("reject_reason")
    return ValidationSplit(accepted, df.filter("reject_reason IS NOT NULL"))
