"""Exceptions for job failures caused by bad data rather than bugs."""


class DataQualityError(ValueError):
    """Raised when rows violate a data quality rule that the caller chose to enforce."""


class SchemaMismatchError(DataQualityError):
    """Raised when columns do not match the expected file or table schema."""
