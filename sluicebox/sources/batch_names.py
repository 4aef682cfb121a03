"""Derive batch names from file URLs.

A batch is a plain file, a folder of ``part-*`` files, or a ``batch=<name>`` folder of them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    replace,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)

FOLDER_PREFIX = "batch="
_DEFAULT_PARTITION_FOLDER = "batch=__HIVE_DEFAULT_PARTITION__"


def extract_entry_name(file_url: Column) -> Column:
    """Return the file name from a URL, or the parent folder name for a ``part-*`` file."""
    file_name = substring_index(file_url, "/", -1)
    folder_name = substring_index(substring_index(file_url, "/", -2), "/", 1)
    return _percent_decode(
        when(file_name.startswith("part-"), folder_name).otherwise(file_name)
    )


def extract_batch_name(file_url: Column) -> Column:
    """Return the batch name for a file URL."""
    return transform(array(extract_entry_name(file_url)), _parse_batch_name)[0]


def _parse_batch_name(entry: Column) -> Column:
    # Partition values are escaped in batch= folder names, so they need a second decode.
    partition_value = _percent_decode(substr(entry, lit(len(FOLDER_PREFIX) + 1)))
    default_partition_case = when(entry == _DEFAULT_PARTITION_FOLDER, "")
    return default_partition_case.when(
        entry.startswith(FOLDER_PREFIX), partition_value
    ).otherwise(entry)


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
