"""File path helpers for glob patterns such as 'year=*/month=*/*.csv' and their partition keys."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnworks.functions.columns import ColumnOrName, as_column


def get_partition_keys(pattern: str) -> list[str]:
    """Return the partition keys from the pattern's key=value directories, outermost first."""
    return [
        segment.split("=")[0] for segment in pattern.split("/")[:-1] if "=" in segment
    ]


def matches_pattern(path: ColumnOrName, pattern: str) -> Column:
    """Return whether the full path matches the glob. '*' matches within a single path segment."""
    regex = "[^/]*".join(re.escape(literal) for literal in pattern.split("*"))
    return as_column(path).rlike(rf"\A{regex}\z")


def extract_partition_value(path: ColumnOrName, key: str) -> Column:
    """Extract the value of a partition key from its key=value directory in the path."""
    return F.regexp_extract(path, rf"(?:\A|/){re.escape(key)}=([^/]*)/", 1)


def path_tail(uri: ColumnOrName, depth: int) -> Column:
    """Return the last `depth` path segments of a file URI, percent-decoded."""
    tail = F.substring_index(uri, "/", -depth)
    return F.url_decode(F.replace(tail, F.lit("+"), F.lit("%2B")))
