"""Split a table into time-based batches for incremental replay or backfill."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_time(df: DataFrame, timestamp_col: str, n_batches: int) -> list[DataFrame]:
    """Split into equal-duration batches on a non-null timestamp_ntz column, oldest first.

    Every row belongs to exactly one batch, and each filter is pushed down to the scan.
    """
    if n_batches < 1:
        raise ValueError("there must be one batch at least")
    min_ts, max_ts = df.agg(F.min(timestamp_col), F.max(timestamp_col)).collect()[0]
    if min_ts is None:
        return [df] * n_batches
    starts = (min_ts + (max_ts - min_ts) * i / n_batches for i in range(n_batches))
    start_filters = [
        F.col(timestamp_col) >= F.lit(start.isoformat()).cast("timestamp_ntz")
        for start in starts
    ]
    return [
        df.filter(current_filter & ~next_filter)
        for current_filter, next_filter in pairwise([*start_filters, F.lit(False)])
    ]
