"""Ranking, top-N selection and sampling per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.functions.columns import ColumnOrName, quoted

TOP_N_SALT_BUCKETS = 64

_SALT = "_lane"
_DUPLICATE_COUNT = "_copies"
_DUPLICATE_INDEX = "_copy"
_SAMPLE_KEY = "_draw"


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rank_col: str,
    limit: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, optionally keeping only the first `limit` rows.

    Intended for counts and other aggregated data. With a limit, Spark truncates each partition
    before the shuffle. Without one, each group goes to a single task and must be small; use
    `ordered.with_row_number` for large groups.
    """
    ranked_df = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked_df if limit is None else ranked_df.filter(F.col(rank_col) <= limit)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per group of an unaggregated table, ranked from 1.

    With many input files, a single ranking would still send `n` rows per file to a hot group's
    task. Ranking within salt buckets first limits that task to `n` rows per bucket.
    """
    salted_df = df.withColumn(_SALT, F.spark_partition_id() % TOP_N_SALT_BUCKETS)
    candidates_df = rank_within_groups(
        salted_df, [*group_cols, _SALT], order_by, rank_col, n
    ).drop(_SALT, rank_col)
    return rank_within_groups(candidates_df, group_cols, order_by, rank_col, n)


def top_n_overall(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows of the whole table, ranked from 1."""
    return rank_within_groups(df.orderBy(*order_by).limit(n), [], order_by, rank_col)


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], sample_size: int, seed: int, rank_col: str
) -> DataFrame:
    """Return a uniform sample of at most `sample_size` rows per group, numbered from 1.

    Each row gets an exponentially distributed sort key from a hash of its values and the seed.
    The smallest keys are selected, so the sample is independent of input order and partitioning.
    Exact duplicates are separate candidates. They are counted, and only their `sample_size`
    smallest keys are generated, as gaps between exponential order statistics are also exponential.
    """
    if sample_size < 1:
        raise ValueError("the sample size must be at least 1")
    columns = [quoted(column) for column in df.columns]

    def add_exponential_gap(acc: Column, duplicate_index: Column) -> Column:
        random_bits = F.shiftrightunsigned(F.xxhash64(_SAMPLE_KEY, duplicate_index), 11)
        return acc - F.log((random_bits + 1) / 2.0**53) / (
            F.col(_DUPLICATE_COUNT) - duplicate_index + 1
        )

    candidates_df = (
        df.groupBy(*columns)
        .agg(F.count("*").alias(_DUPLICATE_COUNT))
        .withColumn(
            _SAMPLE_KEY,
            F.xxhash64(F.lit(seed), *columns, *(c.isNull() for c in columns)),
        )
        .withColumn(
            _DUPLICATE_INDEX,
            F.explode(
                F.sequence(F.lit(1), F.least(_DUPLICATE_COUNT, F.lit(sample_size)))
            ),
        )
        .withColumn(
            _SAMPLE_KEY,
            F.aggregate(
                F.sequence(F.lit(1), _DUPLICATE_INDEX), F.lit(0.0), add_exponential_gap
            ),
        )
    )
    return top_n_per_group(
        candidates_df.drop(_DUPLICATE_COUNT, _DUPLICATE_INDEX),
        group_cols,
        [_SAMPLE_KEY, *columns],
        sample_size,
        rank_col,
    ).drop(_SAMPLE_KEY)
