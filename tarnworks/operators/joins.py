"""Join a large table to a lookup table of unknown size on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.columns import quoted
from tarnworks.session import get_shuffle_partitions

BROADCAST_MAX_BYTES = 64 * 2**20

# Approximate hash table overhead per row, excluding its values.
ROW_OVERHEAD_BYTES = 64

HOT_KEY_MIN_ROWS = 200_000
HOT_KEY_SAMPLE_HITS = 50

# Salting replicates lookup rows, so the lookup cannot be the preserved side of an outer join.
LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

_SALT = "_salt"


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size from the row values rather than from compressed file sizes."""
    row_text = F.concat_ws("", *(quoted(name).cast("string") for name in df.columns))
    return df.agg(F.sum(F.octet_length(row_text) + ROW_OVERHEAD_BYTES)).first()[0] or 0


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS
) -> list[int]:
    """Return the hashes of keys with at least as many rows as an average shuffle partition.

    There cannot be more hot keys than partitions. Keys below `min_rows` fit easily in one task
    and are excluded. Detection is based on a sample; it only affects how rows are distributed
    across tasks and never changes query results.
    """
    fraction = min(1.0, HOT_KEY_SAMPLE_HITS / min_rows)
    counts_df = (
        df.sample(fraction, seed=0).groupBy(_key_hash(key_cols).alias("key")).count()
    )
    total_count, max_count = counts_df.agg(F.sum("count"), F.max("count")).first()
    threshold = max(
        min_rows * fraction,
        (total_count or 0) / get_shuffle_partitions(df.sparkSession),
    )
    if not total_count or max_count < threshold:
        return []
    return [row.key for row in counts_df.filter(F.col("count") >= threshold).collect()]


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    hot_keys: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Equi-join with salting to spread each hot key's fact rows across the shuffle partitions.

    Only lookup rows for hot keys are replicated. A fact row's salt comes from its partition id,
    which also spreads exact duplicates and, unlike a random salt, is stable across task retries.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(
            f"cannot salt a {how} join; use one of {', '.join(LOOKUP_JOIN_TYPES)}"
        )
    if not hot_keys:
        return fact_df.join(lookup_df, list(join_keys), how)
    num_salts = get_shuffle_partitions(fact_df.sparkSession)
    is_hot_key = _key_hash(join_keys).isin(list(hot_keys))
    fact_salt = F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    )
    return (
        fact_df.withColumn(_SALT, fact_salt)
        .join(lookup_df.withColumn(_SALT, lookup_salt), [*join_keys, _SALT], how)
        .drop(_SALT)
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Equi-join using a broadcast join if the lookup is small, or a salted shuffle join otherwise.

    Estimating the lookup's size takes an extra scan, so checkpoint it if it is costly to compute.
    """
    if estimate_size_bytes(lookup_df) <= broadcast_max_bytes:
        return fact_df.join(F.broadcast(lookup_df), list(join_keys), how)
    # The hint prevents Spark from broadcasting either side based on its own size estimate.
    return salted_join(
        fact_df,
        lookup_df.hint("merge"),
        join_keys,
        find_hot_keys(fact_df, join_keys),
        how,
    )


def _key_hash(key_cols: Sequence[str]) -> Column:
    # Cast to string so that equal int and bigint keys hash the same on both sides of a join.
    return F.xxhash64(*(quoted(key).cast("string") for key in key_cols))
