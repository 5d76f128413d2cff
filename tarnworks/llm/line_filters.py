"""Cuckoo filters over line keys, stored as a table with one row per shard.

A key is a 128-bit hash in two columns. `high` selects the shard and `low` is stored in its filter.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.llm.arrays import as_numpy, find_run_offsets
from tarnworks.llm.cuckoo import CuckooFilter, FilterFullError
from tarnworks.llm.tasks import Batches, Columns, map_cogroups, map_partitions
from tarnworks.session import checkpoint

KEY_COLUMNS = ["high", "low"]
KEY_SCHEMA = "high bigint, low bigint"
FILTER_SCHEMA = "shard bigint, content binary"

Probe = Callable[[np.ndarray, np.ndarray], np.ndarray]


def changed_filters(
    filters: DataFrame,
    changes: DataFrame,
    load_all_keys: Callable[[], DataFrame],
    n_shards: int,
) -> DataFrame:
    """Apply `changes` to the filters, inserting keys where `enters` is true and deleting the rest.

    A filter that overflows is rebuilt with more capacity from the exact key table (`load_all_keys`).
    """

    def update_shard(shard: int, stored: pa.Table, keys: pa.Table) -> Columns:
        lows = as_numpy(keys["low"])
        is_insert = as_numpy(keys["enters"])
        if not len(stored):
            return {
                "shard": [shard],
                "content": [CuckooFilter.of(lows[is_insert]).to_bytes()],
            }
        cuckoo = CuckooFilter.from_bytes(stored["content"][0].as_py())
        cuckoo.delete(lows[~is_insert])
        try:
            cuckoo.insert(lows[is_insert])
        except FilterFullError:
            return {"shard": [shard], "content": [None]}
        return {"shard": [shard], "content": [cuckoo.to_bytes()]}

    def apply_changes(current_filters: DataFrame, keys: DataFrame) -> DataFrame:
        return map_cogroups(current_filters, keys, "shard", update_shard, FILTER_SCHEMA)

    shard = _compute_shard_id(n_shards).alias("shard")
    updated = checkpoint(apply_changes(filters, changes.select(shard, "low", "enters")))
    full_shards = [row.shard for row in updated.filter(F.isnull("content")).collect()]
    if not full_shards:
        return updated
    keys = load_all_keys().select(shard, "low", F.lit(True).alias("enters"))
    return updated.dropna().unionByName(
        apply_changes(updated.limit(0), keys.filter(F.col("shard").isin(full_shards)))
    )


def broadcast_probe(filters: DataFrame, n_shards: int, max_bytes: int) -> Probe | None:
    """Broadcast the filters and return a (high, low) membership test, or None if over `max_bytes`."""
    if (filters.agg(F.sum(F.octet_length("content"))).first()[0] or 0) > max_bytes:
        return None
    filters_by_shard = {
        row.shard: CuckooFilter.from_bytes(row.content) for row in filters.collect()
    }
    filters_broadcast = filters.sparkSession.sparkContext.broadcast(filters_by_shard)

    def probe(highs: np.ndarray, lows: np.ndarray) -> np.ndarray:
        maybe_present = np.zeros(len(lows), bool)
        shards = highs % n_shards
        order = np.argsort(shards)
        for rows in np.split(order, find_run_offsets(shards[order]))[1:-1]:
            if cuckoo := filters_broadcast.value.get(shards[rows[0]]):
                maybe_present[rows] = cuckoo.may_hold(lows[rows])
        return maybe_present

    return probe


def probe_by_shard(filters: DataFrame, keys: DataFrame, n_shards: int) -> DataFrame:
    """Repartition the distinct keys by shard and return those that may be in their shard's filter.

    Each filter is sorted ahead of its keys, which are then streamed. A task therefore holds only
    one filter and one batch in memory, however large the corpus is relative to the shard count.
    """

    def probe_partition(batches: Batches) -> Iterator[Columns]:
        loaded_shard = cuckoo = None
        for batch in batches:
            shards = as_numpy(batch["shard"])
            for start, stop in pairwise(find_run_offsets(shards).tolist()):
                shard_rows = batch[start:stop]
                if content := shard_rows["content"][0].as_py():
                    loaded_shard = shards[start]
                    cuckoo = CuckooFilter.from_bytes(content)
                    shard_rows = shard_rows[1:]
                if shards[start] == loaded_shard:
                    maybe_present = cuckoo.may_hold(as_numpy(shard_rows["low"]))
                    yield {
                        name: shard_rows[name].filter(maybe_present)
                        for name in KEY_COLUMNS
                    }

    probe_keys = (
        keys.select(*KEY_COLUMNS)
        .distinct()
        .withColumn("shard", _compute_shard_id(n_shards))
    )
    filter_rows = filters.withColumns(dict.fromkeys(KEY_COLUMNS, F.lit(0)))
    rows = probe_keys.unionByName(filter_rows, allowMissingColumns=True).repartition(
        "shard"
    )
    sorted_rows = rows.sortWithinPartitions("shard", F.isnull("content"))
    return map_partitions(sorted_rows, probe_partition, KEY_SCHEMA)


def _compute_shard_id(n_shards: int) -> Column:
    return F.pmod("high", F.lit(n_shards))
