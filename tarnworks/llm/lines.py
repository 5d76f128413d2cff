"""Deduplicate lines across documents using an incremental index that supports upserts and deletes.

The index is a directory with one version per change. Its latest commit marker lists the active
versions. Each version adds these Parquet tables:

    holdings   (key, doc_id) postings of the inserted documents
    removals   tombstones for the deleted or replaced doc ids
    counts     exact reference count and largest doc_id of each affected key
    filters    one cuckoo filter of frequent keys per shard

The filters prune nearly all lines before any join, and the remaining candidates are checked against
the exact counts. When deletes take a key below the frequency threshold, it is removed from its
filter and its lines are no longer dropped.
"""

import json
import uuid
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.llm.arrays import (
    to_list_array,
    as_numpy,
    flatten_lists,
    lengths_to_offsets,
    get_parent_indices,
)
from tarnworks.llm.line_filters import (
    FILTER_SCHEMA,
    KEY_COLUMNS,
    KEY_SCHEMA,
    Probe,
    broadcast_probe,
    changed_filters,
    probe_by_shard,
)
from tarnworks.llm.tasks import (
    Columns,
    attach,
    pack_columns,
    drop_null_doc_ids,
    map_documents,
    map_slices,
    skew_join,
    materialize,
    materialize_at,
    select_texts,
)
from tarnworks.operators.joins import BROADCAST_MAX_BYTES, lookup_join
from tarnworks.session import checkpoint, new_scratch_path, get_shuffle_partitions
from tarnworks.sources import storage

_SCHEMAS = {
    "holdings": f"{KEY_SCHEMA}, doc_id bigint, version int",
    "removals": "doc_id bigint, version int",
    "counts": f"{KEY_SCHEMA}, n_docs bigint, keeper bigint, n_before bigint, version int",
    "filters": FILTER_SCHEMA,
}


@dataclass(frozen=True)
class LineDedupRule:
    """Thresholds for line deduplication.

    A line is deduplicated if its key has at least `min_chars` code points and occurs in at least
    `min_docs` documents. The key is the line with surrounding whitespace trimmed and ASCII letters
    lowercased. Keys are compared by their 128-bit hashes.
    """

    min_chars: int = 40
    min_docs: int = 5

    def keys(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of lines that meet `min_chars` and both halves of their key hashes."""
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
        line_indices = np.flatnonzero(as_numpy(pc.utf8_length(keys)) >= self.min_chars)
        digests = map(
            xxhash.xxh3_128_digest, as_numpy(keys.take(line_indices).cast(pa.binary()))
        )
        hash_halves = np.frombuffer(b"".join(digests), "<i8")
        return line_indices, hash_halves[0::2], hash_halves[1::2]


def dedup_lines(docs: DataFrame, rule: LineDedupRule = LineDedupRule()) -> DataFrame:
    """Deduplicate frequent lines within `docs` using a temporary index; see `LineIndex.dedup`."""
    index = LineIndex(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "line_index"), rule
    )
    index.insert(docs)
    return index.dedup(docs)


class LineIndex:
    """A versioned inverted index from line keys to documents. Supports one writer at a time.

    Changes are written incrementally and take effect only once their version is committed, so an
    interrupted change is safe to retry. All operations skip rows with a null doc_id and treat rows
    that share a doc_id as one document.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: LineDedupRule = LineDedupRule(),
        shards: int = 0,
    ):
        """Open or create the index. A new index defaults to four shards per shuffle partition."""
        self.spark = spark
        self.folder = folder
        self.rule = rule
        path = storage.join_path(folder, "index.json")
        if not storage.exists(spark, path):
            settings = {
                "rule": asdict(rule),
                "shards": shards or 4 * get_shuffle_partitions(spark),
            }
            storage.create_text_file(spark, path, json.dumps(settings))
        settings = json.loads(storage.read_text(spark, path))
        if settings["rule"] != asdict(rule):
            raise ValueError(f"the index in {folder} was built with {settings['rule']}")
        self._n_shards = settings["shards"]

    def insert(self, docs: DataFrame) -> None:
        """Upsert documents, replacing any already indexed under the same doc_id."""
        texts = select_texts(drop_null_doc_ids(docs))
        self._change(texts.select("doc_id"), self._holdings_of(texts))

    def delete(self, docs: DataFrame) -> None:
        """Delete documents by doc_id, as if they had never been inserted."""
        self._change(docs.select("doc_id"), self._read("holdings", []))

    def compact(self) -> None:
        """Merge all versions into one, so later calls do not have to scan the history.

        Results are unaffected. Cleanup of old version directories is left to the retention policy.
        """
        versions = self._versions()
        compacted = [uuid.uuid4().hex]
        if len(versions) > 1:
            self._write(
                compacted,
                "holdings",
                self._holdings(versions).select(*KEY_COLUMNS, "doc_id"),
            )
            self._write(
                compacted,
                "counts",
                self.counts().withColumn("n_before", F.col("n_docs")),
            )
            self._write(compacted, "filters", self.filters())
            self._publish(compacted)

    def counts(self) -> DataFrame:
        """Return the key, n_docs and keeper (largest doc_id) of each currently indexed line."""
        return _get_latest_counts(self._read("counts", self._versions())).filter(
            F.col("n_docs") > 0
        )

    def filters(self) -> DataFrame:
        """Return the shard and content of each cuckoo filter."""
        return self._read("filters", self._versions()[-1:])

    def dedup(
        self, docs: DataFrame, broadcast_max_bytes: int = BROADCAST_MAX_BYTES
    ) -> DataFrame:
        """Remove lines that are frequent in the index from the documents.

        The document with the largest doc_id containing such a line keeps every occurrence of it.
        Texts are split on line feeds and the remaining lines are rejoined. Adds n_lines (the
        original count) and n_dropped, replacing any columns with those names. Other columns and
        duplicate rows are preserved. A null or empty text counts as one empty line and is unchanged.
        """
        versions, rule = self._versions(), self.rule
        candidates = self._suspects(
            select_texts(drop_null_doc_ids(docs)), versions, broadcast_max_bytes
        )
        keys_to_drop = (
            skew_join(candidates, checkpoint(self._frequent(versions)), KEY_COLUMNS)
            .filter(F.col("doc_id") != F.col("keeper"))
            .groupBy("doc_id")
            .agg(F.collect_set(F.struct(*KEY_COLUMNS)).alias("lost"))
        )
        return map_documents(
            docs,
            attach(
                pack_columns(drop_null_doc_ids(docs)), keys_to_drop, ["doc_id"], "left"
            ),
            lambda batch: _drop_flagged_lines(batch, rule),
            "text string, n_lines bigint, n_dropped bigint",
        )

    def _suspects(
        self, texts: DataFrame, versions: list[str], max_bytes: int
    ) -> DataFrame:
        """Return the candidate (key, doc_id) postings of `texts` that pass the cuckoo filters."""
        filters = self._read("filters", versions[-1:])
        if probe := broadcast_probe(filters, self._n_shards, max_bytes):
            return checkpoint(self._holdings_of(texts, probe))
        postings = materialize(self._holdings_of(texts), "line_holdings")
        candidate_keys = probe_by_shard(filters, postings, self._n_shards)
        return checkpoint(skew_join(postings, candidate_keys, KEY_COLUMNS))

    def _change(self, ids_to_remove: DataFrame, added_postings: DataFrame) -> None:
        versions = self._versions()
        new_version = uuid.uuid4().hex
        write = partial(self._write, [*versions, new_version])

        added_postings = write("holdings", added_postings)
        if versions:
            current_postings = self._holdings(versions)
            doc_ids = ids_to_remove.distinct()
            removed_postings = checkpoint(
                lookup_join(current_postings, doc_ids, ["doc_id"], "left_semi")
            )
            write("removals", removed_postings.select("doc_id").distinct())
            counts = write(
                "counts",
                self._recount(added_postings, removed_postings, versions, new_version),
            )
        else:
            counts = write("counts", _compute_initial_counts(added_postings))

        was_frequent, is_frequent = (
            F.col(column) >= self.rule.min_docs for column in ("n_before", "n_docs")
        )
        filters = changed_filters(
            self._read("filters", versions[-1:]),
            counts.filter(was_frequent != is_frequent).withColumn(
                "enters", is_frequent
            ),
            lambda: self._frequent([*versions, new_version]),
            self._n_shards,
        )
        write("filters", filters)
        self._publish([*versions, new_version])

    def _recount(
        self,
        added_postings: DataFrame,
        removed_postings: DataFrame,
        versions: list[str],
        name: str,
    ) -> DataFrame:
        """Compute updated counts for the keys affected by the added and removed postings."""
        inserts = added_postings.select(
            *KEY_COLUMNS, F.lit(1).alias("step"), F.col("doc_id").alias("came")
        )
        deletes = removed_postings.select(
            *KEY_COLUMNS, F.lit(-1).alias("step"), F.col("doc_id").alias("went")
        )
        max_doc_ids = (F.max(column).alias(column) for column in ("came", "went"))
        changes = inserts.unionByName(deletes, allowMissingColumns=True)
        deltas = checkpoint(
            changes.groupBy(*KEY_COLUMNS).agg(F.sum("step").alias("step"), *max_doc_ids)
        )
        prior_counts = lookup_join(
            self._read("counts", versions),
            deltas.select(*KEY_COLUMNS),
            KEY_COLUMNS,
            "left_semi",
        )
        joined_counts = checkpoint(
            deltas.join(_get_latest_counts(prior_counts), KEY_COLUMNS, "left")
        )

        # Recompute the keeper (largest doc_id) from the postings only where it was removed.
        keeper_removed = F.col("went") == F.col("keeper")
        keys_to_recompute = joined_counts.filter(keeper_removed).select(*KEY_COLUMNS)
        postings = lookup_join(
            self._holdings([*versions, name]),
            keys_to_recompute,
            KEY_COLUMNS,
            "left_semi",
        )
        new_keepers = postings.groupBy(*KEY_COLUMNS).agg(F.max("doc_id").alias("heir"))
        keeper = F.when(keeper_removed, F.col("heir")).otherwise(
            F.greatest("keeper", "came")
        )
        return joined_counts.join(new_keepers, KEY_COLUMNS, "left").select(
            *KEY_COLUMNS,
            (F.zeroifnull("n_docs") + F.col("step")).alias("n_docs"),
            keeper.alias("keeper"),
            F.zeroifnull("n_docs").alias("n_before"),
        )

    def _holdings_of(self, texts: DataFrame, probe: Probe | None = None) -> DataFrame:
        """Return the distinct (key, doc_id) postings of `texts`, optionally filtered by `probe`."""
        rule = self.rule

        def extract_postings(batch: pa.RecordBatch) -> Columns:
            lines, offsets = _split_lines(batch["text"])
            line_indices, highs, lows = rule.keys(lines)
            doc_ids = as_numpy(batch["doc_id"])[
                get_parent_indices(np.diff(offsets))[line_indices]
            ]
            selection = probe(highs, lows) if probe else slice(None)
            return {
                "high": highs[selection],
                "low": lows[selection],
                "doc_id": doc_ids[selection],
            }

        return map_slices(
            texts, extract_postings, f"{KEY_SCHEMA}, doc_id bigint"
        ).distinct()

    def _holdings(self, versions: list[str]) -> DataFrame:
        """Return the postings that have not been removed by a later version."""
        removals = self._read("removals", versions[1:])
        latest_removals = removals.groupBy("doc_id").agg(
            F.max("version").alias("removed")
        )
        postings = lookup_join(
            self._read("holdings", versions), latest_removals, ["doc_id"], "left"
        )
        return postings.filter(F.col("version") >= F.zeroifnull("removed"))

    def _frequent(self, versions: list[str]) -> DataFrame:
        """Return the latest counts of the frequent keys.

        Rows below the threshold both before and after their change can safely be skipped.
        """
        is_frequent = F.col("n_docs") >= self.rule.min_docs
        was_frequent = F.col("n_before") >= self.rule.min_docs
        counts = self._read("counts", versions).filter(is_frequent | was_frequent)
        return _get_latest_counts(counts).filter(is_frequent)

    def _read(self, table: str, versions: list[str]) -> DataFrame:
        paths = [storage.join_path(self.folder, version, table) for version in versions]
        df = self.spark.read.schema(_SCHEMAS[table]).parquet(*paths)
        return df if paths else df.limit(0)

    def _write(self, versions: list[str], table: str, df: DataFrame) -> DataFrame:
        """Write `df` as a table of the last version in `versions`."""
        df = (
            df
            if table == "filters"
            else df.withColumn("version", F.lit(len(versions) - 1))
        )
        return materialize_at(df, storage.join_path(self.folder, versions[-1], table))

    def _publish(self, versions: list[str]) -> None:
        storage.create_text_file(
            self.spark, self._marker(self._last_change() + 1), "\n".join(versions)
        )

    def _versions(self) -> list[str]:
        """Return the directory names of the active versions, oldest first."""
        last_commit = self._last_change()
        return (
            storage.read_text(self.spark, self._marker(last_commit)).split()
            if last_commit
            else []
        )

    def _last_change(self) -> int:
        markers = storage.find(self.spark, self.folder, "version-*")
        return max(
            (int(marker.removeprefix("version-")) for marker in markers), default=0
        )

    def _marker(self, commit_number: int) -> str:
        return storage.join_path(self.folder, f"version-{commit_number:09}")


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    latest_values = (
        F.max_by(column, "version").alias(column) for column in ("n_docs", "keeper")
    )
    return counts.groupBy(*KEY_COLUMNS).agg(*latest_values)


def _compute_initial_counts(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("n_docs"),
        F.max("doc_id").alias("keeper"),
        F.lit(0).cast("bigint").alias("n_before"),
    )


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return flatten_lists(pc.split_pattern(texts.fill_null(""), "\n"))


def _drop_flagged_lines(batch: pa.RecordBatch, rule: LineDedupRule) -> Columns:
    lines, offsets = _split_lines(batch["text"])
    line_indices, highs, lows = rule.keys(lines)
    flagged_keys, flagged_offsets = flatten_lists(batch["lost"])
    flagged_halves = (flagged_keys.field(column).to_pylist() for column in KEY_COLUMNS)
    flagged_row_keys = set(
        zip(get_parent_indices(np.diff(flagged_offsets)).tolist(), *flagged_halves)
    )
    row_keys = zip(
        get_parent_indices(np.diff(offsets))[line_indices].tolist(),
        highs.tolist(),
        lows.tolist(),
    )

    keep_mask = np.ones(len(lines), bool)
    keep_mask[line_indices] = [row_key not in flagged_row_keys for row_key in row_keys]
    deduped_offsets = lengths_to_offsets(keep_mask)[offsets]
    deduped_texts = pc.binary_join(
        to_list_array(lines.filter(keep_mask), deduped_offsets), "\n"
    )
    return {
        "text": pc.if_else(batch["text"].is_valid(), deduped_texts, None),
        "n_lines": np.diff(offsets),
        "n_dropped": np.diff(offsets) - np.diff(deduped_offsets),
    }
