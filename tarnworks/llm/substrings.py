"""Deduplicate substrings across documents using super-k-mer partitioning.

A window is k consecutive words, and its minimiser is the smallest hash of any m consecutive words
in it. Identical windows have the same minimiser, and adjacent windows usually share one. Each such
run of windows (a super-k-mer) is shuffled as a single string to its minimiser's bucket, where
sorting finds the exact duplicates.

Runs are first computed without their text, so text is only shuffled for minimisers that occur in
multiple documents. Oversized buckets are salted by document; the windows left after deduplicating
each sub-bucket are then compared by their 128-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.llm.arrays import (
    to_binary_array,
    to_list_array,
    as_numpy,
    dictionary_encode,
    flatten_strings,
    flatten_lists,
    hash_strings,
    hash_windows,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    split_words,
)
from tarnworks.llm.tasks import (
    Columns,
    attach,
    pack_columns,
    drop_null_doc_ids,
    map_documents,
    map_groups,
    map_slices,
    skew_join,
    materialize,
)
from tarnworks.session import checkpoint

# Repetitive text can have a single minimiser throughout, so also split runs at multiples of this.
MAX_RUN_LENGTH = 1024

# `variant` distinguishes different texts that share a doc_id.
_TEXT_KEY = ["doc_id", "variant"]
_SPAN_SCHEMA = "doc_id bigint, variant int, first int, n_windows int"
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def dedup_substrings(
    docs: DataFrame, window_words: int = 50, bucket_runs: int = 256
) -> DataFrame:
    """Remove each word covered by a window that also occurs in a document with a smaller doc_id.

    Windows are matched against the original input, and repeats within a document are kept. Each
    word is removed with its trailing whitespace; the rest of the text is unchanged. `bucket_runs`
    is the number of runs above which a bucket is split, and does not affect the result.

    Adds or overwrites n_words (before removal) and n_removed; other columns are preserved. Null
    text has zero words and stays null. Rows with a null doc_id are dropped. Rows that share a
    doc_id are all kept and not deduplicated against each other. Empty input returns no rows.
    """
    if window_words < 1 or bucket_runs < 1:
        raise ValueError("window_words and bucket_runs must be positive")
    processor = _WindowProcessor(
        window_words, minimiser_words=max(window_words // 4, 1)
    )
    packed_docs = pack_columns(drop_null_doc_ids(docs)).withColumn(
        "variant", F.hash("text")
    )
    runs = map_slices(
        packed_docs.drop("others"), processor.runs, f"{_SPAN_SCHEMA}, minimiser bigint"
    )
    candidate_runs = _select_candidate_runs(
        materialize(runs, "super_kmers"), bucket_runs
    )

    # Both joins read `packed_docs`, so Spark shuffles the texts once and reuses the exchange.
    run_texts = map_slices(
        attach(packed_docs, _group_spans_by_text(candidate_runs), _TEXT_KEY, "inner"),
        processor.pack,
        "doc_id bigint, variant int, first int, minimiser bigint, part int, packed string",
    )
    schema = f"{_SPAN_SCHEMA}, digest binary"
    spans = map_groups(
        run_texts, ["minimiser", "part"], processor.judge, schema, sized_by="packed"
    )
    return map_documents(
        docs,
        attach(
            packed_docs,
            _group_spans_by_text(_find_duplicate_spans(spans)),
            _TEXT_KEY,
            "left",
        ),
        processor.cut,
        "text string, n_words bigint, n_removed bigint",
    )


def _select_candidate_runs(runs: DataFrame, bucket_runs: int) -> DataFrame:
    """Keep runs whose minimiser occurs in multiple documents; add salt `part` (0 if unsplit)."""
    # The square root bounds both the sub-bucket size and the copies of a window left across them.
    n_parts = F.ceil(F.least(F.count("*") / bucket_runs, 16 * F.sqrt(F.count("*"))))
    is_shared = F.min("doc_id") < F.max("doc_id")
    buckets = (
        runs.groupBy("minimiser")
        .agg(F.when(is_shared, n_parts).alias("n_parts"))
        .dropna()
    )
    salt = F.when(
        F.col("n_parts") > 1, 1 + F.pmod(F.xxhash64("doc_id"), "n_parts")
    ).otherwise(0)
    joined = skew_join(runs, checkpoint(buckets), ["minimiser"])
    return joined.withColumn("part", salt.cast("int")).drop("n_parts")


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return spans found to be duplicates within a bucket or, by digest, across sub-buckets."""
    window_spec = Window.partitionBy(
        "digest", F.when(F.isnull("digest"), F.col("doc_id"))
    )
    is_duplicate = F.isnull("digest") | (
        F.col("doc_id") > F.min("doc_id").over(window_spec)
    )
    return (
        spans.withColumn("loses", is_duplicate).filter("loses").drop("digest", "loses")
    )


def _group_spans_by_text(spans: DataFrame) -> DataFrame:
    fields = F.struct(*spans.drop(*_TEXT_KEY).columns)
    return spans.groupBy(*_TEXT_KEY).agg(F.collect_list(fields).alias("spans"))


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side steps. A span is `n_windows` consecutive windows starting at word `first`."""

    width: int
    minimiser_words: int

    def runs(self, docs: pa.RecordBatch) -> Columns:
        """Split each text's windows into spans that share a minimiser."""
        words, offsets = split_words(docs["text"])
        hashes = hash_windows(hash_strings(words), self.minimiser_words)
        rows, starts = self._window_starts(offsets)
        minimisers = _sliding_minimum(hashes, self.width - self.minimiser_words + 1)[
            starts
        ]
        starts_in_doc = starts - offsets[rows]
        run_offsets = find_run_offsets(
            rows, minimisers, starts_in_doc // MAX_RUN_LENGTH
        )
        run_starts = run_offsets[:-1]
        return {
            **_take_text_keys(docs, rows[run_starts]),
            "first": starts_in_doc[run_starts],
            "n_windows": np.diff(run_offsets),
            "minimiser": minimisers[run_starts],
        }

    def pack(self, docs: pa.RecordBatch) -> Columns:
        """Join each span's words into a space-separated string."""
        words, offsets = split_words(docs["text"])
        rows, spans, lengths = self._spans(docs)
        word_indices = concat_ranges(
            offsets[rows] + as_numpy(spans.field("first")), lengths
        )
        return {
            **_take_text_keys(docs, rows),
            **{name: spans.field(name) for name in ("first", "minimiser", "part")},
            "packed": pc.binary_join(
                to_list_array(words.take(word_indices), lengths_to_offsets(lengths)),
                " ",
            ),
        }

    def judge(self, runs: pa.RecordBatch, _bucket_offsets: np.ndarray) -> Columns:
        """Return spans that occur in an earlier document, plus split buckets' remaining windows.

        A match is valid regardless of bucket, so the whole slice is sorted at once.
        """
        words, offsets = split_words(runs["packed"])
        rows, starts = self._window_starts(offsets)
        ranks = _rank_windows(dictionary_encode(words)[1], self.width)[starts]
        doc_ids = as_numpy(runs["doc_id"])[rows]
        min_doc_ids = np.full(len(words), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, ranks, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[ranks]

        span_offsets = find_run_offsets(rows, is_duplicate)
        is_duplicate_span = is_duplicate[span_offsets[:-1]]
        unresolved = np.flatnonzero(~is_duplicate & (as_numpy(runs["part"])[rows] > 0))
        span_starts = np.append(span_offsets[:-1][is_duplicate_span], unresolved)
        return {
            **_take_text_keys(runs, rows[span_starts]),
            "first": starts[span_starts]
            + (as_numpy(runs["first"]) - offsets[:-1])[rows[span_starts]],
            "n_windows": np.append(
                np.diff(span_offsets)[is_duplicate_span], np.ones_like(unresolved)
            ),
            "digest": [None] * np.count_nonzero(is_duplicate_span)
            + self._digests(words, starts[unresolved]),
        }

    def cut(self, docs: pa.RecordBatch) -> Columns:
        """Remove the words covered by each text's spans."""
        data, byte_offsets = flatten_strings(docs["text"].fill_null(""))
        is_space = _IS_SPACE[data]
        follows_boundary = np.append(True, is_space)
        follows_boundary[byte_offsets] = True
        word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_space)
        offsets = np.searchsorted(word_starts, byte_offsets)
        text_ends = np.repeat(byte_offsets[1:], np.diff(offsets))
        word_bytes = (
            np.minimum(np.append(word_starts, len(data))[1:], text_ends) - word_starts
        )

        rows, spans, lengths = self._spans(docs)
        is_removed = np.zeros(len(word_starts), bool)
        is_removed[
            concat_ranges(offsets[rows] + as_numpy(spans.field("first")), lengths)
        ] = True
        deduped_data = np.delete(
            data, concat_ranges(word_starts[is_removed], word_bytes[is_removed])
        )
        texts = to_binary_array(
            deduped_data,
            byte_offsets - lengths_to_offsets(word_bytes * is_removed)[offsets],
        )
        return {
            "text": pc.if_else(
                docs["text"].is_valid(), texts.cast(pa.string(), safe=False), None
            ),
            "n_words": np.diff(offsets),
            "n_removed": np.diff(lengths_to_offsets(is_removed)[offsets]),
        }

    def _window_starts(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and starting word index of every window."""
        counts = np.maximum(np.diff(offsets) - self.width + 1, 0)
        return get_parent_indices(counts), concat_ranges(offsets[:-1], counts)

    def _spans(
        self, docs: pa.RecordBatch
    ) -> tuple[np.ndarray, pa.StructArray, np.ndarray]:
        """Flatten the `spans` column into (row indices, spans, word counts)."""
        spans, offsets = flatten_lists(docs["spans"])
        return (
            get_parent_indices(np.diff(offsets)),
            spans,
            as_numpy(spans.field("n_windows")) + self.width - 1,
        )

    def _digests(self, words: pa.Array, starts: np.ndarray) -> list[bytes]:
        if not len(starts):
            return []
        data, byte_offsets = flatten_strings(
            pc.binary_join_element_wise(words, "", " ")
        )
        bounds = zip(
            byte_offsets[starts].tolist(), byte_offsets[starts + self.width].tolist()
        )
        return [xxhash.xxh3_128_digest(data[start:stop]) for start, stop in bounds]


def _take_text_keys(batch: pa.RecordBatch, rows: np.ndarray) -> Columns:
    return {name: batch[name].take(rows) for name in _TEXT_KEY}


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from size 1 to `width`, doubling where possible."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _rank_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Rank all windows by prefix doubling. Windows share a rank if and only if they are equal."""
    ranks = symbols.astype(np.int64)
    for step in _doubling_steps(width):
        ranks = np.unique(
            ranks[:-step] * len(symbols) + ranks[step:], return_inverse=True
        )[1]
    return ranks
