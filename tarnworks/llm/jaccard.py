"""Link documents by the Jaccard similarity of their word shingle sets, with no false negatives.

1. Documents with identical sets are deduplicated into one node.
2. Nodes are assigned to blocks by prefix filtering. Under any fixed shingle order, two similar sets
   share several prefix shingles. Each such shingle maps to a block keyed by the first document that
   contains it, and a node skips blocks that only a few of its shingles map to. A cluster of near
   duplicates thus lands in a few blocks, and a document with only incidental overlap in none.
3. Within a block, an R-tree over count vectors finds the candidate pairs, which are then verified
   (`count_tree`).
4. A block too large for one task is first connected through overlapping stripes. Only its members
   outside the largest component are then compared with all others (`tiles`).

Shingles are compared by their length and a 57-bit hash.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.llm.arrays import (
    to_list_array,
    as_numpy,
    find_sorted,
    hash_strings,
    hash_windows,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    split_words,
)
from tarnworks.llm.components import connected_components, with_component
from tarnworks.llm.count_tree import find_similar_pairs
from tarnworks.llm.expressions import WORD_CHAR_PATTERN
from tarnworks.llm.tasks import (
    Columns,
    attach,
    pack_columns,
    drop_null_doc_ids,
    map_slices,
    skew_join,
    materialize,
    select_texts,
    unpack_columns,
)
from tarnworks.llm.tiles import (
    STRIPE_WEIGHT,
    LinkFinder,
    assign_all_pairs_tiles,
    compare_tiles,
    count_links,
    assign_overlapping_tiles,
)
from tarnworks.session import checkpoint

# Maximum number of common shingles to broadcast. They only affect block assignment.
MAX_COMMON_SHINGLES = 2**20

# A node's weight in its stripe is 1 + n_shingles / SHINGLES_PER_WEIGHT.
SHINGLES_PER_WEIGHT = 4000

_HASH_BITS, _LONGEST = 57, 63
_REPEATED_SHINGLE_FIELDS = ("shingle", "n_docs", "holder")
_PROFILE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, spare bigint, "
    "repeated array<struct<shingle: bigint, n_docs: bigint, holder: bigint>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words and the minimum Jaccard similarity for two texts to match.

    ASCII letters are lower-cased. A text with fewer than `shingle_words` words forms one shingle.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive and threshold must lie in (0, 1]"
            )

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def n_leading(self, size: int) -> int:
        """Return the prefix length that shares more than `_margin` shingles with any similar set."""
        return size - self._least_overlap(size) + 1 + self._margin(size)

    def n_spare(self, size: int) -> int:
        """Return the number of prefix shingles a set may skip.

        This is half the margin of the smallest set it could match, so two similar sets keep at
        least one shingle in common no matter which ones each skips.
        """
        return self._margin(self._least_overlap(size)) // 2

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle codes, sorted with longer (usually rarer) ones first."""
        words, offsets = split_words(pc.ascii_lower(texts))
        width = self.shingle_words
        n_words = np.diff(offsets)
        padding = np.repeat(offsets[1:], width - 1)
        hashes = hash_windows(np.insert(hash_strings(words), padding, 0), width)
        byte_offsets = lengths_to_offsets(
            np.insert(as_numpy(pc.binary_length(words)), padding, 0)
        )
        counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        starts = concat_ranges(lengths_to_offsets(n_words + width - 1)[:-1], counts)
        length_rank = _LONGEST - np.minimum(
            byte_offsets[starts + width] - byte_offsets[starts], _LONGEST
        )
        codes = length_rank << _HASH_BITS | hashes[starts] & (2**_HASH_BITS - 1)
        sorted_codes = (
            np.sort(codes[start:stop])
            for start, stop in pairwise(lengths_to_offsets(counts))
        )
        return [
            shingles[np.diff(shingles, prepend=-1) != 0] for shingles in sorted_codes
        ]

    def link_finder(self) -> LinkFinder:
        def build_pair_finder(texts: pa.Array):
            sets = self.shingle_sets(texts)
            threshold = self.exact_threshold
            return lambda rows: find_similar_pairs(sets[rows], threshold)

        return build_pair_finder

    def _least_overlap(self, size: int) -> int:
        return -(
            -size * self.exact_threshold.numerator // self.exact_threshold.denominator
        )

    def _margin(self, size: int) -> int:
        return min(4 + size // 20, self._least_overlap(size) - 1)


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    with_link_counts: bool = False,
    stripe_weight: float = STRIPE_WEIGHT,
) -> DataFrame:
    """Return each document's doc_id, n_shingles and component_id (its component's smallest doc_id).

    The threshold is inclusive. `with_link_counts` adds n_links, the number of directly linked
    documents, which requires evaluating every pair of distinct texts in a component.

    A null text or one without words has no shingles and no links. Rows with a null doc_id are
    dropped and other columns are ignored. Rows with duplicate ids each produce an output row, and
    different texts under one id may have their links merged. Empty input produces empty output.
    """
    texts = select_texts(drop_null_doc_ids(docs))
    profiles = map_slices(
        texts, lambda batch: _profile_batch(batch, similarity), _PROFILE_SCHEMA
    )
    profiles = materialize(profiles, "shingle_profiles")
    nodes = checkpoint(
        profiles.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            F.count_distinct("doc_id").alias("copies"),
            (1 + F.max("n_shingles") / SHINGLES_PER_WEIGHT).alias("weight"),
            F.min("spare").alias("spare"),
        )
    )
    prefix_counts = _count_prefix_shingles(
        texts, _collect_common_shingles(profiles), similarity
    )
    stripes = checkpoint(
        assign_overlapping_tiles(_assign_blocks(prefix_counts, nodes), stripe_weight)
    )
    contents = _materialize_candidate_texts(texts, stripes)
    components = _compute_components(
        stripes, contents, similarity.link_finder(), stripe_weight
    )

    nodes = checkpoint(with_component(nodes, components))
    columns = [
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
    ]
    if with_link_counts:
        nodes = checkpoint(
            count_links(nodes, contents, similarity.link_finder(), stripe_weight)
        )
        columns.append(F.zeroifnull("n_links").alias("n_links"))
    return skew_join(profiles, nodes, ["digest"], "left").select(*columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest doc_id in each component, preserving all columns.

    Documents without words are all kept, and rows with a null doc_id are dropped. Rows that share
    an id are deduplicated by keeping the one whose text sorts first.
    """
    components = jaccard_join(docs, similarity)
    duplicate_ids = checkpoint(
        components.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    )
    deduplicated = attach(
        pack_columns(drop_null_doc_ids(docs)), duplicate_ids, ["doc_id"], "left_anti"
    )
    return (
        deduplicated.withColumn("place", row_number)
        .filter("place = 1")
        .select(*unpack_columns(docs.columns))
    )


def _profile_batch(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    """Compute each shingle set's size and digest. The first row lists the batch's repeated shingles."""
    sets = similarity.shingle_sets(batch["text"])
    sizes = [len(shingles) for shingles in sets]
    shingles = np.concatenate(sets)
    doc_ids = np.repeat(as_numpy(batch["doc_id"]), sizes)
    order = np.argsort(shingles)
    run_offsets = find_run_offsets(shingles[order])
    run_starts = run_offsets[:-1]
    n_docs = np.diff(run_offsets)
    fields = (
        shingles[order[run_starts]],
        n_docs,
        np.minimum.reduceat(doc_ids[order], run_starts),
    )
    repeated = pa.StructArray.from_arrays(
        [field[n_docs > 1] for field in fields], _REPEATED_SHINGLE_FIELDS
    )
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "spare": list(map(similarity.n_spare, sizes)),
        "repeated": to_list_array(
            repeated, np.append(0, np.full(len(sets), len(repeated)))
        ),
    }


def _collect_common_shingles(profiles: DataFrame) -> tuple[np.ndarray, ...]:
    """Collect the most frequent shingles, sorted by code, with their counts and first doc_ids."""
    repeated = profiles.select(F.inline("repeated"))
    total = repeated.agg(F.sum("n_docs")).first()[0] or 0
    common = (
        repeated.groupBy("shingle")
        .agg(F.sum("n_docs").alias("n_docs"), F.min("holder").alias("holder"))
        .filter(F.col("n_docs") >= total / MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return tuple(as_numpy(common[name]) for name in _REPEATED_SHINGLE_FIELDS)


def _count_prefix_shingles(
    texts: DataFrame, common: tuple[np.ndarray, ...], similarity: SimilarityConfig
) -> DataFrame:
    """Count the prefix shingles shared between documents, per block and node.

    Common shingles sort last. Their block is known in advance, so they are never partitioned by
    shingle alone, which prevents skew from hot keys.
    """
    common_broadcast = texts.sparkSession.sparkContext.broadcast(common)

    def extract_prefixes(batch: pa.RecordBatch) -> Columns:
        common_shingles, counts, first_doc_ids = common_broadcast.value
        prefixes = []
        for shingles in similarity.shingle_sets(batch["text"]):
            found, indices = find_sorted(common_shingles, shingles)
            frequencies = np.zeros(len(shingles), np.int64)
            frequencies[found] = counts[indices]
            prefix_length = similarity.n_leading(len(shingles))
            prefixes.append(
                shingles[np.argsort(frequencies, kind="stable")[:prefix_length]]
            )
        shingles = np.concatenate(prefixes)
        found, indices = find_sorted(common_shingles, shingles)
        blocks = np.ma.masked_all(len(shingles), np.int64)
        blocks[found] = first_doc_ids[indices]
        nodes = np.repeat(
            as_numpy(batch["doc_id"]), [len(prefix) for prefix in prefixes]
        )
        return {"shingle": shingles, "node": nodes, "block": pa.array(blocks)}

    shingle_window = Window.partitionBy(
        "shingle", F.when(F.isnotnull("block"), F.col("node"))
    )
    first_doc_id = F.when(
        F.count("*").over(shingle_window) > 1, F.min("node").over(shingle_window)
    )
    return (
        map_slices(texts, extract_prefixes, "shingle bigint, node bigint, block bigint")
        .select(F.coalesce("block", first_doc_id).alias("block"), "node")
        .dropna()
        .groupBy("block", "node")
        .count()
    )


def _assign_blocks(prefix_counts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each node to its blocks, pruning the lowest-count ones within its `spare` budget."""
    node_window = Window.partitionBy("node", "digest").orderBy("count", "block")
    ranked = prefix_counts.join(nodes, "node").withColumn(
        "passed", F.sum("count").over(node_window)
    )
    return checkpoint(
        ranked.filter("passed > spare").select("block", "node", "copies", "weight")
    )


def _materialize_candidate_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Materialize the texts of nodes assigned to a block, for reuse across comparison rounds."""
    candidates = members.select("node", "copies").dropDuplicates(["node"])
    contents = attach(texts.toDF("node", "content"), candidates, ["node"], "inner")
    return materialize(
        contents.filter(F.col("content").rlike(WORD_CHAR_PATTERN)), "near_copy_texts"
    )


def _compute_components(
    stripes: DataFrame,
    contents: DataFrame,
    find_links: LinkFinder,
    stripe_weight: float,
) -> DataFrame:
    components = connected_components(compare_tiles(stripes, contents, find_links))
    split_members = stripes.filter(F.col("is_split") & (F.col("cut") == 0)).select(
        "block", "node", "weight"
    )
    if split_members.isEmpty():
        return components

    split_members = checkpoint(with_component(split_members, components))
    sizes = split_members.groupBy("block", "component").count()
    largest = F.max(F.struct("count", "component")).component.alias("largest")
    largest_by_block = checkpoint(sizes.groupBy("block").agg(largest))
    split_members = checkpoint(skew_join(split_members, largest_by_block, ["block"]))
    tiles = assign_all_pairs_tiles(
        split_members, stripe_weight, settled=F.col("component") == F.col("largest")
    )
    extra_links = compare_tiles(tiles, contents, find_links).select("node", "target")
    return connected_components(extra_links.union(components))
