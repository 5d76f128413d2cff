"""Sample SentencePiece segmentations by forward filtering and backward sampling (Kudo, 2018).

The lattice is built over a text's UTF-8 bytes, with one edge per matching piece. Forward filtering
sums the weights of all paths into each position. Backward sampling starts at the end and picks each
edge according to its share of that sum, which samples a path exactly in proportion to its weight.

No edge can cross a pair of adjacent bytes that occurs in no piece, so the lattice splits there into
independent segments, mostly words. Forward filtering runs once per distinct segment, and each
occurrence is sampled independently.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tarnworks.llm.arrays import (
    to_binary_array,
    as_numpy,
    dictionary_encode,
    flatten_strings,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    iter_chunk_ranges,
    concat_ranges,
    find_run_offsets,
)

# Lattices are built in chunks of this many bytes, regardless of text length.
LATTICE_BYTES = 3 * 2**19

# Probabilities are fixed-point integers at this scale, so a sample cannot depend on other rows.
_PROBABILITY_SCALE = 2**32


class _Lattice(NamedTuple):
    """Edges grouped by target node. `bounds` holds the cumulative probabilities within each group."""

    last_nodes: np.ndarray
    first_edges: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


class PieceModel:
    """The vocabulary of a SentencePiece model with byte fallback, stored as a byte-level trie."""

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        self._byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self._byte_pieces.tolist())):
            raise ValueError(
                "only a model with byte fallback can encode every text losslessly"
            )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        texts = [
            (
                ""
                if any(check(piece_id) for check in special_checks)
                else model.id_to_piece(piece_id)
            )
            for piece_id in range(model.get_piece_size())
        ]
        surfaces = [
            text.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode() for text in texts
        ]
        self._build_trie(surfaces)
        self._is_character = np.array([len(text) == 1 for text in texts])
        for byte, piece_id in enumerate(self._byte_pieces):
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        scores = np.array([model.get_score(piece_id) for piece_id in range(len(texts))])
        self.log_probabilities = _to_log_probabilities(scores, np.array(texts) != "")

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample one segmentation per text, weighted by its probability to the power `alpha`."""
        filled_texts = texts.fill_null("")
        prefixed_texts = pc.if_else(
            pc.equal(filled_texts, ""),
            "",
            pc.binary_join_element_wise(" ", filled_texts, ""),
        )
        data, text_offsets = flatten_strings(prefixed_texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        # Each step's random number is a hash of the row's seed and the position in its text.
        rng_streams = mix64(seeds).view(np.int64) - text_offsets[:-1]
        rng_streams = np.repeat(
            rng_streams, np.diff(np.searchsorted(boundaries, text_offsets))
        )
        sampled_ids = np.full(len(data), -1, np.int32)
        for start, stop in iter_chunk_ranges(np.diff(boundaries), LATTICE_BYTES):
            chunk_boundaries = boundaries[start : stop + 1]
            segments, segment_ids = dictionary_encode(
                to_binary_array(data, chunk_boundaries)
            )
            lattice = self._filter_forward(segments, alpha)
            _sample_backward(
                lattice,
                segment_ids,
                chunk_boundaries,
                rng_streams[start:stop],
                sampled_ids,
            )

        piece_starts = np.flatnonzero(sampled_ids >= 0)
        offsets = pa.array(np.searchsorted(piece_starts, text_offsets), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, sampled_ids[piece_starts], mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text, replacing invalid UTF-8 with U+FFFD."""
        ids, offsets = flatten_lists(id_lists)
        data, byte_offsets = flatten_strings(self._surfaces.take(ids).fill_null(b""))
        raw_texts = as_numpy(to_binary_array(data, byte_offsets[offsets]))
        texts = [
            raw_text.removeprefix(b" ").decode(errors="replace")
            for raw_text in raw_texts
        ]
        return pa.array(texts, pa.string(), mask=as_numpy(id_lists.is_null()))

    def _build_trie(self, surfaces: list[bytes]) -> None:
        """Build the trie. Transition n, keyed by `parent_node * 256 + byte`, leads to node n + 1."""
        transitions: dict[int, int] = {}
        piece_by_node: dict[int, int] = {}
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[0x80:, 0x80:0xC0] = True
        for piece_id, surface in enumerate(surfaces):
            node = 0
            for byte in surface:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            piece_by_node[node] = piece_id
            for pair in pairwise(surface):
                self._joinable[pair] = True
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self._step_pieces = np.array(
            [piece_by_node.get(node, -1) for node in transitions.values()], np.int32
        )

    def _edges(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, length and piece id of each match ending at or before `limits[start]`."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        matches, has_piece = [], np.zeros(len(data), bool)
        while len(starts):
            transitions = self._steps.get_indexer(nodes << 8 | data[starts + length])
            starts = starts[transitions >= 0]
            transitions = transitions[transitions >= 0]
            length = length + 1
            piece_ids = self._step_pieces[transitions]
            match_starts = starts[piece_ids >= 0]
            piece_ids = piece_ids[piece_ids >= 0]
            matches.append(
                (match_starts, np.full(len(match_starts), length, np.int16), piece_ids)
            )
            char_starts = match_starts[self._is_character[piece_ids]]
            has_piece[concat_ranges(char_starts, np.full(len(char_starts), length))] = (
                True
            )
            can_extend = starts + length < limits[starts]
            starts = starts[can_extend]
            nodes = transitions[can_extend] + 1
        fallback_starts = np.flatnonzero(~has_piece)
        matches.append(
            (
                fallback_starts,
                np.ones(len(fallback_starts), np.int16),
                self._byte_pieces[data[fallback_starts]],
            )
        )
        return tuple(np.concatenate(column[::-1]) for column in zip(*matches))

    def _filter_forward(self, segments: pa.Array, alpha: float) -> _Lattice:
        """Run forward filtering on all segments at once, one byte position at a time."""
        data, offsets = flatten_strings(segments)
        segment_ids = get_parent_indices(np.diff(offsets))
        starts, lengths, piece_ids = self._edges(data, offsets[segment_ids + 1])
        depths = starts + lengths - offsets[segment_ids[starts]]
        targets = starts + lengths + segment_ids[starts]
        n_nodes = len(data) + len(segments)
        order = np.argsort((depths * n_nodes + targets) * 256 - lengths)
        depths, targets = depths[order], targets[order]
        lengths = lengths[order]
        piece_ids = piece_ids[order]

        group_offsets = find_run_offsets(targets)
        log_forward = np.zeros(n_nodes)
        edge_scores = alpha * self.log_probabilities[piece_ids]
        for start, stop in pairwise(
            find_run_offsets(depths[group_offsets[:-1]]).tolist()
        ):
            edges = slice(group_offsets[start], group_offsets[stop])
            group_starts = group_offsets[start:stop]
            sizes = group_offsets[start + 1 : stop + 1] - group_starts
            local_starts = group_starts - group_starts[0]
            path_scores = (
                log_forward[targets[edges] - lengths[edges]] + edge_scores[edges]
            )
            max_scores = np.maximum.reduceat(path_scores, local_starts)
            weights = np.exp(path_scores - max_scores.repeat(sizes))
            totals = np.add.reduceat(weights, local_starts)
            log_forward[targets[group_starts]] = max_scores + np.log(totals)
            edge_scores[edges] = weights / totals.repeat(sizes)

        prefix_sums = lengths_to_offsets(
            (edge_scores * _PROBABILITY_SCALE).astype(np.int64)
        )
        bounds = prefix_sums[1:] - prefix_sums[group_offsets[:-1]].repeat(
            np.diff(group_offsets)
        )
        bounds[group_offsets[1:] - 1] = _PROBABILITY_SCALE
        first_edges = np.zeros(n_nodes, np.int64)
        first_edges[targets[group_offsets[:-1]]] = group_offsets[:-1]
        return _Lattice(
            offsets[1:] + np.arange(len(segments)),
            first_edges,
            piece_ids,
            lengths,
            bounds,
        )


def _sample_backward(
    lattice: _Lattice,
    segment_ids: np.ndarray,
    boundaries: np.ndarray,
    rng_streams: np.ndarray,
    sampled_ids: np.ndarray,
) -> None:
    """Sample a path per segment occurrence, storing each piece in `sampled_ids` at its start byte."""
    nodes = lattice.last_nodes[segment_ids]
    starts = boundaries[:-1]
    positions = boundaries[1:]
    while len(nodes):
        edges = _sample_edges(
            lattice,
            nodes,
            mix64(rng_streams + positions).view(np.int64) & (_PROBABILITY_SCALE - 1),
        )
        lengths = lattice.lengths[edges]
        nodes = nodes - lengths
        positions = positions - lengths
        sampled_ids[positions] = lattice.pieces[edges]
        active = np.flatnonzero(positions > starts)
        nodes = nodes[active]
        positions = positions[active]
        starts = starts[active]
        rng_streams = rng_streams[active]


def _sample_edges(
    lattice: _Lattice, nodes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Return each node's first incoming edge whose cumulative probability exceeds its draw."""
    edges = lattice.first_edges[nodes]
    pending = np.flatnonzero(lattice.bounds[edges] <= draws)
    while len(pending):
        edges[pending] += 1
        pending = pending[lattice.bounds[edges[pending]] <= draws[pending]]
    return edges


def _to_log_probabilities(
    scores: np.ndarray, is_normal_piece: np.ndarray
) -> np.ndarray:
    """Convert BPE rank scores to log probabilities by Zipf's law; return unigram scores unchanged."""
    if not np.array_equal(scores, scores.round()):
        return scores
    ranks = 1 + np.searchsorted(np.sort(-scores[is_normal_piece]), -scores)
    return -np.log(ranks * (1 / ranks[is_normal_piece]).sum())
