"""Deobfuscate words that use leetspeak, inserted separators or repeated characters.

An obfuscated word is modelled as a plain word passed through a noisy channel. Each character of a
token can be kept, replaced by a letter it resembles, or dropped as a repeat or separator. Viterbi
decoding finds the most probable path through this lattice under the channel model and a character
language model trained on the corpus.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.llm.arrays import (
    to_list_array,
    as_numpy,
    dictionary_encode,
    lengths_to_offsets,
    iter_chunk_ranges,
    concat_ranges,
    find_run_offsets,
    split_words,
)
from tarnworks.llm.characters import (
    BOUNDARY,
    CharacterModel,
    to_code_points,
    extend_histories,
    from_code_points,
    to_symbols,
)
from tarnworks.llm.tasks import Batches, Columns, map_partitions, slices, select_texts

# Maps digits, symbols and Cyrillic or Greek homoglyphs to the Latin letters they can represent.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
    "€": "e",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ο": "o",
}

# Separators and invisible characters that may be inserted between the letters of a word.
SEPARATOR_CHARS = " .-_*"
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Noisy channel parameters, as log probabilities.
SUBSTITUTION_COST = -2.0
OBVIOUS_INSERTION_COST = -0.5
AMBIGUOUS_INSERTION_COST = -6.0
KEEP_SYMBOL_COST = -1.5
KEEP_LOOK_ALIKE_COST = -3.5

# Tokens over MAX_LATTICE_LENGTH are decoded in segments. BATCH_CHARACTERS sets the batch size.
MAX_LATTICE_LENGTH = 256
BATCH_CHARACTERS = 2**17

_SKIP = -1


class _TokenizedTexts(NamedTuple):
    """Lower-cased texts, dictionary-encoded as indices into an array of distinct tokens."""

    distinct: pa.Array
    places: np.ndarray
    offsets: np.ndarray


class _ObfuscationFlags(NamedTuple):
    """Per-character masks for possible look-alikes, obvious insertions and ambiguous insertions."""

    look_alike: np.ndarray
    evident: np.ndarray
    doubtful: np.ndarray


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character language model on the corpus, excluding obviously obfuscated words."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        model = CharacterModel.empty()
        for batch in slices(batches):
            count_plain_words(batch["text"], model)
        cells = np.flatnonzero(model.counts)
        yield {"cell": cells, "count": model.counts[cells]}

    partial_counts = map_partitions(
        select_texts(docs).select("text"), count_partition, "cell int, count bigint"
    )
    # The result collected to the driver is bounded by the number of cells in the model.
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    model = CharacterModel.empty()
    model.counts[as_numpy(totals["cell"])] = as_numpy(totals["count"])
    return model


def count_plain_words(texts: pa.Array, model: CharacterModel) -> None:
    """Update the model's counts with tokens that have no look-alikes or obvious insertions."""
    tokens = _tokenize(texts)
    code_points, offsets = to_code_points(tokens.distinct)
    flags = _flag_obfuscation(code_points, offsets)
    is_plain = ~_any_per_token(flags.look_alike | flags.evident, offsets)
    weights = np.bincount(tokens.places, minlength=len(is_plain)) * is_plain
    model.add(to_symbols(code_points), np.repeat(weights, np.diff(offsets)))


def restore(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the most probable plain texts, lower-cased and single-spaced. Nulls become ''."""
    tokens = _tokenize(texts)
    code_points, offsets = to_code_points(tokens.distinct)
    flags = _flag_obfuscation(code_points, offsets)
    flagged_tokens = np.flatnonzero(
        _any_per_token(np.logical_or.reduce(flags), offsets)
    )
    starts = offsets[flagged_tokens]
    lengths = np.diff(offsets)[flagged_tokens]

    restored = code_points.copy()
    for chunk in (
        slice(*bounds) for bounds in iter_chunk_ranges(lengths, BATCH_CHARACTERS)
    ):
        indices = concat_ranges(starts[chunk], lengths[chunk])
        positions_in_token = indices - np.repeat(starts[chunk], lengths[chunk])
        lattice_offsets = np.append(
            np.flatnonzero(positions_in_token % MAX_LATTICE_LENGTH == 0), len(indices)
        )
        restored[indices] = viterbi(
            *_build_candidates(code_points, flags, indices), lattice_offsets, model
        )
    words = from_code_points(restored[restored != _SKIP]).take(tokens.places)
    return pc.binary_join(to_list_array(words, tokens.offsets), " ")


def viterbi(
    candidates: np.ndarray,
    costs: np.ndarray,
    offsets: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Decode a batch of lattices and return the best path's candidate at each position.

    Each row of `candidates` holds the code points for one position, with -1 meaning skip, and
    `costs` holds their channel log probabilities. Only the best path to each history is kept.
    """
    is_last = np.zeros(len(candidates), bool)
    is_last[offsets[1:] - 1] = True
    positions = offsets[:-1]
    paths = np.arange(len(offsets) - 1)
    histories = np.zeros(len(paths), np.int64)
    scores = np.zeros(len(paths))
    backpointers = []
    while len(paths):
        parents, options = np.nonzero(np.isfinite(costs[positions[paths]]))
        parents = paths[parents]
        positions = positions[parents]
        histories = histories[parents]
        code_points = candidates[positions, options]
        symbols = to_symbols(code_points)
        is_emitted = code_points != _SKIP
        scores = scores[parents] + costs[positions, options]
        scores += is_emitted * model.log_probabilities(histories, symbols)
        histories = (
            np.where(is_emitted, extend_histories(histories, symbols), histories)
            * ~is_last[positions]
        )

        order = np.lexsort((-scores, histories, positions))
        best = order[find_run_offsets(positions[order], histories[order])[:-1]]
        backpointers.append(
            (parents, positions, code_points, best[is_last[positions[best]]])
        )
        paths = best[~is_last[positions[best]]]
        positions = positions + 1

    decoded = np.empty(len(candidates), np.int32)
    for parents, positions, code_points, finished in reversed(backpointers):
        paths = np.append(paths, finished)
        decoded[positions[paths]] = code_points[paths]
        paths = parents[paths]
    return decoded


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    """Split texts into words, merging three or more spaced single characters into one token."""
    words, offsets = split_words(pc.utf8_lower(texts))
    vocabulary, token_ids = dictionary_encode(words)
    is_single_char = (
        as_numpy(pc.utf8_length(pc.utf8_rtrim(vocabulary, ".,;:?!")))[token_ids] <= 1
    )
    merge_with_prev = np.append(False, is_single_char) & np.append(
        is_single_char, False
    )
    merge_with_prev[offsets] = False
    merge_with_prev &= np.roll(merge_with_prev, 1) | np.roll(merge_with_prev, -1)
    token_starts = np.flatnonzero(~merge_with_prev)
    sizes = np.diff(token_starts)
    spaced_tokens = np.flatnonzero(sizes > 1)
    letters = words.take(
        concat_ranges(token_starts[spaced_tokens], sizes[spaced_tokens])
    )
    merged = pc.binary_join(
        to_list_array(letters, lengths_to_offsets(sizes[spaced_tokens])), " "
    )
    token_ids = token_ids[token_starts[:-1]]
    token_ids[spaced_tokens] = len(vocabulary) + np.arange(len(spaced_tokens))
    return _TokenizedTexts(
        pa.concat_arrays([vocabulary, merged]),
        token_ids,
        np.searchsorted(token_starts, offsets),
    )


def _flag_obfuscation(
    code_points: np.ndarray, offsets: np.ndarray
) -> _ObfuscationFlags:
    """Flag characters that may be look-alikes or insertions.

    Look-alikes are flagged only in tokens with a Latin letter, to preserve numbers and other scripts.
    """
    has_latin = _any_per_token(
        (code_points >= ord("a")) & (code_points <= ord("z")), offsets
    )
    look_alike = _get_look_alike_table()[0].take(code_points, mode="clip") != 0
    look_alike &= np.repeat(has_latin, np.diff(offsets))
    in_word = look_alike | (to_symbols(code_points) != BOUNDARY)
    is_exclamation = code_points == ord("!")
    is_trailing = is_exclamation & ~np.roll(
        in_word & ~is_exclamation | (code_points == ord(" ")), -1
    )
    look_alike = look_alike & ~is_trailing
    in_word = in_word & ~is_trailing

    is_repeat = in_word & (code_points == np.roll(code_points, 1))
    is_long_repeat = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    prev_in_word = np.roll(in_word, 1)
    next_in_word = np.roll(in_word, -1)
    is_separator = (
        _is_one_of(code_points, SEPARATOR_CHARS) & prev_in_word & next_in_word
    )
    is_single_char = in_word & ~prev_in_word & ~next_in_word
    is_letter_spacing = (
        is_separator & np.roll(is_single_char, 1) & np.roll(is_single_char, -1)
    )
    return _ObfuscationFlags(
        look_alike,
        is_long_repeat | is_letter_spacing | _is_one_of(code_points, INVISIBLE_CHARS),
        is_repeat | is_separator,
    )


def _build_candidates(
    code_points: np.ndarray, flags: _ObfuscationFlags, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per position (keep, two substitutions, skip) and their costs."""
    observed = code_points[indices]
    look_alike, is_obvious, is_ambiguous = (mask[indices] for mask in flags)
    letters = _get_look_alike_table().take(observed, axis=1, mode="clip") * look_alike
    is_symbol = (to_symbols(observed) == BOUNDARY) & (
        observed != code_points[indices - 1]
    )
    costs = (
        np.select(
            [look_alike & ~is_obvious, is_symbol],
            [KEEP_LOOK_ALIKE_COST, KEEP_SYMBOL_COST],
            0.0,
        ),
        *np.where(letters != 0, SUBSTITUTION_COST, -np.inf),
        np.select(
            [is_obvious, is_ambiguous],
            [OBVIOUS_INSERTION_COST, AMBIGUOUS_INSERTION_COST],
            -np.inf,
        ),
    )
    return np.column_stack(
        [observed, *letters, np.full(len(observed), _SKIP)]
    ), np.column_stack(costs)


def _any_per_token(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.logical_or.reduceat(mask, offsets[:-1])


def _is_one_of(code_points: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce(
        [code_points == ord(character) for character in characters]
    )


@cache
def _get_look_alike_table() -> np.ndarray:
    table = np.zeros((2, 2**16), np.int32)
    for character, letters in LOOK_ALIKES.items():
        table[: len(letters), ord(character)] = list(map(ord, letters))
    return table
