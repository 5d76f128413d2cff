"""Tokenisation, sentence splitting and keyword extraction for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnworks.functions.columns import ColumnOrName, as_column
from tarnworks.functions.lists import evaluate_once

TERM_PATTERN = r"\p{L}{4,}"
SENTENCE_BREAK_PATTERN = r"\n|(?<=[.!?]) "


def is_empty(text: ColumnOrName) -> Column:
    """Return whether the text is null or ''. Whitespace-only text is not considered empty."""
    text = as_column(text)
    return text.isNull() | (text == "")


def terms(text: ColumnOrName) -> Column:
    """Tokenise text into lowercase terms of four or more letters, keeping order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def sentences(text: ColumnOrName) -> Column:
    """Split text into trimmed, non-empty sentences at line feeds and after '. ', '! ' or '? '."""
    raw_sentences = F.split(text, SENTENCE_BREAK_PATTERN)
    return F.array_remove(
        F.transform(raw_sentences, lambda sentence: F.trim(sentence)), ""
    )


def extract_keywords(
    text: ColumnOrName, limit: int, stop_words: Column | None = None
) -> Column:
    """Return the top `limit` terms by frequency, ranking those in the `stop_words` array last.

    Ties are broken in favour of the longer term, which tends to be more informative.
    """
    stop_word_array = F.array() if stop_words is None else stop_words

    def move_stop_words_last(ranked: Column) -> Column:
        return F.array_union(F.array_except(ranked, stop_word_array), ranked)

    by_frequency = evaluate_once(F.sort_array(terms(text)), _sort_by_frequency)
    return F.slice(evaluate_once(by_frequency, move_stop_words_last), 1, limit)


def _sort_by_frequency(words: Column) -> Column:
    """Return the distinct words of an already sorted array, most frequent first."""

    def build_sort_keys(end_indices: Column) -> Column:
        return F.transform(
            end_indices,
            lambda end, run_index: F.struct(
                (F.coalesce(F.get(end_indices, run_index - 1), F.lit(-1)) - end).alias(
                    "rarity"
                ),
                (-F.length(words[end])).alias("shortness"),
                words[end].alias("word"),
            ),
        )

    def get_index_if_run_end(word: Column, index: Column) -> Column:
        return F.when(~word.eqNullSafe(F.get(words, index + 1)), index)

    run_end_indices = F.array_compact(F.transform(words, get_index_if_run_end))
    return F.sort_array(evaluate_once(run_end_indices, build_sort_keys)).getField(
        "word"
    )
