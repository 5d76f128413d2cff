"""Score document quality using weak supervision.

Heuristic rules (labelling functions) vote good or bad, or abstain. A label model estimates each
rule's accuracy from their agreement, so a single failed rule does not force a rejection. Texts are
read once and never shuffled, and no Python runs on the executors.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.lists import evaluate_once
from tarnworks.llm.expressions import (
    WORD_CHAR_PATTERN,
    build_named_struct,
    extract_words,
)
from tarnworks.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tarnworks.session import checkpoint

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8

_SYMBOL_PATTERN = "[#*$%&|<>]"
_SHORT_PLAIN_WORD_PATTERN = (
    rf"(?<!{WORD_CHAR_PATTERN})[\p{{Ll}}\p{{Lo}}]{{1,3}}+(?!{WORD_CHAR_PATTERN})"
)
_LETTERLESS_WORD_PATTERN = (
    rf"(?<!{WORD_CHAR_PATTERN})[^\p{{L}}\x20\x09-\x0D]++(?!{WORD_CHAR_PATTERN})"
)


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each document's text signals, votes, quality_probability, base_failed and kept.

    `rules` maps names to vote expressions over the output of `compute_text_signals` and defaults
    to `default_rules()`. Texts that are too short or too repetitive fail the base check regardless
    of the votes; the rest are kept if their probability is at least `min_probability`. The model
    is fitted on all documents.

    Null text is treated as empty and fails. Each input row produces one output row, including
    duplicates and rows with a null id; other columns are ignored. Empty input returns no rows.
    """
    rules = default_rules() if rules is None else rules
    votes = F.struct(*(rule.alias(name) for name, rule in rules.items()))
    with_votes = checkpoint(compute_text_signals(docs)).withColumn("votes", votes)
    probability = fit_label_model(with_votes.select("votes.*")).probability(
        F.col("votes")
    )

    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = with_votes.withColumns(
        {"quality_probability": probability, "base_failed": failed}
    )
    return scored.withColumn(
        "kept", ~failed & (F.col("quality_probability") >= min_probability)
    )


def vote(is_good: Column, is_bad: Column) -> Column:
    """Build a rule's vote expression, abstaining when both conditions are false or null."""
    return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return rules for prose in space-delimited languages. They abstain on short texts."""
    n_words = F.when(F.col("n_words") >= MIN_WORDS, F.col("n_words"))

    def ratio(signal: str, denominator: str = "n_words") -> Column:
        return F.when(n_words.isNotNull(), F.try_divide(signal, denominator))

    def prefer_low(value: Column, good_below: float, bad_above: float) -> Column:
        return vote(value < good_below, value > bad_above)

    def prefer_high(value: Column, good_above: float, bad_below: float) -> Column:
        return vote(value > good_above, value < bad_below)

    avg_word_length = ratio("word_chars")
    return {
        "few_symbols": prefer_low(ratio("n_symbols"), 0.03, 0.2),
        "mostly_letters": prefer_high(ratio("n_letters", "word_chars"), 0.92, 0.7),
        "words_with_letters": prefer_low(ratio("n_letterless_words"), 0.05, 0.25),
        "few_capitals": prefer_low(ratio("n_capitals", "n_letters"), 0.12, 0.4),
        "few_exclamations": prefer_low(ratio("n_exclamations"), 0.05, 0.3),
        "function_words": prefer_high(ratio("n_short_words"), 0.2, 0.1),
        "usual_word_length": vote(
            avg_word_length.between(3.5, 8), ~avg_word_length.between(2.5, 12)
        ),
        # The ratio of the logarithms is nearly independent of text length (Herdan's law).
        "varied_words": prefer_high(
            F.log("n_distinct_words") / F.log(n_words), 0.85, 0.75
        ),
        "no_stutter": prefer_low(ratio("n_stutters"), 0.08, 0.25),
        "few_repeated_phrases": prefer_low(ratio("n_repeat_words"), 0.05, 0.3),
        "few_repeated_lines": prefer_low(ratio("n_dup_lines", "n_lines"), 0.05, 0.3),
    }


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return doc_id and the following bigint counts over each document's full text.

    n_words, n_distinct_words; word_chars (code points in words), n_letters, n_capitals,
    n_exclamations, n_symbols (any of #*$%&|<>); n_short_words (one to three lowercase or caseless
    letters), n_letterless_words; n_stutters (words equal to the previous word); n_lines (non-blank
    lines), n_dup_lines (non-blank lines that duplicate an earlier one); n_repeat_words (words
    covered by an eight-word window that occurs more than once).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR_PATTERN))
    # Inlining a struct evaluates it once; selecting its fields would evaluate it once per field.
    signals = docs.select(
        "doc_id",
        F.inline(F.array(evaluate_once(extract_words(text), _compute_word_signals))),
        F.inline(F.array(evaluate_once(lines, _compute_line_signals))),
        F.length(F.regexp_replace(text, r"\P{L}+", "")).alias("n_letters"),
        count_matches(r"\p{Lu}").alias("n_capitals"),
        count_matches("!").alias("n_exclamations"),
        count_matches(_SYMBOL_PATTERN).alias("n_symbols"),
        count_matches(_SHORT_PLAIN_WORD_PATTERN).alias("n_short_words"),
        count_matches(_LETTERLESS_WORD_PATTERN).alias("n_letterless_words"),
    )
    return signals.withColumns(
        {name: F.col(name).cast("bigint") for name in signals.columns[1:]}
    )


def _compute_word_signals(words: Column) -> Column:
    def build_signals(hashes: Column) -> Column:
        consecutive_repeats = F.filter(
            hashes, lambda word_hash, i: word_hash == F.get(hashes, i - 1)
        )
        return build_named_struct(
            n_words=F.size(words),
            n_distinct_words=F.size(F.array_distinct(hashes)),
            word_chars=F.length(F.array_join(words, "")),
            n_stutters=F.size(consecutive_repeats),
            n_repeat_words=_count_repeated_words(words, hashes),
        )

    return evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), build_signals
    )


def _compute_line_signals(lines: Column) -> Column:
    n_duplicates = F.size(lines) - F.size(F.array_distinct(lines))
    return build_named_struct(n_lines=F.size(lines), n_dup_lines=n_duplicates)


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count words in repeated windows, skipping exact comparison if all window hashes differ."""
    width = REPEAT_WINDOW_WORDS
    n_windows = F.size(words) - width + 1
    starts = F.sequence(F.lit(1), n_windows)
    window_hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(hashes, start, width))
    )

    def build_window(start: Column) -> Column:
        return build_named_struct(
            content=F.array_join(F.slice(words, start, width), " "), start=start
        )

    def find_repeated_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_content, next_content = (
                F.get(windows, i + step).content for step in (-1, 1)
            )
            return (window.content == prev_content) | (window.content == next_content)

        return F.sort_array(F.filter(windows, is_duplicate).start)

    def count_covered_words(repeated_starts: Column) -> Column:
        # The first window has no predecessor; least() ignores the resulting null.
        increments = F.transform(
            repeated_starts,
            lambda start, i: F.least(
                F.lit(width), start - F.get(repeated_starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    sorted_windows = F.sort_array(F.transform(starts, build_window))
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(window_hashes)) == n_windows, 0)
        .otherwise(
            evaluate_once(
                evaluate_once(sorted_windows, find_repeated_starts), count_covered_words
            )
        )
    )
