"""Weak supervision: combine rules that vote or abstain into one probability, without labelled data.

Uses the model of Dawid and Skene (1979): rules are conditionally independent given the true class,
and each has separate accuracies on good and bad rows. Abstentions contribute no evidence.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log, tanh

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Rows are aggregated by vote pattern, so this limits the collected counts to 3 ** 12 rows.
MAX_RULES = 12

# Priors for rule accuracy and class balance, and their strength as an equivalent number of rows.
PRIOR_ACCURACY_ON_GOOD = 0.95
PRIOR_ACCURACY_ON_BAD = 0.5
PRIOR_GOOD_FRACTION = 0.7
PRIOR_PSEUDOCOUNT = 4.0

# Rules are constrained to beat chance by this margin, which prevents label switching.
MIN_ACCURACY_MARGIN = 0.01

Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good rows and each rule's accuracy on good and bad rows."""

    good_share: float
    accuracy_on_good: Mapping[str, float]
    accuracy_on_bad: Mapping[str, float]

    def evidence(self, rule: str) -> dict[int, float]:
        """Return the log-likelihood ratio (good versus bad) for each possible vote of a rule."""
        good_accuracy = self.accuracy_on_good[rule]
        bad_accuracy = self.accuracy_on_bad[rule]
        return {
            GOOD: log(good_accuracy / (1 - bad_accuracy)),
            ABSTAIN: 0.0,
            BAD: log((1 - good_accuracy) / bad_accuracy),
        }

    @property
    def prior_log_odds(self) -> float:
        return log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given a struct of votes by rule."""
        log_odds = F.lit(self.prior_log_odds)
        for rule in self.accuracy_on_good:
            evidence = self.evidence(rule)
            evidence_by_vote = F.lit([evidence[BAD], evidence[ABSTAIN], evidence[GOOD]])
            log_odds += evidence_by_vote[votes[rule] - BAD]
        return (1 + F.tanh(log_odds / 2)) / 2


def fit_label_model(
    votes: DataFrame, max_iterations: int = 200, tolerance: float = 1e-7
) -> LabelModel:
    """Fit the model by expectation-maximisation on all rows of `votes` (one column per rule).

    Rows with the same vote pattern are interchangeable, so all iterations reuse one aggregation.
    """
    rules = votes.columns
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can be combined")
    counts = votes.groupBy(*rules).agg(F.count("*")).collect()
    patterns = sorted((tuple(row[:-1]), row[-1]) for row in counts)
    model, prev_posteriors = _run_m_step(rules, [], []), [0.0] * len(patterns)
    for _ in range(max_iterations):
        posteriors = _run_e_step(model, rules, patterns)
        model = _run_m_step(rules, patterns, posteriors)
        if all(
            abs(current - prev) < tolerance
            for current, prev in zip(posteriors, prev_posteriors)
        ):
            break
        prev_posteriors = posteriors
    return model


def _run_e_step(
    model: LabelModel, rules: Sequence[str], patterns: Sequence[tuple[Votes, int]]
) -> list[float]:
    evidence = [model.evidence(rule) for rule in rules]
    totals = (
        sum(rule_evidence[vote] for rule_evidence, vote in zip(evidence, votes))
        for votes, _ in patterns
    )
    return [(1 + tanh((model.prior_log_odds + total) / 2)) / 2 for total in totals]


def _run_m_step(
    rules: Sequence[str],
    patterns: Sequence[tuple[Votes, int]],
    posteriors: Sequence[float],
) -> LabelModel:
    good_counts = [
        n_rows * posterior for (_, n_rows), posterior in zip(patterns, posteriors)
    ]
    bad_counts = [
        n_rows * (1 - posterior) for (_, n_rows), posterior in zip(patterns, posteriors)
    ]

    def estimate_rate(hits: float, misses: float, prior: float) -> float:
        return (hits + PRIOR_PSEUDOCOUNT * prior) / (hits + misses + PRIOR_PSEUDOCOUNT)

    def count_votes(weights: Sequence[float], rule_index: int, vote: int) -> float:
        return sum(
            weight
            for (votes, _), weight in zip(patterns, weights)
            if votes[rule_index] == vote
        )

    good_accuracy, bad_accuracy = {}, {}
    for i, rule in enumerate(rules):
        good_accuracy[rule] = estimate_rate(
            count_votes(good_counts, i, GOOD),
            count_votes(good_counts, i, BAD),
            PRIOR_ACCURACY_ON_GOOD,
        )
        unclamped = estimate_rate(
            count_votes(bad_counts, i, BAD),
            count_votes(bad_counts, i, GOOD),
            PRIOR_ACCURACY_ON_BAD,
        )
        bad_accuracy[rule] = max(
            unclamped, 1 - good_accuracy[rule] * (1 - MIN_ACCURACY_MARGIN)
        )
    return LabelModel(
        estimate_rate(sum(good_counts), sum(bad_counts), PRIOR_GOOD_FRACTION),
        good_accuracy,
        bad_accuracy,
    )
