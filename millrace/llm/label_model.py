"""A weak-supervision label model that estimates the accuracy of voting rules without labels.

This is the two-class model of Dawid and Skene (1979). A document is either good or bad, and each
rule has a separate accuracy per class when it does not abstain. Expectation-maximisation needs
only the count of each vote pattern.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

GOOD, ABSTAIN, BAD = 1, 0, -1

Votes = tuple[int, ...]

# Priors, and their weight as a pseudocount of documents. Each rule checks for only one of many
# possible defects, so it rarely rejects a good document but passes many bad ones.
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_ACCURACY = {GOOD: 0.98, BAD: 0.5}
_PRIOR_PSEUDOCOUNT = 10
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Accuracy:
    """A rule's accuracy on good documents and on bad documents."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return a vote's log-likelihood ratio of good to bad.

        This is zero if the rule abstains or is no better than chance.
        """
        if vote == ABSTAIN or self.on_good + self.on_bad <= 1:
            return 0.0
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy."""

    good_share: float
    accuracies: tuple[Accuracy, ...]

    @property
    def prior_log_odds(self) -> float:
        """The log odds that a document is good when every rule abstains."""
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Votes) -> float:
        """Return the posterior probability that a document with these votes is good."""
        log_likelihood_ratio = sum(
            accuracy.evidence(vote) for accuracy, vote in zip(self.accuracies, votes)
        )
        return 1 / (1 + math.exp(-self.prior_log_odds - log_likelihood_ratio))


def fit_label_model(counts: Mapping[Votes, int], rule_count: int) -> LabelModel:
    """Fit the model to the document count of each vote pattern.

    The good fraction is floored at 0.5, so a document that no rule rejects is never classed as bad.
    """
    patterns = sorted(counts)
    posteriors = [0.5 ** votes.count(BAD) for votes in patterns]
    for _ in range(_MAX_ITERATIONS):
        good_counts = [
            counts[votes] * posterior for votes, posterior in zip(patterns, posteriors)
        ]
        bad_counts = [
            counts[votes] * (1 - posterior)
            for votes, posterior in zip(patterns, posteriors)
        ]
        votes_by_rule = (
            [votes[rule_index] for votes in patterns]
            for rule_index in range(rule_count)
        )
        model = LabelModel(
            max(
                _smooth_ratio(
                    sum(good_counts),
                    sum(good_counts) + sum(bad_counts),
                    _PRIOR_GOOD_FRACTION,
                ),
                0.5,
            ),
            tuple(
                Accuracy(
                    _estimate_accuracy(rule_votes, good_counts, GOOD),
                    _estimate_accuracy(rule_votes, bad_counts, BAD),
                )
                for rule_votes in votes_by_rule
            ),
        )
        prev_posteriors, posteriors = posteriors, [
            model.probability(votes) for votes in patterns
        ]
        if all(
            abs(new - old) < _CONVERGENCE_TOLERANCE
            for new, old in zip(posteriors, prev_posteriors)
        ):
            break
    return model


def _estimate_accuracy(
    rule_votes: Sequence[int], expected_counts: Sequence[float], true_label: int
) -> float:
    correct_votes = sum(
        count for vote, count in zip(rule_votes, expected_counts) if vote == true_label
    )
    total_votes = sum(
        count for vote, count in zip(rule_votes, expected_counts) if vote != ABSTAIN
    )
    return _smooth_ratio(correct_votes, total_votes, _PRIOR_ACCURACY[true_label])


def _smooth_ratio(numerator: float, denominator: float, prior: float) -> float:
    return (numerator + prior * _PRIOR_PSEUDOCOUNT) / (denominator + _PRIOR_PSEUDOCOUNT)
