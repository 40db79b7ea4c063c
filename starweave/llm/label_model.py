"""Estimate the accuracy of weak labelers from their agreement alone (Dawid and Skene, 1979).

Labelers are assumed to be conditionally independent given the true label. A vote pattern is a
string with one sign per labeler: `+` for positive, `-` for negative and `.` for abstain.
Expectation-maximisation (EM) needs only the count of each pattern, which is a small table
regardless of the number of spans.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np

from starweave.functions.arrays import logistic

SIGNS = {True: "+", False: "-", None: "."}

# Prior strength: a fixed pseudo-count plus a fraction of the observations, so that the prior
# carries weight at any dataset size.
_GUESS_BALLOTS, _GUESS_SHARE = 20, 0.02


@dataclass(frozen=True)
class LabelModel:
    """The prevalence of true spans, and each labeler's sensitivity and specificity."""

    prevalence: float
    sensitivity: np.ndarray
    specificity: np.ndarray

    def evidence(self) -> dict[str, np.ndarray]:
        """Return each labeler's contribution to the log-odds of a true span, keyed by vote sign."""
        return {
            "+": np.log(self.sensitivity / (1 - self.specificity)).clip(min=0),
            "-": np.log((1 - self.sensitivity) / self.specificity).clip(max=0),
        }

    @property
    def prior_log_odds(self) -> float:
        """The log-odds of a true span before any votes are observed."""
        return float(np.log(self.prevalence / (1 - self.prevalence)))

    def probabilities(self, patterns: Iterable[str]) -> np.ndarray:
        """Return the posterior probability of a true span for each vote pattern."""
        return self._posterior(self._signs(patterns))

    def fitted_to(
        self,
        counts: Mapping[str, int],
        anchors: Collection[int] = (),
        max_iterations: int = 2000,
    ) -> Self:
        """Fit a model to vote pattern counts with EM, using this one as prior and initial estimate.

        Agreement alone separates two classes but does not identify them. The priors of the labelers
        in `anchors` are therefore weighted as heavily as all observations combined.
        """
        patterns = sorted(counts)
        votes = self._signs(patterns)
        weights = np.array([counts[p] for p in patterns], float)
        pos_votes = votes == "+"
        neg_votes = votes == "-"
        model = self
        prior_ratios = np.array(
            [1 if i in anchors else _GUESS_SHARE for i in range(votes.shape[1])]
        )

        def smooth[Rate](
            hits: Rate, trials: Rate, prior: Rate, ratio: Rate = prior_ratios
        ) -> Rate:
            pseudo_count = _GUESS_BALLOTS + ratio * weights.sum()
            return (hits + pseudo_count * prior) / (trials + pseudo_count)

        for _ in range(max_iterations):
            posterior = model._posterior(votes)
            pos_weights = weights * posterior
            neg_weights = weights * (1 - posterior)
            model = type(self)(
                float(
                    smooth(
                        pos_weights.sum(), weights.sum(), self.prevalence, _GUESS_SHARE
                    )
                ),
                smooth(
                    pos_weights @ pos_votes,
                    pos_weights @ (pos_votes | neg_votes),
                    self.sensitivity,
                ),
                smooth(
                    neg_weights @ neg_votes,
                    neg_weights @ (pos_votes | neg_votes),
                    self.specificity,
                ),
            )
            if np.abs(model._posterior(votes) - posterior).max(initial=0) < 1e-7:
                break
        return model

    def _signs(self, patterns: Iterable[str]) -> np.ndarray:
        return np.array(list(map(list, patterns)), str).reshape(
            -1, len(self.sensitivity)
        )

    def _posterior(self, votes: np.ndarray) -> np.ndarray:
        evidence = sum(
            (votes == sign) @ weights for sign, weights in self.evidence().items()
        )
        return logistic(self.prior_log_odds + evidence)
