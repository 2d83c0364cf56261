"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of terms, each a lookup table over the bins of one or two features (Lou, Caruana,
Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions", 2013). The tables are learned by cyclic
boosting: for each term in turn, one shallow tree is fitted to the residuals of the full model. Since a tree is
constant within each bin, it is added directly to the table.
"""

import json
from dataclasses import dataclass, field
from itertools import combinations
from typing import NamedTuple

import numpy as np

Box = tuple[slice, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Main effects are fitted first, then the top ``pairs`` interactions by gain."""

    rounds: int = 80
    bins: int = 64
    leaves: int = 3
    pairs: int = 6
    pair_rounds: int = 30
    pair_bins: int = 16
    pair_leaves: int = 4
    learning_rate: float = 0.04
    leaf_penalty: float = 10.0


class Term(NamedTuple):
    """A ``table`` of log-odds with one axis for each of its ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass
class AdditiveModel:
    intercept: float
    terms: list[Term] = field(default_factory=list)

    def score(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _sigmoid(log_odds)

    def to_json(self) -> str:
        terms = [term._asdict() for term in self.terms]
        return json.dumps(
            {"intercept": self.intercept, "terms": terms}, default=np.ndarray.tolist
        )

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        payload = json.loads(text)
        terms = [
            Term(
                tuple(term["features"]),
                tuple(map(np.array, term["edges"])),
                np.array(term["table"]),
            )
            for term in payload["terms"]
        ]
        return cls(payload["intercept"], terms)


class _Split(NamedTuple):
    gain: float
    halves: tuple[Box, ...]


def _find_best_split(
    residuals: np.ndarray, hessians: np.ndarray, box: Box, penalty: float
) -> _Split:
    """Return the split of a box of bins that most reduces the loss, or the unsplit box if none does."""
    best = _Split(0.0, (box,))
    for axis, bin_range in enumerate(box):
        other_axes = tuple(other for other in range(len(box)) if other != axis)
        cum_residual = residuals[box].sum(other_axes).cumsum()
        cum_hessian = hessians[box].sum(other_axes).cumsum()
        scores = cum_residual**2 / (cum_hessian + penalty) + (
            cum_residual[-1] - cum_residual
        ) ** 2 / (cum_hessian[-1] - cum_hessian + penalty)
        if (gain := scores.max() - scores[-1]) > best.gain:
            split_index = bin_range.start + int(scores.argmax()) + 1
            child_ranges = (
                slice(bin_range.start, split_index),
                slice(split_index, bin_range.stop),
            )
            best = _Split(
                gain,
                tuple((*box[:axis], child, *box[axis + 1 :]) for child in child_ranges),
            )
    return best


def _fit_shallow_tree(
    residuals: np.ndarray, hessians: np.ndarray, max_leaves: int, penalty: float
) -> np.ndarray:
    """Grow a tree leaf-wise (best first) from per-bin sums and return its Newton steps as a table."""
    boxes = [tuple(slice(0, size) for size in residuals.shape)]
    for _ in range(max_leaves - 1):
        splits = [_find_best_split(residuals, hessians, box, penalty) for box in boxes]
        best = max(range(len(boxes)), key=lambda i: splits[i].gain)
        boxes[best : best + 1] = splits[best].halves
    steps = np.zeros(residuals.shape)
    for box in boxes:
        steps[box] = residuals[box].sum() / (hessians[box].sum() + penalty)
    return steps


def _init_term(samples: np.ndarray, features: tuple[int, ...], max_bins: int) -> Term:
    quantiles = np.linspace(0, 1, max_bins + 1)[1:-1]
    edges = tuple(
        np.unique(np.quantile(samples[:, feature], quantiles)) for feature in features
    )
    return Term(
        features, edges, np.zeros([len(feature_edges) + 1 for feature_edges in edges])
    )


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to a feature matrix and 0/1 labels. With no samples, the model always predicts 0.5."""
    model = AdditiveModel(
        float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    )
    if not len(labels):
        return model
    log_odds = np.full(len(labels), model.intercept)

    def fit_next_tree(
        term: Term, cells: np.ndarray, max_leaves: int
    ) -> tuple[np.ndarray, float]:
        predicted = _sigmoid(log_odds)
        residuals, hessians = (
            np.bincount(cells, values, term.table.size).reshape(term.table.shape)
            for values in (labels - predicted, predicted * (1 - predicted))
        )
        steps = _fit_shallow_tree(residuals, hessians, max_leaves, config.leaf_penalty)
        return steps, (steps * residuals).sum()

    def boost(terms: list[Term], rounds: int, max_leaves: int) -> None:
        for term, cells in [(term, term.cells(samples)) for term in terms] * rounds:
            steps = config.learning_rate * fit_next_tree(term, cells, max_leaves)[0]
            term.table[...] += steps
            log_odds[...] += steps.take(cells)
        model.terms += terms

    features = range(samples.shape[1])
    boost(
        [_init_term(samples, (feature,), config.bins) for feature in features],
        config.rounds,
        config.leaves,
    )
    pairs = [
        _init_term(samples, pair, config.pair_bins)
        for pair in combinations(features, 2)
    ]
    pairs.sort(
        key=lambda term: -fit_next_tree(term, term.cells(samples), config.pair_leaves)[
            1
        ]
    )
    boost(pairs[: config.pairs], config.pair_rounds, config.pair_leaves)
    return model
