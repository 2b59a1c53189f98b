"""Fit the toxicity grammar's weights to the clauses matched in labelled documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tapewatch.llm.toxicity.grammar import ABUSE_KINDS
from tapewatch.llm.toxicity.lexicon import KNOWN_TOKENS
from tapewatch.llm.toxicity.scoring import TERM_WEIGHT, ToxicityModel

# Prior standard deviation of each parameter group, in log space.
_PRIOR_SCALES = {
    "terms": 1.0,
    "learned": 1.0,
    "labels": 0.5,
    "steepness": 0.5,
    "background": 3.0,
}
_NUM_ITERATIONS = 300

_ParamDeltas = dict[str, np.ndarray]


def fit_weights(
    initial_model: ToxicityModel, matches: pa.Table, n_toxic: int, n_clean: int
) -> ToxicityModel:
    """Fit maximum a posteriori (MAP) weights under a log-normal prior centred on `initial_model`.

    `matches` holds a `count` per `doc_id`, `term` and `pattern`, plus the document's `toxic`
    label. All learned terms also share one multiplier, which generalizes to rarely seen terms.
    """
    (_, doc_idx), (terms, term_idx), (patterns, pattern_idx) = (
        np.unique(matches[name].to_numpy(), return_inverse=True)
        for name in ("doc_id", "term", "pattern")
    )
    is_toxic = np.bincount(doc_idx, matches["toxic"].to_numpy()) > 0
    is_learned = ~np.isin(terms, list(KNOWN_TOKENS))[term_idx]
    labels = list(initial_model.labels)
    has_label = np.array(
        [[label in pattern.split() for label in labels] for pattern in patterns], float
    )
    has_label = has_label.reshape(-1, len(labels))[pattern_idx]
    initial_log_weights = np.log(TERM_WEIGHT * matches["count"].to_numpy())
    initial_log_weights += has_label @ np.log(list(initial_model.labels.values()))
    has_label *= ~np.isin(labels, ABUSE_KINDS)

    def compute_gradients(deltas: _ParamDeltas) -> _ParamDeltas:
        """Return the gradient of the log-likelihood with respect to `deltas`."""
        match_deltas = (
            deltas["terms"][term_idx]
            + is_learned * deltas["learned"]
            + has_label @ deltas["labels"]
        )
        weights = np.exp(initial_log_weights + match_deltas)
        doc_sums = np.bincount(doc_idx, weights)
        steepness = initial_model.steepness * np.exp(deltas["steepness"])
        background = initial_model.background * np.exp(deltas["background"])
        hazard = doc_sums**steepness
        hazard_grad = np.where(is_toxic, _odds_of_clean(background + hazard), -1)
        log_weight_grad = (hazard_grad * steepness * hazard / doc_sums)[
            doc_idx
        ] * weights
        unmatched_grad = (
            (n_toxic - is_toxic.sum()) * _odds_of_clean(background)
            - n_clean
            + (~is_toxic).sum()
        )
        return {
            "terms": np.bincount(term_idx, log_weight_grad),
            "learned": log_weight_grad @ is_learned,
            "labels": log_weight_grad @ has_label,
            "steepness": steepness * (hazard_grad @ (hazard * np.log(doc_sums))),
            "background": background * (hazard_grad.sum() + unmatched_grad),
        }

    deltas = _maximize_posterior(
        compute_gradients, {"terms": len(terms), "labels": len(labels)}
    )
    factors = {name: np.exp(values).tolist() for name, values in deltas.items()}
    weights = {
        name: weight * factors["learned"][0]
        for name, weight in initial_model.terms.items()
    }
    for name, factor in zip(terms, factors["terms"]):
        weights[name] = weights.get(name, TERM_WEIGHT) * factor
    return ToxicityModel(
        weights,
        {
            label: initial_model.labels[label] * factor
            for label, factor in zip(labels, factors["labels"])
        },
        initial_model.background * factors["background"][0],
        initial_model.steepness * factors["steepness"][0],
    )


def _odds_of_clean(hazard: np.ndarray) -> np.ndarray:
    return np.exp(-hazard) / -np.expm1(-hazard)


def _maximize_posterior(
    gradient_fn: Callable[[_ParamDeltas], _ParamDeltas], sizes: dict[str, int]
) -> _ParamDeltas:
    """Maximize the posterior by Rprop-style gradient ascent, starting from zero deltas."""
    deltas = {name: np.zeros(sizes.get(name, 1)) for name in _PRIOR_SCALES}
    steps = {name: np.full(len(values), 0.01) for name, values in deltas.items()}
    for _ in range(_NUM_ITERATIONS):
        for name, likelihood_grad in gradient_fn(deltas).items():
            posterior_grad = likelihood_grad - deltas[name] / _PRIOR_SCALES[name] ** 2
            steps[name] *= np.where(posterior_grad * steps[name] > 0, 1.2, -0.5)
            deltas[name] += steps[name].clip(-0.2, 0.2, out=steps[name])
    return deltas
