"""Resample a corpus to target domain weights using soft domain assignments.

A document with ``t`` tokens, posterior ``p[d]`` and sampling rate ``r`` contributes an expected
``r * t * p[d]`` tokens to domain ``d``. The rates minimise the squared errors between the domain
totals and their targets, each divided by the domain's size, subject to ``r >= 0`` and the
configured ``max_rate``, if any. The solver uses accelerated projected gradient descent (Beck and
Teboulle, 2009), with one distributed sum per step.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.corpus import (
    doc_key,
    deterministic_uniform,
    unique_column_name,
    workspace,
)
from forgepulse.llm.domains import DomainModel, predict_domain_posteriors
from forgepulse.llm.ragged import lists_to_matrix
from forgepulse.llm.sums import sum_over_batches
from forgepulse.operators.skew import broadcast_if_small
from forgepulse.scratch import materialize

# Convergence tolerance: the maximum error in any domain total, as a fraction of all tokens.
_TOLERANCE = 1e-4
_MAX_STEPS = 200


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain weights, token budget and sampling settings for a mixture.

    ``weights`` need not sum to one, and omitted domains get weight 0. If ``weights`` is unset, each
    domain's weight is its size to the power of ``flattening``. ``total_tokens`` defaults to the
    corpus size. Sampling rates are uncapped unless ``max_rate`` is set.
    """

    weights: Mapping[str, float] | None = None
    flattening: float = 0.5
    total_tokens: int | None = None
    max_rate: float = np.inf
    seed: int = 0

    def targets(self, domains: tuple[str, ...], sizes: np.ndarray) -> np.ndarray:
        """Return target token counts per domain, normalising weights over known domains only."""
        if self.weights is None:
            weights = sizes**self.flattening
        elif min(self.weights.values(), default=0) < 0:
            raise ValueError("weights cannot be negative")
        else:
            weights = np.array([self.weights.get(domain, 0.0) for domain in domains])
        total = sizes.sum() if self.total_tokens is None else self.total_tokens
        return total * weights / (weights.sum() or 1)


@dataclass(frozen=True)
class _DescentState:
    """Gradient step history. Any task can replay it, so rates are not stored between steps."""

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def replay(self, posteriors: np.ndarray) -> np.ndarray:
        """Return the documents' sampling rates (row 0) and their momentum lookahead (row 1)."""
        rates = lookahead = np.full(len(posteriors), self.start)
        for iteration, step in enumerate(self.steps):
            previous_rates = rates
            rates = (lookahead - posteriors @ step).clip(0, self.max_rate)
            lookahead = rates + iteration / (iteration + 3) * (rates - previous_rates)
        return np.stack([rates, lookahead])


def build_mixing_plan(
    docs: DataFrame, model: DomainModel, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute per-row sampling rates so the expected tokens per domain match the targets.

    Returns ``doc_id``, ``n_tokens``, ``posteriors`` (by domain), ``rate``, ``copies`` (the rate
    after seeded stochastic rounding) and ``doc_key``. Infeasible targets are approximated as
    closely as the rate bounds allow, and a warning lists the expected and target token counts of
    every domain that misses its target.

    Null and empty texts have no tokens and get the rate of a document with a uniform posterior.
    Duplicate rows are each counted and get the same ``copies``. Empty input returns an empty plan.
    """
    n_domains = len(model.domains)
    with workspace(docs.sparkSession) as scratch:
        scored_docs = scratch.store(predict_domain_posteriors(docs, model))
        state = _optimize_sampling_rates(scored_docs, model.domains, config)

        def add_rates(batches):
            for batch in batches:
                rates, _ = state.replay(lists_to_matrix(batch["posteriors"], n_domains))
                yield batch.append_column("rate", rates)

        rounding_noise = deterministic_uniform(F.lit(config.seed), "doc_key")
        return materialize(
            scored_docs.mapInArrow(
                add_rates, f"{scored_docs.schema.toDDL()}, rate double"
            ).select(
                "doc_key.doc_id",
                "n_tokens",
                F.map_from_arrays(F.lit(list(model.domains)), "posteriors").alias(
                    "posteriors"
                ),
                "rate",
                F.floor(F.col("rate") + rounding_noise).cast("int").alias("copies"),
                "doc_key",
            )
        )


def apply_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate or drop each row according to the plan's ``copies``, preserving all columns."""
    temp_col = unique_column_name(docs, "planned")
    overrides = materialize(
        plan.filter("copies != 1")
        .select(F.struct("doc_key", "copies").alias(temp_col))
        .distinct()
    )
    joined = docs.join(
        broadcast_if_small(overrides), doc_key() == F.col(temp_col)["doc_key"], "left"
    )
    copies = F.array_repeat(F.lit(0), F.coalesce(F.col(temp_col)["copies"], F.lit(1)))
    return joined.withColumn(temp_col, F.explode(copies)).drop(temp_col)


def _optimize_sampling_rates(
    scored_docs: DataFrame, domains: tuple[str, ...], config: MixtureConfig
) -> _DescentState:
    def compute_totals(state: _DescentState) -> np.ndarray:
        def sum_expected_tokens(batch):
            posteriors = lists_to_matrix(batch["posteriors"], len(domains))
            return state.replay(posteriors) * batch["n_tokens"].to_numpy() @ posteriors

        inputs = scored_docs.select("n_tokens", "posteriors")
        return sum_over_batches(inputs, sum_expected_tokens, (2, len(domains)))

    sizes, _ = compute_totals(_DescentState(1.0, config.max_rate))
    if not sizes.any():
        return _DescentState(1.0, config.max_rate)
    targets = config.targets(domains, sizes)
    tolerance = _TOLERANCE * targets.sum()
    state = _DescentState(
        min(targets.sum() / sizes.sum(), config.max_rate), config.max_rate
    )
    totals = lookahead = state.start * sizes
    for _ in range(_MAX_STEPS):
        if np.abs(totals - targets).max() <= tolerance:
            break
        # Scaled by domain size, the gradient has Lipschitz constant 1, so a unit step is safe.
        step = (lookahead - targets) / np.maximum(sizes, 1e-9)
        state = replace(state, steps=(*state.steps, step))
        previous_totals = totals
        previous_lookahead = lookahead
        totals, lookahead = compute_totals(state)
        # Totals also stall when momentum reverses, but the gradient step still makes progress then.
        is_improving = step @ (previous_lookahead - totals) > _TOLERANCE * step @ (
            previous_lookahead - targets
        )
        if (
            not is_improving
            and np.abs(totals - previous_totals).max() <= tolerance / 10
        ):
            break
    missed_targets = [
        f"{domain} gets {tokens:,.0f} tokens instead of {target:,.0f}"
        for domain, tokens, target in zip(domains, totals, targets)
        if abs(tokens - target) > tolerance
    ]
    if missed_targets:
        warnings.warn(
            f"the mixture misses its targets: {'; '.join(missed_targets)}", stacklevel=3
        )
    return state
