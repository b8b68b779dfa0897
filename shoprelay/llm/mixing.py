"""Resample a corpus to target domain weights, given soft domain memberships for each document.

A document with t tokens and memberships p, sampled at rate r, adds r·t·p expected tokens to the
domains. The rates minimise the squared errors against the domain targets, each divided by the
domain's size, subject to 0 <= r <= max_rate. With that scaling a step size of 1 always converges.
The solver is projected gradient descent with Nesterov momentum (Beck and Teboulle, 2009). Rates
stay on the executors: each step is one aggregation that returns a single number per domain.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprelay.llm.domains import MAX_EXAMPLES, fit_domain_classifier
from shoprelay.llm.frames import (
    CheckpointStore,
    materialize_result,
    get_unused_column_name,
    with_joined_columns,
)

_STEPS_PER_TABLE = 8


class ConvergenceError(RuntimeError):
    """Raised when the sampling rates do not converge within the step limit."""


@dataclass(frozen=True)
class Mixture:
    """Each document's fitted `rate` and sampled `copies`, plus the token counts per domain."""

    rates: DataFrame
    available: Mapping[str, float]
    targets: Mapping[str, float]
    expected: Mapping[str, float]

    def apply(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Resample the rows the mixture was fitted on, emitting each unchanged `copies` times."""
        copies_col = get_unused_column_name(docs, "copies")
        join_keys = {"key": F.col(key), "version": F.xxhash64(text)}
        copy_counts = self.rates.select(*join_keys, "copies")
        joined = with_joined_columns(
            docs, copy_counts, join_keys, lambda match: {copies_col: match.copies}
        )
        return joined.withColumn(
            copies_col, F.explode(F.array_repeat(F.lit(0), copies_col))
        ).drop(copies_col)


def fit_mixture(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = 4.0,
    max_examples: int = MAX_EXAMPLES,
    key: str = "doc_id",
    text: str = "text",
) -> Mixture:
    """Train a classifier on up to `max_examples` `labels` (`key`, `domain`) and fit sampling rates.

    Rows with the same key and text are all counted and share one rate and copy count. A null key is
    treated like any other key. A null or empty text has no tokens and gets rate 0, and long texts
    are not truncated. Other columns are ignored regardless of name. Empty input gives no rates.
    """
    model = fit_domain_classifier(
        docs, labels, list(weights), max_examples, key=key, text=text
    )
    return fit_rates(model.posteriors(docs, key, text), weights, budget, max_rate)


def fit_rates(
    posteriors: DataFrame,
    weights: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 1000,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates that bring each domain closest to its weighted share of `budget` tokens.

    A domain that is not the most likely one for any document is treated as absent, and its weight
    is redistributed to the others. The budget defaults to the total size of the requested domains,
    capped at what `max_rate` allows. Iteration stops once a step changes no domain's token count by
    more than `tolerance` times the budget; `ConvergenceError` is raised if that takes more than
    `max_steps`. A document's `copies` is its rate, stochastically rounded with a seeded hash so
    that it is unbiased.
    """
    if min(weights.values()) < 0 or max_rate <= 0:
        raise ValueError("weights must not be negative, and max_rate must be positive")
    memberships = _membership_columns(len(weights))
    with CheckpointStore(posteriors.sparkSession) as checkpoints:
        state = checkpoints.table(posteriors)
        sizes = _sum_weighted_tokens(state, memberships)
        argmax_tokens = _sum_weighted_tokens(
            state, [(p == F.array_max("memberships")).cast("int") for p in memberships]
        )
        effective_weights = [
            weight if tokens else 0.0
            for weight, tokens in zip(weights.values(), argmax_tokens)
        ]
        targets = _targets(effective_weights, sizes, budget, max_rate)
        state, totals = _descend(
            state, sizes, targets, max_rate, tolerance, max_steps, checkpoints
        )

        rate = F.when(F.col("n_tokens") > 0, F.round("rate", 6)).otherwise(0.0)
        uniform_draw = F.pmod(
            F.xxhash64(F.lit(seed), "key", "version"), F.lit(1 << 40)
        ) / (1 << 40)
        copies = F.floor(rate + uniform_draw).cast("int")
        rates = materialize_result(state.withColumns({"rate": rate, "copies": copies}))
    return Mixture(
        rates, *(dict(zip(weights, tokens)) for tokens in (sizes, targets, totals))
    )


def _descend(
    state: DataFrame,
    sizes: Sequence[float],
    targets: Sequence[float],
    max_rate: float,
    tolerance: float,
    max_steps: int,
    checkpoints: CheckpointStore,
) -> tuple[DataFrame, list[float]]:
    """Run gradient descent; return the documents with their `rate` and expected tokens per domain."""
    memberships = _membership_columns(len(sizes))
    initial_rate = min(sum(targets) / max(sum(sizes), 1), max_rate)
    state = state.withColumns(
        {"rate": F.lit(float(initial_rate)), "previous": F.lit(float(initial_rate))}
    )
    totals = prev_totals = [initial_rate * size for size in sizes]
    for step in range(max_steps):
        momentum = step / (step + 3)
        residuals = [
            (total + momentum * (total - prev_total) - target) / max(size, 1)
            for total, prev_total, target, size in zip(
                totals, prev_totals, targets, sizes
            )
        ]
        lookahead = (1 + momentum) * F.col("rate") - momentum * F.col("previous")
        updated = lookahead - sum(
            p * residual for p, residual in zip(memberships, residuals)
        )
        projected = F.least(F.greatest(updated, F.lit(0.0)), F.lit(float(max_rate)))
        state = state.withColumns({"rate": projected, "previous": F.col("rate")})
        if (step + 1) % _STEPS_PER_TABLE == 0:
            state = checkpoints.table(state)
        prev_totals, totals = totals, _sum_weighted_tokens(
            state, [F.col("rate") * p for p in memberships]
        )
        if max(abs(a - b) for a, b in zip(totals, prev_totals)) <= tolerance * sum(
            targets
        ):
            return state.drop("previous"), totals
    raise ConvergenceError(
        f"after {max_steps} steps, the domains' tokens still moved to {totals}"
    )


def _membership_columns(n_domains: int) -> list[Column]:
    return [F.col("memberships")[i] for i in range(n_domains)]


def _sum_weighted_tokens(state: DataFrame, factors: Sequence[Column]) -> list[float]:
    tokens = F.col("n_rows") * F.col("n_tokens")
    return [
        total or 0.0
        for total in state.agg(*[F.sum(tokens * f) for f in factors]).first()
    ]


def _targets(
    weights: Sequence[float],
    sizes: Sequence[float],
    budget: float | None,
    max_rate: float,
) -> list[float]:
    shares = [weight / (sum(weights) or 1) for weight in weights]
    if budget is None:
        active_domains = [(share, size) for share, size in zip(shares, sizes) if share]
        budget_caps = [max_rate * size / share for share, size in active_domains]
        budget = min([sum(size for _, size in active_domains), *budget_caps])
    return [budget * share for share in shares]
