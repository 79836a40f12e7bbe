"""Empirical-Bayes estimates of failure rates under a beta-binomial model.

Each group has ``trials`` and ``failures``, and group rates are distributed around their parent's rate. The *strength*
is the beta distribution's concentration (alpha + beta), estimated from the overdispersion among sibling groups. A
group's prior is derived from its parent's prior and its siblings, and never outweighs the evidence behind them.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null

# Bounds on prior strength, in trials, so that neither a single observation nor the prior determines the estimate.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


def fit_prior_strength(groups: DataFrame, parent_cols: Sequence[str] = ()) -> float:
    """Estimate prior strength by the method of moments, or return the minimum if sibling variance is not estimable.

    For a parent with k groups, N trials and rate p, the expected value of sum(n(rate - p)^2) is
    p(1 - p)(k - 1 + (N - sum(n^2)/N - k + 1) / (strength + 1)).
    """
    trials = F.sum("trials")
    failures = F.sum("failures")
    variance = failures / trials * (1 - failures / trials)
    dof = F.count("*") - 1
    between_group_ss = (
        F.sum(F.pow("failures", 2) / F.col("trials")) - F.pow(failures, 2) / trials
    )
    parent_stats = (
        groups.filter("trials > 0")
        .groupBy(F.lit(True), *parent_cols)
        .agg(
            (between_group_ss - variance * dof).alias("excess"),
            (variance * (trials - F.sum(F.pow("trials", 2)) / trials - dof)).alias(
                "room"
            ),
        )
    )
    excess, max_excess = (
        parent_stats.filter("room > 1e-6").agg(F.sum("excess"), F.sum("room")).first()
    )
    if max_excess is None:
        return WEAKEST_PRIOR
    # Round so that results are reproducible regardless of floating-point summation order across tasks.
    return (
        round(min(max(max_excess / excess - 1, WEAKEST_PRIOR), STRONGEST_PRIOR), 3)
        if excess > 0
        else STRONGEST_PRIOR
    )


def pool_counts_by_parent(
    groups: DataFrame, strength: float, parent_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the effective ``trials`` and ``failures`` of each parent's groups, for estimating the parent's rate."""
    sums = (
        fill_null(F.sum(_effective_count(name, strength)), 0.0).alias(name)
        for name in ("trials", "failures")
    )
    return groups.groupBy(*parent_cols).agg(*sums)


def with_prior(
    groups: DataFrame, strength: float, parent_trials: Column, parent_failures: Column
) -> DataFrame:
    """Add ``prior_mean`` and ``prior_strength``, given pooled parent counts that include the parent's own prior.

    Each group's own contribution is subtracted to avoid double counting. Uncertainty in the parent's rate adds to the
    between-group variance, so the prior is weaker than either alone would imply.
    """
    leave_one_out_trials = parent_trials - _effective_count("trials", strength)
    mean = (
        parent_failures - _effective_count("failures", strength)
    ) / leave_one_out_trials
    weight = F.greatest(
        strength * leave_one_out_trials / (strength + leave_one_out_trials + 1),
        F.lit(WEAKEST_PRIOR),
    )
    return groups.withColumns({"prior_mean": mean, "prior_strength": weight})


def with_pooled_prior(groups: DataFrame) -> DataFrame:
    """Add a prior to each top-level group by pooling all other groups, with add-one (Laplace) smoothing."""
    strength = fit_prior_strength(groups)
    trials, failures = (
        round(total, 6) for total in pool_counts_by_parent(groups, strength).first()
    )
    return with_prior(groups, strength, F.lit(trials + 2), F.lit(failures + 1))


def posterior_counts(prefix: str = "") -> tuple[Column, Column]:
    """Return a group's trials and failures, including its prior's pseudo-counts."""
    strength = F.col(f"{prefix}prior_strength")
    mean = F.col(f"{prefix}prior_mean")
    return strength + F.col(f"{prefix}trials"), strength * mean + F.col(
        f"{prefix}failures"
    )


def posterior_mean() -> Column:
    trials, failures = posterior_counts()
    return failures / trials


def posterior_lower_bound(confidence: float) -> Column:
    """Return the rate's one-sided lower credible bound at ``confidence``, using a normal approximation."""
    mean, (trials, _) = posterior_mean(), posterior_counts()
    return F.greatest(
        mean
        - NormalDist().inv_cdf(confidence) * F.sqrt(mean * (1 - mean) / (trials + 1)),
        F.lit(0.0),
    )


def _effective_count(count_col: str, strength: float) -> Column:
    """Discount a count for within-group correlation, limiting the effective sample size to ``strength + 1``."""
    return F.col(count_col) * (strength + 1) / (F.col("trials") + strength)
