"""Unsupervised training of the linkage model.

Spark computes agreement levels and aggregates the pairs into counts per agreement pattern. Only those counts are
collected to the driver, and their number is bounded by the comparison levels. Expectation-maximisation (EM) then
iterates over the counts instead of the pairs.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, Row

from samefolk.functions.draws import random_int_below, random_fraction
from samefolk.functions.sql import double
from samefolk.operators.block_statistics import equal_shares
from samefolk.operators.blocking import BlockingRule, block_on, suffix_pair_columns
from samefolk.operators.comparison import NULL_LEVEL, Comparison, add_agreement_levels
from samefolk.operators.joins import tiled_join
from samefolk.operators.model import DEFAULT_PRIOR, Level, LinkageModel
from samefolk.operators.patterns import count_patterns, count_patterns_for_rules
from samefolk.operators.platforms import Platforms, PlatformSizes
from samefolk.session import background, estimate_task_count
from samefolk.settings import LinkSettings

logger = logging.getLogger(__name__)

# The sample does not grow with the input, so its task count is derived from the sample size.
SAMPLED_PAIRS_PER_TASK = 10_000

# Avoid zero probabilities for levels not observed in the random sample (u) or the training pairs (m).
UNSEEN_U = 5e-7
UNSEEN_M = 1e-6

# EM initial values and stopping criteria.
INITIAL_MATCH_SHARE = 0.5
INITIAL_TOP_M = 0.95
TOLERANCE = 1e-4
MAX_ITERATIONS = 25


@dataclass(frozen=True)
class EMSessionResult:
    """Result of fitting m on the pairs that match exactly on ``training_column``."""

    training_column: str
    m: Mapping[Level, float]
    match_share: float
    iterations: int


def get_training_rules(settings: LinkSettings) -> list[BlockingRule]:
    """Return the blocking rules that generate the training pairs."""
    unknown = sorted(
        set(settings.training_columns)
        - {comparison.column for comparison in settings.comparisons}
    )
    if unknown or not settings.training_columns:
        raise ValueError(
            f"Training needs one or more of the compared columns; these are not compared: {unknown}"
        )
    return [block_on(column) for column in settings.training_columns]


def collect_patterns(patterns: DataFrame) -> list[Row]:
    """Collect the pattern counts, sorted so that sums over them are deterministic."""
    return sorted(patterns.collect())


def collect_training_patterns(
    platforms: Platforms, settings: LinkSettings
) -> list[Row]:
    """Collect pattern counts for the cross-platform pairs that match exactly on a training column."""
    return collect_patterns(
        count_patterns_for_rules(
            platforms, get_training_rules(settings), settings.comparisons
        )
    )


def train_model(platforms: Platforms, settings: LinkSettings) -> LinkageModel:
    """Estimate u, the prior and m. Raises ``ValueError`` if a platform is empty."""
    sizes = platforms.sizes().require_records()
    with background(platforms.shop.sparkSession) as submit:
        u_future = submit(chance_agreement, platforms, sizes, settings)
        patterns = collect_training_patterns(platforms, settings)
    return fit_model(patterns, u_future.result(), sizes, settings)


def fit_model(
    patterns: Sequence[Row],
    u: Mapping[Level, float],
    sizes: PlatformSizes,
    settings: LinkSettings,
) -> LinkageModel:
    """Fit the prior and m given u. ``patterns`` must count every training pair once; other pairs are ignored."""
    training_comparisons = [
        c for c in settings.comparisons if c.column in settings.training_columns
    ]
    rule_pairs = sum(
        p.pairs
        for p in patterns
        if any(p[c.gamma] == c.top_level for c in training_comparisons)
    )
    prior = compute_match_prior(
        rule_pairs, sizes.shop * sizes.billing, settings.training_recall
    )

    sessions = fit_sessions(patterns, u, settings)
    m = {}
    for comparison in settings.comparisons:
        for gamma, initial_m in enumerate(_initialize_m(comparison)):
            level = (comparison.column, gamma)
            estimates = [session.m[level] for session in sessions if level in session.m]
            m[level] = max(fmean(estimates or [initial_m]), UNSEEN_M)
    return LinkageModel(m, u, prior)


def random_pairs(
    platforms: Platforms, sizes: PlatformSizes, wanted: int, seed: int
) -> DataFrame:
    """Uniformly sample about ``wanted`` cross-platform pairs, or return all pairs if there are at most that many.

    Up to ``wanted`` records are sampled from each platform, assigned to random buckets and equi-joined on the
    bucket, so the cost of the join does not grow with the input size.
    """
    shop_count, billing_count = (max(size, 1) for size in sizes)
    shop_sample_size = min(shop_count, wanted)
    billing_sample_size = min(billing_count, wanted)
    num_buckets = max(1, int(shop_sample_size * billing_sample_size / wanted))
    # Rounding the bucket count down yields too many pairs; sample fewer records from the larger side to compensate.
    if shop_count >= billing_count:
        shop_sample_size = wanted * num_buckets / billing_sample_size
    else:
        billing_sample_size = wanted * num_buckets / shop_sample_size

    def sample_and_bucket(records: DataFrame, fraction: float) -> DataFrame:
        sample = records.filter(
            f"{random_fraction(seed, 'unique_id')} < {double(fraction)}"
        )
        return sample.selectExpr(
            "*", f"{random_int_below(num_buckets, seed + 1, 'unique_id')} AS _block"
        )

    left = sample_and_bucket(platforms.shop, shop_sample_size / shop_count)
    right = sample_and_bucket(platforms.billing, billing_sample_size / billing_count)
    num_tasks = estimate_task_count(
        left.sparkSession,
        min(wanted, shop_count * billing_count),
        SAMPLED_PAIRS_PER_TASK,
    )
    return tiled_join(left, right, "unique_id", tasks=num_tasks).selectExpr(
        *suffix_pair_columns(*platforms)
    )


def chance_agreement(
    platforms: Platforms, sizes: PlatformSizes, settings: LinkSettings
) -> dict[Level, float]:
    """Estimate u as each level's share of all cross-platform pairs, nearly all of which are non-matches.

    Exact matches are the strongest evidence and often too rare to sample, so they are counted over all pairs. The
    random sample only distributes the remainder across the lower levels. An unobserved level counts as half a
    sampled pair, capped at ``UNSEEN_U``.
    """
    comparisons = settings.comparisons
    vectors = add_agreement_levels(
        random_pairs(platforms, sizes, settings.random_pairs, settings.seed),
        comparisons,
    )
    with background(vectors.sparkSession) as submit:
        exact_u_future = submit(
            equal_shares, platforms, [comparison.column for comparison in comparisons]
        )
        patterns = collect_patterns(count_patterns(vectors, comparisons))
    u = {}
    for comparison, exact_u in zip(comparisons, exact_u_future.result()):
        counts = [
            sum(p.pairs for p in patterns if p[comparison.gamma] == gamma)
            for gamma in comparison.levels[:-1]
        ]
        if not any(counts):
            counts[0] = 1
        shares = (
            []
            if exact_u is None
            else [*((1 - exact_u) * count / sum(counts) for count in counts), exact_u]
        )
        for gamma, share in zip_longest(comparison.levels, shares):
            u[comparison.column, gamma] = share or min(
                UNSEEN_U, 0.5 / settings.random_pairs
            )
    return u


def compute_match_prior(rule_pairs: int, possible_pairs: int, recall: float) -> float:
    """Estimate the probability that a random pair matches, assuming ``rule_pairs`` cover ``recall`` of all matches."""
    estimate = rule_pairs / recall / possible_pairs if rule_pairs else 0.0
    if 0 < estimate < 1:
        return estimate
    logger.warning(
        "No prior follows from %d rule pairs among %d possible pairs; using the default %s.",
        rule_pairs,
        possible_pairs,
        DEFAULT_PRIOR,
    )
    return DEFAULT_PRIOR


def fit_sessions(
    patterns: Sequence[Row], u: Mapping[Level, float], settings: LinkSettings
) -> list[EMSessionResult]:
    """Fit m once per training column. Failed sessions are skipped with a warning.

    Each session uses only pairs that match exactly on its column, so it cannot estimate m for that column.
    """
    comparisons_by_column = {
        comparison.column: comparison for comparison in settings.comparisons
    }
    sessions = []
    for column in settings.training_columns:
        blocked_on = comparisons_by_column[column]
        session_patterns = [
            pattern
            for pattern in patterns
            if pattern[blocked_on.gamma] == blocked_on.top_level
        ]
        other_comparisons = [
            comparison
            for comparison in settings.comparisons
            if comparison is not blocked_on
        ]
        try:
            sessions.append(
                _fit_session(column, session_patterns, other_comparisons, u)
            )
        except (ValueError, FloatingPointError) as error:
            logger.warning(
                "The training session on equal %s failed and is left out: %s",
                column,
                error,
            )
    return sessions


@np.errstate(divide="raise", invalid="raise")
def _fit_session(
    column: str,
    patterns: Sequence[Row],
    comparisons: Sequence[Comparison],
    u: Mapping[Level, float],
) -> EMSessionResult:
    """Fit a two-class mixture by expectation-maximisation (Dempster, Laird and Rubin 1977) with u held fixed."""
    if not patterns:
        raise ValueError("there are no such pairs")
    pair_counts = np.array([pattern.pairs for pattern in patterns], dtype=float)
    gammas = {
        c: np.array([pattern[c.gamma] for pattern in patterns]) for c in comparisons
    }
    u_probs = {
        c: np.array([u.get((c.column, gamma), np.nan) for gamma in gammas[c]])
        for c in comparisons
    }

    match_share, m = INITIAL_MATCH_SHARE, {c: _initialize_m(c) for c in comparisons}
    for iteration in range(1, MAX_ITERATIONS + 1):
        p_match = np.full_like(pair_counts, match_share)
        p_non_match = np.full_like(pair_counts, 1 - match_share)
        for c in comparisons:
            valid_mask = ~np.isnan(u_probs[c])
            p_match[valid_mask] *= m[c][gammas[c][valid_mask]]
            p_non_match[valid_mask] *= u_probs[c][valid_mask]
        expected_matches = pair_counts * (p_match / (p_match + p_non_match))

        new_match_share = expected_matches.sum() / pair_counts.sum()
        new_m = {
            c: _compute_level_shares(gammas[c], expected_matches, fallback=m[c])
            for c in comparisons
        }
        max_delta = max(
            [
                abs(new_match_share - match_share),
                *(np.abs(new_m[c] - m[c]).max() for c in comparisons),
            ]
        )
        match_share, m = new_match_share, new_m
        if max_delta < TOLERANCE:
            break
    fitted_m = {
        (c.column, gamma): float(m[c][gamma]) for c in comparisons for gamma in c.levels
    }
    return EMSessionResult(column, fitted_m, float(match_share), iteration)


def _initialize_m(comparison: Comparison) -> np.ndarray:
    num_lower_levels = comparison.top_level
    return np.array(
        [(1 - INITIAL_TOP_M) / num_lower_levels] * num_lower_levels + [INITIAL_TOP_M]
    )


def _compute_level_shares(
    gammas: np.ndarray, weights: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    non_null_mask = gammas != NULL_LEVEL
    totals = np.bincount(
        gammas[non_null_mask], weights[non_null_mask], minlength=len(fallback)
    )
    return totals / totals.sum() if totals.sum() > 0 else fallback
