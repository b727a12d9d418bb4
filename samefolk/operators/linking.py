"""End-to-end record linkage: blocking, comparison, scoring and tier assignment."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from samefolk.operators import training
from samefolk.operators.blocking import block_join, build_self_join_rules, probe_join
from samefolk.operators.comparison import (
    Comparison,
    gamma_columns,
    add_agreement_levels,
)
from samefolk.operators.frames import add_columns
from samefolk.operators.joins import lookup_join
from samefolk.operators.model import LinkageModel
from samefolk.operators.patterns import count_patterns
from samefolk.operators.platforms import CONTACT_FIELDS, Platforms
from samefolk.operators.scoring import (
    count_predictions,
    get_frequency_columns,
    filter_and_assign_tiers,
    predict,
    score,
    with_term_frequencies,
)
from samefolk.session import background, checkpoint, get_max_shuffle_partitions
from samefolk.settings import DEDUPE_ONLY, LinkSettings, Thresholds

PAIR_KEYS = ("unique_id_l", "unique_id_r")


class LinkageResult(NamedTuple):
    """A trained model, all scored candidate pairs, and the matches joined to both of their records."""

    model: LinkageModel
    scored_candidates: DataFrame
    matches: DataFrame


def link(
    platforms: Platforms,
    model: LinkageModel,
    settings: LinkSettings,
    thresholds: Thresholds,
    counted_by: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the pairs that ``model`` assigns to the auto-merge or review tier, with both records and the evidence.

    If only counts are needed, pass ``counted_by``, a mapping of column names to SQL expressions over a pair. The result
    then holds those columns and a ``pairs`` count instead of the records, which are shuffled only for blocking.
    """
    platforms = platforms.without_fillers(settings.filler_values)
    all_records = platforms.stacked()
    if counted_by is not None:
        sides = platforms.named()
        rules = settings.blocking_rules
        if settings.link_mode == DEDUPE_ONLY:
            sides = (all_records, all_records)
            rules = build_self_join_rules(rules)
        # Each task holds aggregation state as well as its sorted records, so halve the records per task.
        candidates = block_join(
            *sides,
            rules,
            tasks=2 * get_max_shuffle_partitions(all_records.sparkSession),
        )
        return count_predictions(
            candidates, all_records, model, settings.comparisons, thresholds, counted_by
        )
    if settings.link_mode == DEDUPE_ONLY:
        records = with_term_frequencies(all_records, all_records, settings.comparisons)
        candidates = block_join(
            records,
            records,
            build_self_join_rules(settings.blocking_rules),
            counted_in=[all_records] * 2,
        )
        # Reading the same columns from both sides lets them reuse one shuffle.
        candidates = _coalesce_term_frequencies(candidates, settings.comparisons)
    else:
        shop, billing = platforms.named()
        billing = with_term_frequencies(billing, all_records, settings.comparisons)
        candidates = block_join(
            shop, billing, settings.blocking_rules, counted_in=platforms
        )
    return predict(candidates, model, settings.comparisons, thresholds)


def link_batch(
    new: Platforms,
    existing: Platforms,
    model: LinkageModel,
    settings: LinkSettings,
    thresholds: Thresholds,
    row_id: str = "unique_id",
) -> DataFrame:
    """Link ``new`` records to ``existing`` records of the other platform, scoring them as ``link`` does.

    ``existing`` holds the records that share a block with a new record. Both inputs must already have the columns
    added by ``with_term_frequencies``.
    """
    candidates = probe_join(
        new, existing, settings.blocking_rules, row_id, narrowed=True
    )
    candidates = _coalesce_term_frequencies(candidates, settings.comparisons)
    return predict(candidates, model, settings.comparisons, thresholds)


def train_and_link(
    platforms: Platforms, settings: LinkSettings, thresholds: Thresholds
) -> LinkageResult:
    """Train a model on the two platforms and use it to link them. Raises ``ValueError`` if either is empty.

    Computing agreement levels is the expensive step, so it runs once for both training and scoring. Only ids and
    evidence are checkpointed; the full records are joined back to the few pairs that match.
    """
    if settings.link_mode == DEDUPE_ONLY:
        raise ValueError(
            "Training uses cross-platform pairs; train in link_only mode and dedupe with that model."
        )
    sizes = platforms.sizes().require_records()
    platforms = platforms.without_fillers(settings.filler_values)
    comparisons = settings.comparisons
    rules = settings.blocking_rules
    conditions = {rule.condition for rule in rules}
    training_only_rules = [
        rule
        for rule in training.get_training_rules(settings)
        if rule.condition not in conditions
    ]

    with background(platforms.shop.sparkSession) as submit:
        u_future = submit(training.chance_agreement, platforms, sizes, settings)
        right = with_term_frequencies(
            platforms.billing, platforms.stacked(), comparisons
        )
        compared_pairs = add_agreement_levels(
            block_join(
                platforms.shop,
                right,
                [*rules, *training_only_rules],
                counted_in=platforms,
            ),
            comparisons,
        )
        evidence_columns = [
            *gamma_columns(comparisons),
            *get_frequency_columns(comparisons),
        ]
        compared_pairs = checkpoint(
            compared_pairs.select(*PAIR_KEYS, "match_key", *evidence_columns)
        )
        patterns = training.collect_patterns(
            count_patterns(compared_pairs, comparisons)
        )

    model = training.fit_model(patterns, u_future.result(), sizes, settings)
    scored_pairs = score(
        compared_pairs.filter(f"match_key < {len(rules)}"), model, comparisons
    )
    matches = with_records(
        filter_and_assign_tiers(scored_pairs, thresholds), *platforms.named()
    )
    return LinkageResult(model, scored_pairs, checkpoint(matches))


def with_records(
    pairs: DataFrame, left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each pair to its two records, suffixing their columns with ``_l`` and ``_r``."""
    skew_options = get_skew_join_options(pairs)
    for side, records in (("l", left), ("r", right)):
        suffixed = records.toDF(*(f"{column}_{side}" for column in records.columns))
        pairs = lookup_join(
            pairs, suffixed, f"unique_id_{side}", how=how, **skew_options
        )
    return pairs


def get_skew_join_options(pairs: DataFrame) -> dict[str, Any]:
    """Return the ``lookup_join`` options that mitigate skew when a record on either side appears in many pairs."""
    return {
        "spread_by": ", ".join(
            name for name in (*PAIR_KEYS, "row_id") if name in pairs.columns
        ),
        "counted_in": pairs,
    }


def get_match_file_columns(
    matches: DataFrame, comparisons: Sequence[Comparison]
) -> list[str]:
    """Return the columns of a match file: ids, score and tier, compared values, and supporting evidence."""
    fields = dict.fromkeys(
        [
            "platform",
            *CONTACT_FIELDS,
            *(comparison.column for comparison in comparisons),
        ]
    )
    return [
        *PAIR_KEYS,
        "match_weight",
        "match_probability",
        "tier",
        "match_key",
        *(f"{field}_{side}" for field in fields for side in "lr"),
        *gamma_columns(comparisons),
        *get_frequency_columns(comparisons),
        *(column for column in matches.columns if column.startswith("weight_")),
    ]


def _coalesce_term_frequencies(
    pairs: DataFrame, comparisons: Sequence[Comparison]
) -> DataFrame:
    column_pairs = zip(
        get_frequency_columns(comparisons, "l"), get_frequency_columns(comparisons, "r")
    )
    return add_columns(
        pairs, **{right: f"coalesce({left}, {right})" for left, right in column_pairs}
    )
