"""Match quality metrics for the customers who are hardest to link.

In scenario A, the customer moved and kept only their name and email local part. In B, they changed name and email
but did not move. In C, only their name is unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from samefolk.functions.sql import inline
from samefolk.functions.text import local_part
from samefolk.operators.block_statistics import count_pairs, build_pair_count
from samefolk.operators.blocking import BlockingRule, block_on, first_rule_met
from samefolk.operators.frames import (
    add_columns,
    combine_summaries,
    union_by_name,
    summarize,
)
from samefolk.operators.linking import with_records
from samefolk.operators.matches import filter_cross_platform, get_best_scores
from samefolk.operators.platforms import RECORDS_PER_PLATFORM, Platforms, is_hard_case
from samefolk.operators.validation import SAME_CUSTOMER
from samefolk.settings import Thresholds

# Rules that classify two records of the same customer into a scenario. The first matching rule applies.
_SCENARIO_RULES = {
    "B": block_on("phone", "address"),
    "A": BlockingRule(
        "mailbox_name", f"{local_part('l.email')} = {local_part('r.email')}"
    ),
    "C": block_on("true_customer_id"),
}


def filter_hard_case_pairs(labelled_pairs: DataFrame) -> DataFrame:
    """Return pairs with a hard-case record on either side, whether or not they are true matches."""
    return labelled_pairs.filter(
        f"{is_hard_case('true_customer_id_l')} OR {is_hard_case('true_customer_id_r')}"
    )


def summarize_hard_cases(
    labelled_pairs: DataFrame, platforms: Platforms, thresholds: Thresholds
) -> DataFrame:
    """Return one row with hard-case match counts by tier and the number of hard-case customers missed.

    ``missed_estimate`` assumes two records per customer and no false positives, so it can be negative.
    ``missed_entities`` counts hard-case customers who exist on both platforms but have no cross-platform match.
    """
    match_counts = summarize(
        filter_hard_case_pairs(labelled_pairs),
        hard_matches="count(*)",
        auto_merged=f"count_if({thresholds.merges()})",
        found=f"count(DISTINCT IF({SAME_CUSTOMER} AND platform_l != platform_r, true_customer_id_l, NULL))",
    )
    customer_counts = summarize(
        summarize(
            platforms.only_hard_cases().stacked(),
            "true_customer_id",
            **RECORDS_PER_PLATFORM,
        ),
        hard_records="coalesce(sum(shop_records + billing_records), 0)",
        findable="count_if(shop_records > 0 AND billing_records > 0)",
    )
    return combine_summaries(match_counts, customer_counts).selectExpr(
        "hard_records",
        "hard_matches",
        "auto_merged",
        "hard_matches - auto_merged AS queued",
        "hard_records DIV 2 - hard_matches AS missed_estimate",
        "findable - found AS missed_entities",
    )


def compute_recall_by_scenario(
    match_files: DataFrame,
    platforms: Platforms,
    blocking_rules: Sequence[BlockingRule],
    thresholds: Thresholds,
) -> DataFrame:
    """Count the true hard-case pairs per scenario, those found by blocking, and their outcomes in the saved matches.

    True pairs are counted from block sizes and never materialized; only the saved pairs are evaluated individually.
    """
    hard_cases = platforms.only_hard_cases()
    same_label = block_on("true_customer_id")
    rules = list(_SCENARIO_RULES.values())
    counts = {}
    for i, name in enumerate(_SCENARIO_RULES):
        counts[f"true_{name}"] = build_pair_count(
            meet=[same_label, rules[i]], avoid=rules[:i]
        )
        counts[f"unblocked_{name}"] = build_pair_count(
            meet=[same_label, rules[i]], avoid=[*rules[:i], *blocking_rules]
        )

    matches = filter_cross_platform(
        get_best_scores(match_files.filter(thresholds.keeps())),
        hard_cases.each(_pack_record_struct),
    )
    true_pairs = matches.selectExpr(
        "record_l AS l", "record_r AS r", "match_probability"
    ).filter(same_label.condition)
    aggs = {}
    for i, name in enumerate(_SCENARIO_RULES):
        aggs[f"kept_{name}"] = f"count_if(sign = {i})"
        aggs[f"merged_{name}"] = f"count_if(sign = {i} AND {thresholds.merges()})"

    totals = combine_summaries(
        count_pairs(hard_cases, counts),
        summarize(add_columns(true_pairs, sign=first_rule_met(rules)), **aggs),
    )
    report_rows = (
        {
            "scenario": f"'{name}'",
            "true_pairs": f"true_{name}",
            "candidates": f"true_{name} - unblocked_{name}",
            "auto_merged": f"merged_{name}",
            "queued": f"kept_{name} - merged_{name}",
            "missed": f"true_{name} - kept_{name}",
        }
        for name in sorted(_SCENARIO_RULES)
    )
    return totals.selectExpr(inline(report_rows))


def classify_outcomes(
    scored_candidates: DataFrame, platforms: Platforms, thresholds: Thresholds
) -> DataFrame:
    """For each hard-case label, return whether blocking paired its records, their best score, and the ``outcome``."""
    hard_cases = platforms.only_hard_cases().each(
        lambda records: records.select("unique_id", "true_customer_id")
    )
    true_pairs = with_records(scored_candidates, *hard_cases).filter(SAME_CUSTOMER)
    scores = union_by_name(
        hard_cases.stacked(),
        true_pairs.selectExpr(
            "true_customer_id_l AS true_customer_id", "match_probability"
        ),
    )
    best_scores = summarize(
        scores,
        "true_customer_id",
        is_candidate="count(match_probability) > 0",
        best_probability="max(match_probability)",
    )
    return add_columns(
        best_scores, outcome=thresholds.tier("best_probability", otherwise="missed")
    )


def _pack_record_struct(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "unique_id", "struct(true_customer_id, email, phone, address) AS record"
    )
