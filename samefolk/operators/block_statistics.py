"""Compute the cost and recall of blocking rules from block sizes, without generating candidate pairs.

The number of pairs that satisfy a set of rules is shop records times billing records, summed over the values of the
combined blocking keys. Inclusion-exclusion then gives the pairs that satisfy one rule but none of the others. The cost
is linear in the number of records regardless of block size, so rules can be evaluated cheaply before linking.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from samefolk.functions.sql import array, inline, safe_divide, text
from samefolk.operators.blocking import BlockingRule, Side, block_on
from samefolk.operators.frames import add_columns, summarize
from samefolk.operators.platforms import RECORDS_PER_PLATFORM, Platforms

# A pair count as inclusion-exclusion terms: each rule set maps to the coefficient for pairs satisfying all its rules.
PairCount = Mapping[frozenset[BlockingRule], int]


def find_shared_blocks(
    platforms: Platforms, rules: Sequence[BlockingRule]
) -> DataFrame:
    """Count records and ``pairs`` per rule (``match_key``) and ``block`` of key values present on both platforms."""
    for rule in rules:
        if not rule.is_keys_only:
            raise ValueError(
                f"Pairs can be counted only for rules made of equalities alone: {rule.condition}"
            )

    def explode_blocking_keys(df: DataFrame, side: Side) -> DataFrame:
        blocks_expr = array(
            rule.if_keyed(side, array(f"string({key})" for key in rule.keys(side)))
            for rule in rules
        )
        return df.alias(side).selectExpr(
            f"posexplode({blocks_expr}) AS (match_key, block)"
        )

    keys_df = Platforms(
        explode_blocking_keys(platforms.shop, "l"),
        explode_blocking_keys(platforms.billing, "r"),
    ).stacked()
    block_sizes_df = summarize(
        keys_df.filter("block IS NOT NULL"),
        "match_key",
        "block",
        **RECORDS_PER_PLATFORM,
    )
    return add_columns(block_sizes_df, pairs="shop_records * billing_records").filter(
        "pairs > 0"
    )


def equal_shares(platforms: Platforms, columns: Sequence[str]) -> list[float | None]:
    """Return each column's exact match rate over cross-platform pairs of non-null values, or None if it has none."""
    fields_expr = array(f"string({column})" for column in columns)
    values_df = platforms.stacked().selectExpr(
        "platform", f"posexplode({fields_expr}) AS (field, value)"
    )
    value_counts_df = summarize(
        values_df.filter("value IS NOT NULL"), "field", "value", **RECORDS_PER_PLATFORM
    )
    rate_expr = "try_divide(sum(double(shop_records) * billing_records), double(sum(shop_records)) * sum(billing_records))"
    match_rates = dict(summarize(value_counts_df, "field", share=rate_expr).collect())
    return [match_rates.get(i) for i in range(len(columns))]


def find_largest_blocks(
    platforms: Platforms, rules: Sequence[BlockingRule], top_n: int
) -> DataFrame:
    """Return each rule's ``top_n`` blocks by pair count. Spark applies the limit in every task before the shuffle."""
    ranked_df = find_shared_blocks(platforms, rules).selectExpr(
        "match_key",
        "row_number() OVER (PARTITION BY match_key ORDER BY pairs DESC, block) AS block_rank",
        f"{array(text(rule.name) for rule in rules)}[match_key] AS rule_name",
        "array_join(block, ' | ') AS block_value",
        "shop_records",
        "billing_records",
        "pairs",
    )
    return ranked_df.filter(f"block_rank <= {top_n}")


def compute_rule_costs(
    platforms: Platforms, rules: Sequence[BlockingRule]
) -> DataFrame:
    """Return block and pair counts per rule, including the number of pairs not covered by earlier rules."""
    counts, block_aggs = {}, {}
    for i, rule in enumerate(rules):
        counts[f"pairs_{i}"] = build_pair_count(meet=[rule])
        counts[f"new_{i}"] = build_pair_count(meet=[rule], avoid=rules[:i])
        block_aggs[f"blocks_{i}"] = f"count_if(match_key = {i})"
        block_aggs[f"largest_{i}"] = f"coalesce(max(IF(match_key = {i}, pairs, 0)), 0)"
    report_rows = (
        {
            "match_key": i,
            "rule_name": text(rule.name),
            "blocks": f"blocks_{i}",
            "pairs": f"pairs_{i}",
            "largest_block_pairs": f"largest_{i}",
            "new_pairs": f"new_{i}",
            "cumulative_pairs": _cumulative_pairs_expr(i),
        }
        for i, rule in enumerate(rules)
    )
    return count_pairs(platforms, counts, first=rules, **block_aggs).selectExpr(
        inline(report_rows)
    )


def compute_rule_recall(
    platforms: Platforms, rules: Sequence[BlockingRule]
) -> DataFrame:
    """Return, per rule, the number of true matches it finds, the number only it finds, and the cumulative recall."""
    same_label = block_on("true_customer_id")
    counts = {"true_pairs": build_pair_count(meet=[same_label])}
    for i, rule in enumerate(rules):
        counts[f"found_{i}"] = build_pair_count(meet=[same_label, rule])
        counts[f"only_{i}"] = build_pair_count(
            meet=[same_label, rule], avoid=[*rules[:i], *rules[i + 1 :]]
        )
        counts[f"new_{i}"] = build_pair_count(meet=[same_label, rule], avoid=rules[:i])
    report_rows = (
        {
            "match_key": i,
            "rule_name": text(rule.name),
            "true_pairs": "true_pairs",
            "found_pairs": f"found_{i}",
            "only_pairs": f"only_{i}",
            "cumulative_recall": safe_divide(_cumulative_pairs_expr(i), "true_pairs"),
        }
        for i, rule in enumerate(rules)
    )
    return count_pairs(platforms, counts).selectExpr(inline(report_rows))


def count_candidates(platforms: Platforms, rules: Sequence[BlockingRule]) -> DataFrame:
    """Return one row with ``rule_pairs``, the number of cross-platform pairs that satisfy at least one rule."""
    counts = {
        f"new_{i}": build_pair_count(meet=[rule], avoid=rules[:i])
        for i, rule in enumerate(rules)
    }
    return count_pairs(platforms, counts).selectExpr(
        f"{_cumulative_pairs_expr(len(rules) - 1)} AS rule_pairs"
    )


def build_pair_count(
    meet: Sequence[BlockingRule], avoid: Sequence[BlockingRule] = ()
) -> PairCount:
    """Build the ``count_pairs`` terms for cross-platform pairs that satisfy all of ``meet`` and none of ``avoid``."""
    terms = Counter()
    for size in range(len(avoid) + 1):
        for subset in combinations(avoid, size):
            rules = {*meet, *subset}
            minimal_rules = frozenset(
                rule
                for rule in rules
                if not any(other.implies(rule) for other in rules)
            )
            terms[minimal_rules] += (-1) ** size
    return {rules: coefficient for rules, coefficient in terms.items() if coefficient}


def count_pairs(
    platforms: Platforms,
    counts: Mapping[str, PairCount],
    first: Sequence[BlockingRule] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Compute all ``counts`` with one shuffle and return them as a single row.

    Expressions in ``extra_aggs`` can refer to the rules in ``first`` as ``match_key`` 0, 1, and so on.
    """
    required_rule_sets = (rules for terms in counts.values() for rules in terms)
    rule_sets = list(
        dict.fromkeys([*(frozenset([rule]) for rule in first), *required_rule_sets])
    )
    count_aggs = {
        name: f"coalesce(sum(pairs * {array(terms.get(rules, 0) for rules in rule_sets)}[match_key]), 0)"
        for name, terms in counts.items()
    }
    return summarize(
        find_shared_blocks(platforms, [_combine_rules(rules) for rules in rule_sets]),
        **count_aggs,
        **extra_aggs,
    )


def _combine_rules(rules: Iterable[BlockingRule]) -> BlockingRule:
    return BlockingRule(
        "combined", " AND ".join(sorted(f"({rule.condition})" for rule in rules))
    )


def _cumulative_pairs_expr(last_index: int) -> str:
    return " + ".join(f"new_{i}" for i in range(last_index + 1))
