"""Combined value metrics for customers matched across both platforms.

These metrics are computed per pair: a record in two pairs contributes its amount to both. See
``samefolk.operators.customers`` for metrics that count each record once. Amounts use decimal types throughout, so
sums are exact to the cent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samefolk.functions.sql import inline, safe_divide
from samefolk.functions.text import split_camel_case
from samefolk.operators.frames import (
    add_columns,
    create_literal_df,
    combine_summaries,
    summarize,
    fill_missing_groups,
)
from samefolk.operators.joins import lookup_join
from samefolk.operators.linking import get_skew_join_options
from samefolk.operators.platforms import Platforms

# A customer is a VIP if their combined value is strictly above this threshold.
VIP_THRESHOLD = 2_000

# Label and inclusive upper bound of each value range. Lower bounds are exclusive, except that the first includes 0.
VALUE_RANGES = {
    "$0-500": 500,
    "$500-1K": 1_000,
    "$1K-2K": 2_000,
    "$2K-3K": 3_000,
    "$3K-5K": 5_000,
    "$5K+": 10_000,
}

# Customer types by the platform with the higher revenue; ties count as shop.
CUSTOMER_TYPES = {
    "all": "true",
    "shop_primary": "shop_spent >= billing_value",
    "billing_primary": "billing_value > shop_spent",
}

# User-facing columns and their export headers.
DISPLAY_LABELS = {
    "name": "Name",
    "email": "Email",
    "shop_spent": "Shop Spent",
    "billing_value": "Billing Value",
    "total_value": "Total Value",
    "confidence_pct": "Confidence",
}

HAS_VALUE = "(shop_spent > 0 OR billing_value > 0)"

# Additive aggregates over the output of ``with_values``.
VALUE_TOTALS = {
    "duplicates_found": "count(*)",
    "valued_pairs": f"count_if({HAS_VALUE})",
    "shop_total": f"coalesce(sum(shop_spent) FILTER (WHERE {HAS_VALUE}), 0)",
    "billing_total": f"coalesce(sum(billing_value) FILTER (WHERE {HAS_VALUE}), 0)",
    "hidden_value": f"coalesce(sum(total_value) FILTER (WHERE {HAS_VALUE}), 0)",
    "vip_count": f"count_if(total_value > {VIP_THRESHOLD})",
}


def with_values(matches: DataFrame, platforms: Platforms) -> DataFrame:
    """Add ``shop_uid``, ``billing_uid``, each side's amount (0 if unknown) and ``total_value`` to each match."""
    shop_is_left = "contains(unique_id_l, 'SHOP')"
    pairs = add_columns(
        matches,
        shop_uid=f"IF({shop_is_left}, unique_id_l, unique_id_r)",
        billing_uid=f"IF({shop_is_left}, unique_id_r, unique_id_l)",
    )
    skew_options = get_skew_join_options(pairs)
    for records, join_key, amount_col in zip(
        platforms, ("shop_uid", "billing_uid"), ("total_spent", "lifetime_value")
    ):
        pairs = lookup_join(
            pairs,
            records.selectExpr(f"unique_id AS {join_key}", amount_col),
            join_key,
            **skew_options,
        )
    return with_total_value(pairs, "total_spent", "lifetime_value")


def with_total_value(
    pairs: DataFrame, shop_amount_col: str, billing_amount_col: str
) -> DataFrame:
    """Replace the two amount columns with ``shop_spent`` and ``billing_value`` (0 if null) and add ``total_value``."""
    shop = f"coalesce({shop_amount_col}, 0)"
    billing = f"coalesce({billing_amount_col}, 0)"
    enriched_pairs = add_columns(
        pairs, shop_spent=shop, billing_value=billing, total_value=f"{shop} + {billing}"
    )
    return enriched_pairs.drop(shop_amount_col, billing_amount_col)


def get_matched_customers(
    pair_values: DataFrame, customer_type: str = "all"
) -> DataFrame:
    """Return the pairs of ``customer_type`` with a positive amount on either side, adding the display columns."""
    if customer_type not in CUSTOMER_TYPES:
        raise ValueError(
            f"Unknown customer type '{customer_type}'; choose from {list(CUSTOMER_TYPES)}."
        )
    return add_columns(
        pair_values.filter(f"{HAS_VALUE} AND {CUSTOMER_TYPES[customer_type]}"),
        name=split_camel_case("name_l"),
        email="email_l",
        confidence_pct="100 * match_probability",
    )


def compute_kpis(pair_values: DataFrame, platforms: Platforms) -> DataFrame:
    """Return a single row with record, duplicate and unique customer counts, and the value of the duplicates."""
    record_count = summarize(platforms.stacked(), total_records="count(*)")
    return combine_summaries(
        record_count, summarize(pair_values, **VALUE_TOTALS)
    ).selectExpr(
        "total_records",
        "duplicates_found",
        "total_records - duplicates_found AS unique_customers",
        f"{safe_divide('100 * duplicates_found', 'total_records')} AS reduction_pct",
        "hidden_value",
        f"{safe_divide('hidden_value', 'duplicates_found')} AS avg_value",
    )


def get_file_position_columns(customers: DataFrame) -> list[str]:
    """Return the available columns that identify a customer's source row in the match files."""
    return [name for name in ("source_file", "row_id") if name in customers.columns]


def get_value_sort_order(customers: DataFrame) -> list[Column | str]:
    """Return sort keys for descending total value, breaking ties by position in the match files."""
    return [F.desc("total_value"), *get_file_position_columns(customers)]


def get_top_customers(customers: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` customers by value with their ``value_rank``. Each task keeps only its local top ``n``."""
    sort_order = get_value_sort_order(customers)
    top_customers = customers.orderBy(*sort_order).limit(n)
    return top_customers.withColumn(
        "value_rank", F.row_number().over(Window.orderBy(*sort_order))
    )


def search(
    customers: DataFrame,
    pattern: str,
    literal: bool = False,
    unicode_case: bool = False,
) -> DataFrame:
    """Return the customers whose name or email contains ``pattern``, a regex unless ``literal`` is set.

    Matching is case-insensitive for ASCII letters, or for all letters if ``unicode_case`` is set.
    """
    if literal:
        pattern = r"\Q" + pattern.replace(r"\E", r"\E\\E\Q") + r"\E"
    pattern = ("(?iu)" if unicode_case else "(?i)") + pattern
    return customers.filter(
        F.col("name").rlike(pattern) | F.col("email").rlike(pattern)
    )


def revenue_split(customers: DataFrame) -> DataFrame:
    """Return the customer count, revenue per platform and combined revenue for each customer type."""
    metrics = dict(
        customers="1",
        shop_total="shop_spent",
        billing_total="billing_value",
        combined_total="total_value",
    )
    totals = {
        f"{kind}_{name}": f"coalesce(sum({amount}) FILTER (WHERE {condition}), 0)"
        for kind, condition in CUSTOMER_TYPES.items()
        for name, amount in metrics.items()
    }
    rows = (
        {"customer_type": f"'{kind}'", **{name: f"{kind}_{name}" for name in metrics}}
        for kind in CUSTOMER_TYPES
    )
    return summarize(customers, **totals).selectExpr(inline(rows))


def compute_value_distribution(customers: DataFrame) -> DataFrame:
    """Count customers per value range, including empty ranges. Totals outside all ranges are excluded."""
    ranges = create_literal_df(
        customers.sparkSession,
        enumerate(VALUE_RANGES, start=1),
        "bin_no INT, value_range STRING",
    )
    return fill_missing_groups(
        summarize(
            customers, f"{_value_range_sql()} AS value_range", customers="count(*)"
        ),
        ranges,
    )


def filter_by_value_range(customers: DataFrame, label: str) -> DataFrame:
    """Return the customers in one bin of ``compute_value_distribution``."""
    if label not in VALUE_RANGES:
        raise ValueError(
            f"Unknown value range '{label}'; choose from {list(VALUE_RANGES)}."
        )
    return customers.filter(f"{_value_range_sql()} = '{label}'")


def count_audience_segments(customers: DataFrame) -> DataFrame:
    """Return a single row counting VIPs to retarget, cross-sell targets and customers paying on both platforms."""
    return summarize(
        customers,
        valued_pairs="count(*)",
        vip_count=VALUE_TOTALS["vip_count"],
        cross_sell_count="count_if(billing_value > 0)",
        both_platforms_count="count_if(shop_spent > 0 AND billing_value > 0)",
    )


def _value_range_sql() -> str:
    when_clauses = " ".join(
        f"WHEN total_value <= {bound} THEN '{label}'"
        for label, bound in VALUE_RANGES.items()
    )
    return f"CASE WHEN total_value < 0 THEN NULL {when_clauses} END"
