"""Data profiling of the customer tables before linkage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefolk.functions.sql import double, inline
from samefolk.functions.text import strip_formatting
from samefolk.operators.frames import (
    add_columns,
    add_columns_with_barrier,
    create_literal_df,
    union_by_name,
    summarize,
    fill_missing_groups,
)
from samefolk.operators.joins import lookup_join
from samefolk.operators.platforms import CONTACT_FIELDS, RECORDS_PER_PLATFORM, Platforms
from samefolk.session import checkpoint
from samefolk.settings import STANDARD_RULES

# Sketches of 2^16 hashes are exact below that cardinality, and have a standard error of 0.4% above it.
SKETCH_SIZE_LOG2 = 16

# Minimum record count for a hot key, regardless of its share of a small table.
MIN_HOT_RECORDS = 4

_KEY_NAMES = [rule.name for rule in STANDARD_RULES]
_NOISE_CATEGORIES = ("missing", "identical", "format_only", "different")


def profile_completeness(platforms: Platforms) -> DataFrame:
    """Count null, blank, distinct and duplicated values per platform and contact field."""
    unpivot_expr = inline(
        {"field_name": f"'{field}'", "value": field} for field in CONTACT_FIELDS
    )
    values = platforms.stacked().selectExpr("platform", unpivot_expr)
    metrics = summarize(
        summarize(values, "platform", "field_name", "value", holders="count(*)"),
        "platform",
        "field_name",
        records="sum(holders)",
        null_values="sum(holders) FILTER (WHERE value IS NULL)",
        blank_values="sum(holders) FILTER (WHERE trim(value) = '')",
        distinct_values="count(value)",
        top_count="max(holders) FILTER (WHERE value IS NOT NULL)",
        shared_records="sum(holders) FILTER (WHERE value IS NOT NULL AND holders > 1)",
    )
    return _fill_missing_platform_fields(metrics)


def reconcile_with_ground_truth(
    platforms: Platforms, ground_truth: DataFrame
) -> DataFrame:
    """Return one row with the expected match count if every record belongs to a known entity, plus discrepancy counts."""
    combined = union_by_name(
        platforms.stacked(),
        ground_truth.selectExpr("true_customer_id", "true AS is_truth"),
    )
    label_counts = summarize(
        combined,
        "true_customer_id",
        **RECORDS_PER_PLATFORM,
        truth_rows="count(is_truth)",
    )
    return summarize(
        add_columns(label_counts, records="shop_records + billing_records"),
        shop_records="sum(shop_records)",
        billing_records="sum(billing_records)",
        truth_rows="sum(truth_rows)",
        expected_matches="sum(records - truth_rows)",
        truth_entities="count_if(truth_rows > 0)",
        unlabelled_records="sum(records) FILTER (WHERE true_customer_id IS NULL)",
        unknown_label_records="sum(records) FILTER (WHERE true_customer_id IS NOT NULL AND truth_rows = 0)",
        unseen_entities="count_if(records = 0)",
    ).fillna(0)


def profile_noise(platforms: Platforms, ground_truth: DataFrame) -> DataFrame:
    """Compare observed values with the ground truth and count each noise category per platform and contact field.

    An entity may have any number of ground truth rows, so a direct join would fan out. Its min and max values are
    enough to classify nearly every record; the few unresolved ones are looked up against all of its values.
    """
    label_column = "true_customer_id"
    bound_exprs = {
        f"{agg}_{field}": f"{agg}(canonical_{field})"
        for field in CONTACT_FIELDS
        for agg in ("min", "max")
    }
    entity_bounds = checkpoint(summarize(ground_truth, label_column, **bound_exprs))
    observed_values = lookup_join(
        platforms.stacked(), entity_bounds, label_column, how="inner"
    ).selectExpr(
        "platform",
        label_column,
        inline(
            {"field_name": f"'{f}'", "value": f, "low": f"min_{f}", "high": f"max_{f}"}
            for f in CONTACT_FIELDS
        ),
    )
    category_expr = f"""
        CASE WHEN value IS NULL OR low IS NULL THEN 'missing'
             WHEN value IN (low, high) THEN 'identical'
             WHEN low != high THEN NULL
             WHEN {strip_formatting("value")} = {strip_formatting("low")} THEN 'format_only'
             ELSE 'different' END"""
    unresolved_keys = (
        f"IF(verdict IS NULL, {column}, NULL) AS {column}"
        for column in (label_column, "value")
    )
    groups = summarize(
        add_columns_with_barrier(observed_values, verdict=category_expr),
        "platform",
        "field_name",
        "verdict",
        *unresolved_keys,
        records="count(*)",
    )

    ambiguous_entities = entity_bounds.filter(
        " OR ".join(f"min_{field} != max_{field}" for field in CONTACT_FIELDS)
    ).select(label_column)
    unpivot_expr = inline(
        {"field_name": f"'{field}'", "value": f"canonical_{field}"}
        for field in CONTACT_FIELDS
    )
    canonical_values = lookup_join(
        ground_truth, ambiguous_entities, label_column, how="left_semi"
    ).selectExpr(label_column, unpivot_expr)
    for category, value_expr in (
        ("identical", "value"),
        ("format_only", strip_formatting("value")),
    ):
        lookup_df = canonical_values.selectExpr(
            label_column,
            "field_name",
            f"{value_expr} AS value",
            f"'{category}' AS {category}",
        ).distinct()
        groups = lookup_join(
            add_columns(groups, value=value_expr),
            lookup_df,
            label_column,
            "field_name",
            "value",
        )

    final_category_expr = "coalesce(verdict, identical, format_only, 'different')"
    totals = {
        name: f"sum(records) FILTER (WHERE {final_category_expr} = '{name}')"
        for name in _NOISE_CATEGORIES
    }
    return _fill_missing_platform_fields(
        summarize(groups, "platform", "field_name", **totals)
    )


def find_hot_keys(platforms: Platforms, min_share: float) -> DataFrame:
    """Find the standard blocking key values that occur in at least ``min_share`` of all records.

    The first pass builds a fixed-size frequent-items sketch per key (Karp, Shenker and Papadimitriou 2003), which
    has no false negatives. The second counts only those candidates, at most 2 / ``min_share`` per key, which bounds
    the broadcast size. The long tail of infrequent values is never shuffled.
    """
    keys = _select_blocking_keys(platforms)
    sketches = keys.freqItems(_KEY_NAMES, support=min_share / 2)
    candidate_keys = sketches.selectExpr(
        inline(
            {"key_name": f"'{name}'", "key_values": f"{name}_freqItems"}
            for name in _KEY_NAMES
        )
    ).selectExpr("key_name", "explode(key_values) AS key_value")

    values = keys.selectExpr(
        inline({"key_name": f"'{name}'", "key_value": name} for name in _KEY_NAMES)
    )
    candidate_rows = values.join(
        F.broadcast(candidate_keys), ["key_name", "key_value"], "left_semi"
    )
    min_records = summarize(
        keys, records=f"greatest(count(*) * {double(min_share)}, {MIN_HOT_RECORDS})"
    ).scalar()
    return summarize(
        candidate_rows, "key_name", "key_value", est_records="count(*)"
    ).filter(F.col("est_records") >= min_records)


def estimate_key_overlap(platforms: Platforms) -> DataFrame:
    """Estimate each standard blocking key's per-platform cardinality and overlap. Only sketches are shuffled."""
    values = _select_blocking_keys(platforms).selectExpr(
        "platform",
        inline({"key_name": f"'{name}'", "key_value": name} for name in _KEY_NAMES),
    )
    # Hash the values first because the sketch ignores empty strings, which are valid key values here.
    sketch_expr = f"theta_sketch_agg(xxhash64(key_value), {SKETCH_SIZE_LOG2})"
    # Merge sketches in groups of 256 partitions first, so that no single task has to merge them all.
    non_null_values = values.filter("key_value IS NOT NULL").selectExpr(
        "*", "spark_partition_id() DIV 256 AS tasks"
    )
    partial_sketches = summarize(
        non_null_values, "key_name", "platform", "tasks", sketch=sketch_expr
    )
    sketches = summarize(
        partial_sketches,
        "key_name",
        "platform",
        sketch=f"theta_union_agg(sketch, {SKETCH_SIZE_LOG2})",
    )
    estimates = summarize(
        sketches,
        "key_name",
        shop_distinct="max(theta_sketch_estimate(sketch)) FILTER (WHERE platform = 'shop')",
        billing_distinct="max(theta_sketch_estimate(sketch)) FILTER (WHERE platform = 'billing')",
        union_distinct=f"theta_sketch_estimate(theta_union_agg(sketch, {SKETCH_SIZE_LOG2}))",
    )
    all_keys = create_literal_df(
        values.sparkSession, [(name,) for name in _KEY_NAMES], "key_name STRING"
    )
    overlap_expr = "greatest(shop_distinct + billing_distinct - union_distinct, 0)"
    return add_columns(
        fill_missing_groups(estimates, all_keys), shared_distinct=overlap_expr
    )


def _select_blocking_keys(platforms: Platforms) -> DataFrame:
    key_exprs = (f"{rule.keys('l')[0]} AS {rule.name}" for rule in STANDARD_RULES)
    return platforms.stacked().alias("l").selectExpr("platform", *key_exprs)


def _fill_missing_platform_fields(metrics: DataFrame) -> DataFrame:
    groups = [
        (platform, field) for platform in Platforms._fields for field in CONTACT_FIELDS
    ]
    return fill_missing_groups(
        metrics,
        create_literal_df(
            metrics.sparkSession, groups, "platform STRING, field_name STRING"
        ),
    )
