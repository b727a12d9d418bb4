"""Unified customers: the connected components of linked records. A customer's id is its smallest record id."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from samefolk.functions.sql import array, inline, safe_divide, text
from samefolk.functions.text import digits, strip_formatting
from samefolk.operators.components import (
    connected_components,
    checkpoint_and_coalesce,
    map_to_leaders,
)
from samefolk.operators.frames import (
    add_columns,
    create_literal_df,
    union_by_name,
    summarize,
    fill_missing_groups,
)
from samefolk.operators.joins import lookup_join
from samefolk.operators.matches import UNORDERED_PAIR_KEYS
from samefolk.operators.platforms import CONTACT_FIELDS, RECORDS_PER_PLATFORM, Platforms
from samefolk.operators.value import VIP_THRESHOLD
from samefolk.session import checkpoint


def get_valid_links(links: DataFrame, platforms: Platforms) -> DataFrame:
    """Return the unordered links between two distinct, existing records, checkpointed for reuse."""
    records = platforms.stacked()
    valid_links = links.filter("id_low != id_high")
    for key in UNORDERED_PAIR_KEYS:
        record_ids = records.selectExpr(f"unique_id AS {key}")
        valid_links = lookup_join(
            valid_links,
            record_ids,
            key,
            how="left_semi",
            spread_by="id_low, id_high",
            counted_in=links,
        )
    return checkpoint(valid_links)


def assign_customers(platforms: Platforms, links: DataFrame) -> DataFrame:
    """Assign a ``customer_id`` to every record, using the links from ``get_valid_links``."""
    components = connected_components(links).selectExpr(
        "node AS unique_id", "leader AS customer_id"
    )
    members = lookup_join(platforms.stacked(), components, "unique_id")
    return add_columns(members, customer_id="coalesce(customer_id, unique_id)")


def add_cluster_sizes(members: DataFrame) -> DataFrame:
    """Add ``cluster_size``, the number of records with the same ``customer_id``."""
    duplicate_counts = summarize(
        members.filter("unique_id != customer_id"), "customer_id", joiners="count(*)"
    )
    with_counts = lookup_join(
        members, duplicate_counts, "customer_id", spread_by="unique_id"
    )
    return add_columns(with_counts, cluster_size="coalesce(joiners, 0) + 1").drop(
        "joiners"
    )


def build_golden_records(
    members: DataFrame, filler_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build one row per customer with monetary totals and the best value of each contact field.

    Survivorship rules, in order: prefer real values to blanks and placeholders, billing values (which are tied to
    a payment) to shop values, and longer values to shorter ones, so that a full name is chosen over initials.
    """

    def best_value_sql(field: str) -> str:
        placeholders = array(map(text, ["", *filler_values.get(field, ())]))
        priority = f"NOT array_contains({placeholders}, trim({field})), platform = 'billing', length({field})"
        return f"max(struct({priority}, {field})).{field}"

    return summarize(
        members,
        "customer_id",
        **RECORDS_PER_PLATFORM,
        order_count="coalesce(sum(order_count), 0)",
        total_spent="coalesce(sum(total_spent), 0)",
        lifetime_value="coalesce(sum(lifetime_value), 0)",
        subscription_active="coalesce(any(subscription_active), false)",
        **{field: best_value_sql(field) for field in CONTACT_FIELDS},
    )


def find_overmerged_customers(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return customers with multiple records on one platform, with their weakest link and highest-degree record."""
    endpoints = links.selectExpr(
        "explode(array(id_low, id_high)) AS unique_id", "match_probability"
    )
    degrees = summarize(
        endpoints, "unique_id", degree="count(*)", weakest="min(match_probability)"
    )
    cluster_stats = summarize(
        lookup_join(members, degrees, "unique_id", how="inner"),
        "customer_id",
        **RECORDS_PER_PLATFORM,
        links="sum(degree) DIV 2",
        weakest_link="min(weakest)",
        hub_id="min_by(unique_id, struct(-degree, unique_id))",
        hub_degree="max(degree)",
        distinct_emails="count(DISTINCT email)",
    )
    return cluster_stats.filter("shop_records > 1 OR billing_records > 1")


def compute_pairwise_accuracy(members: DataFrame) -> DataFrame:
    """Return one row of pairwise precision and recall for labelled records, computed from group sizes alone."""
    labelled = members.filter("true_customer_id IS NOT NULL")
    contingency_table = summarize(
        labelled, "customer_id", "true_customer_id", records="count(*)"
    )
    groupings_sql = inline(
        [
            {"is_label": "false", "id": "customer_id"},
            {"is_label": "true", "id": "true_customer_id"},
        ]
    )
    pair_count_sql = "records * (records - 1) DIV 2"
    groups = summarize(
        contingency_table.selectExpr("records", groupings_sql),
        "is_label",
        "id",
        records="sum(records)",
        parts="count(*)",
        correct_pairs=f"sum({pair_count_sql})",
    )
    totals = summarize(
        groups,
        clustered_pairs=f"sum({pair_count_sql}) FILTER (WHERE NOT is_label)",
        true_pairs=f"sum({pair_count_sql}) FILTER (WHERE is_label)",
        correct_pairs="sum(correct_pairs) FILTER (WHERE is_label)",
        mixed_clusters="count_if(parts > 1 AND NOT is_label)",
        split_entities="count_if(parts > 1 AND is_label)",
    )
    return totals.fillna(0).selectExpr(
        "clustered_pairs",
        "true_pairs",
        "correct_pairs",
        f"{safe_divide('correct_pairs', 'clustered_pairs')} AS pair_precision",
        f"{safe_divide('correct_pairs', 'true_pairs')} AS pair_recall",
        "mixed_clusters",
        "split_entities",
    )


def compute_value_metrics(members: DataFrame) -> DataFrame:
    """Return one row of customer value KPIs, counting each record and its monetary value once."""
    value = "sum(coalesce(total_spent, 0) + coalesce(lifetime_value, 0))"
    is_cross_platform = "shop_records > 0 AND billing_records > 0"
    hidden_value = f"coalesce(sum(value) FILTER (WHERE {is_cross_platform}), 0)"
    return summarize(
        summarize(members, "customer_id", **RECORDS_PER_PLATFORM, value=value),
        total_records="coalesce(sum(shop_records + billing_records), 0)",
        unique_customers="count(*)",
        duplicates_removed="coalesce(sum(shop_records + billing_records - 1), 0)",
        cross_platform_customers=f"count_if({is_cross_platform})",
        hidden_value=hidden_value,
        avg_value=safe_divide(hidden_value, f"count_if({is_cross_platform})"),
        vip_count=f"count_if({is_cross_platform} AND value > {VIP_THRESHOLD})",
    )


def summarize_customers_by_threshold(
    platforms: Platforms, links: DataFrame, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Summarize the clusters formed by the links from ``get_valid_links`` at or above each ``threshold_pct``.

    Lowering the threshold can only merge clusters, so each link is processed once, at the highest threshold it meets.
    """
    metrics = summarize(
        _cluster_sizes_by_threshold(links, threshold_pcts),
        "threshold_pct",
        duplicates_removed="sum(size - 1)",
        merged_customers="count(*)",
        larger_than_pairs="count_if(size > 2)",
        largest_cluster="max(size)",
    )
    all_thresholds = create_literal_df(
        links.sparkSession, [(pct,) for pct in threshold_pcts], "threshold_pct INT"
    )
    record_count = summarize(platforms.stacked(), records="count(*)").scalar()
    filled = fill_missing_groups(metrics, all_thresholds)
    return filled.withColumn(
        "unique_customers", record_count - filled.duplicates_removed
    )


def assign_households(members: DataFrame) -> DataFrame:
    """Return customers transitively linked by a shared address and phone, with their household id and size.

    Both fields are compared without formatting, and all-zero phones are ignored as placeholders. Each customer is
    linked to the smallest customer id with the same address and phone, so a large group yields one link per customer.
    """
    keys = ("place", "line")
    normalized = add_columns(
        members, place=strip_formatting("address"), line=digits("phone")
    )
    contacts = checkpoint(
        normalized.filter("place != '' AND line RLIKE '[1-9]'")
        .select("customer_id", *keys)
        .distinct()
    )
    shared_contacts = summarize(
        contacts, *keys, id_low="min(customer_id)", customers="count(*)"
    ).filter("customers > 1")
    links = lookup_join(
        contacts, shared_contacts, *keys, how="inner", spread_by="customer_id"
    )
    components = connected_components(
        checkpoint(links.selectExpr("id_low", "customer_id AS id_high"))
    )
    assignments = components.selectExpr(
        "explode(array(node, leader)) AS customer_id", "leader AS household_id"
    ).distinct()
    assignments = checkpoint(
        assignments.join(
            summarize(members, "customer_id", records="count(*)"), "customer_id"
        )
    )
    sizes = summarize(
        assignments,
        "household_id",
        household_customers="count(*)",
        household_records="sum(records)",
    )
    return lookup_join(
        assignments, sizes, "household_id", spread_by="customer_id"
    ).select("customer_id", *sizes.columns)


def _cluster_sizes_by_threshold(
    links: DataFrame, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Return each merged cluster's ``size`` per ``threshold_pct``. Clusters become nodes at the next lower threshold."""
    pending_links = links.select(*UNORDERED_PAIR_KEYS, "match_probability")
    clusters = links.selectExpr("id_low AS leader", "0L AS joiners").limit(0)
    sizes = [
        create_literal_df(links.sparkSession, [], "threshold_pct INT, size BIGINT")
    ]
    for pct in sorted(set(threshold_pcts), reverse=True):
        is_match = f"match_probability >= {pct} / 100"
        leaders, leader_rows = checkpoint_and_coalesce(
            connected_components(pending_links.filter(is_match))
        )
        remapped_clusters = map_to_leaders(
            clusters, leaders, "leader", leader_rows=leader_rows
        )
        partial_counts = union_by_name(
            remapped_clusters, leaders.selectExpr("leader", "1L AS joiners")
        )
        clusters, _ = checkpoint_and_coalesce(
            summarize(partial_counts, "leader", joiners="sum(joiners)")
        )
        sizes.append(
            clusters.selectExpr(f"{pct} AS threshold_pct", "joiners + 1 AS size")
        )
        if pct > min(threshold_pcts):
            remaining = map_to_leaders(
                pending_links.filter(f"NOT {is_match}"),
                leaders,
                *UNORDERED_PAIR_KEYS,
                leader_rows=leader_rows,
            )
            pending_links, _ = checkpoint_and_coalesce(
                remaining.filter("id_low != id_high")
            )
    return union_by_name(*sizes)
