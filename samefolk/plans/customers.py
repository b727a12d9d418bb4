"""Jobs that cluster linked records into unified customers and audit the resulting clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from samefolk.incremental.customers import CustomerMap
from samefolk.operators import customers
from samefolk.operators.bridges import find_bridges
from samefolk.operators.feed import get_latest_changes
from samefolk.operators.frames import cast_money_to_double, union_by_name, summarize
from samefolk.operators.joins import lookup_join
from samefolk.operators.linking import get_match_file_columns, train_and_link
from samefolk.operators.matches import (
    UNORDERED_PAIR_KEYS,
    get_best_scores,
    with_unordered_keys,
)
from samefolk.operators.platforms import Platforms
from samefolk.operators.review import (
    STATUS,
    get_approved_links,
    get_ever_approved_links,
    latest_verdicts,
    exclude_rejected_links,
)
from samefolk.session import checkpoint
from samefolk.settings import (
    STANDARD_SETTINGS,
    STANDARD_THRESHOLDS,
    POS_PLACEHOLDERS,
    LinkSettings,
    Thresholds,
)
from samefolk.sources.inputs import MONEY_COLUMNS, DataFolder
from samefolk.sources.outputs import OutputFolder, RunOutput
from samefolk.sources.schemas import (
    AUTO_MATCHES,
    CUSTOMER_FEED,
    MODEL_LEVELS,
    REVIEW_DECISIONS,
    REVIEW_MATCHES,
)


def resolve_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: LinkSettings = STANDARD_SETTINGS,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Run entity resolution end to end: train, link, apply review decisions, merge records and report KPIs.

    Links are the auto-merge pairs that were not rejected plus the accepted review pairs. The model, both match tiers,
    pending review pairs, unified customers, customer map and KPIs are published together.
    """
    data = DataFolder(spark, data_dir)
    platforms = data.platforms(needs=MONEY_COLUMNS)
    verdicts = latest_verdicts(data.read(REVIEW_DECISIONS))
    model, _, matches = train_and_link(platforms, settings, thresholds)
    matches = matches.select(get_match_file_columns(matches, settings.comparisons))
    matches_with_verdicts = lookup_join(
        with_unordered_keys(matches), verdicts, *UNORDERED_PAIR_KEYS
    )
    links = matches_with_verdicts.filter(
        f"IF({thresholds.merges()}, {STATUS} != 'rejected', {STATUS} = 'accepted')"
    )
    pending = matches_with_verdicts.filter(
        f"NOT {thresholds.merges()} AND {STATUS} = 'pending'"
    )
    with OutputFolder(spark, output_dir, "resolve_customers").publish() as output:
        output.table(MODEL_LEVELS.name, model.to_table(spark))
        output.tiers(matches)
        output.table("pending_review", pending.select(matches.columns))
        members = _write_customers(platforms, links, output)
        output.json(
            "kpi_snapshot",
            cast_money_to_double(customers.compute_value_metrics(members))
            .first()
            .asDict(),
        )
    totals = output.stored("unified_customers").selectExpr(
        "customer_id",
        "shop_records + billing_records AS cluster_size",
        "total_spent + lifetime_value AS customer_value",
    )
    resolved = lookup_join(
        output.stored("customer_map"), totals, "customer_id", spread_by="unique_id"
    )
    return cast_money_to_double(resolved.select("unique_id", *totals.columns))


def unify_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    matches_dir: str | None = None,
) -> DataFrame:
    """Merge auto-matched and analyst-approved records into one golden record per customer.

    Publishes the unified customers together with the record-to-customer map.
    """
    platforms = DataFolder(spark, data_dir).platforms(needs=MONEY_COLUMNS)
    with OutputFolder(spark, output_dir, "unify_customers").publish() as output:
        _write_customers(
            platforms, _load_all_links(spark, data_dir, matches_dir), output
        )
    return cast_money_to_double(output.stored("unified_customers"))


def customer_clusters(
    spark: SparkSession, data_dir: str, *, matches_dir: str | None = None
) -> DataFrame:
    """Map every record to a customer using the connected components of the auto-merge and approved links."""
    members = _assign_customer_ids(
        DataFolder(spark, data_dir).platforms(),
        _load_all_links(spark, data_dir, matches_dir),
    )
    members = checkpoint(members.select("unique_id", "customer_id"))
    return customers.add_cluster_sizes(members).select(
        "unique_id", "customer_id", "cluster_size"
    )


def overmerged_clusters(
    spark: SparkSession, data_dir: str, *, matches_dir: str | None = None
) -> DataFrame:
    """Find auto-merged customers with several records on one platform, to audit transitive chains and hub records."""
    platforms = DataFolder(spark, data_dir).platforms()
    links = customers.get_valid_links(
        get_best_scores(_load_auto_links(spark, data_dir, matches_dir)), platforms
    )
    return customers.find_overmerged_customers(
        customers.assign_customers(platforms, links), links
    )


def bridge_links(
    spark: SparkSession, data_dir: str, *, matches_dir: str | None = None
) -> DataFrame:
    """Find bridge edges in auto-merged clusters of three or more records, as candidates for undoing false merges."""
    platforms = DataFolder(spark, data_dir).platforms()
    bridges = find_bridges(
        customers.get_valid_links(
            get_best_scores(_load_auto_links(spark, data_dir, matches_dir)), platforms
        )
    )
    return bridges.select(
        *UNORDERED_PAIR_KEYS,
        "customer_id",
        "match_probability",
        "low_records",
        "high_records",
    )


def household_groups(
    spark: SparkSession, data_dir: str, *, matches_dir: str | None = None
) -> DataFrame:
    """Group distinct customers who share an address and phone number, and are therefore prone to false matches."""
    members = _assign_customer_ids(
        DataFolder(spark, data_dir).platforms(),
        _load_all_links(spark, data_dir, matches_dir),
    )
    return customers.assign_households(
        checkpoint(members.select("customer_id", "address", "phone"))
    )


def cluster_accuracy(
    spark: SparkSession, data_dir: str, *, matches_dir: str | None = None
) -> DataFrame:
    """Compute pairwise precision and recall over the transitive closure of the auto-merge links."""
    platforms = DataFolder(spark, data_dir).platforms()
    return customers.compute_pairwise_accuracy(
        _assign_customer_ids(platforms, _load_auto_links(spark, data_dir, matches_dir))
    )


def unified_value_kpis(
    spark: SparkSession, data_dir: str, *, matches_dir: str | None = None
) -> DataFrame:
    """Compute value KPIs over auto-merged customers, so that no record's amount is double-counted."""
    platforms = DataFolder(spark, data_dir).platforms(needs=MONEY_COLUMNS)
    return cast_money_to_double(
        customers.compute_value_metrics(
            _assign_customer_ids(
                platforms, _load_auto_links(spark, data_dir, matches_dir)
            )
        )
    )


def clusters_by_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    matches_dir: str | None = None,
    percents: Sequence[int] = (75, 80, 85, 90, 95, 99),
) -> DataFrame:
    """Report customer counts and cluster sizes at each auto-merge threshold.

    Pairwise precision understates the risk of a lower threshold, because one false link merges two entire clusters.
    """
    platforms = DataFolder(spark, data_dir).platforms()
    links = customers.get_valid_links(
        get_best_scores(DataFolder(spark, matches_dir or data_dir).match_files()),
        platforms,
    )
    return customers.summarize_customers_by_threshold(platforms, links, percents)


def incremental_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    matches_dir: str | None = None,
) -> DataFrame:
    """Merge approved review pairs into the stored customer map and return the superseded customer ids.

    ``old_customer_map`` reflects the records and auto-merge links; ``customer_map`` also includes approved links.
    Only customers affected by a change are recomputed, so rerunning with the same links writes nothing.
    """
    platforms = DataFolder(spark, data_dir).platforms()
    auto_links = _load_auto_links(spark, data_dir, matches_dir)
    before = (platforms, auto_links)
    after = (
        platforms,
        union_by_name(auto_links, _load_approved_links(spark, data_dir, matches_dir)),
    )
    id_mapping = _map_old_to_new_customer_ids(
        OutputFolder(spark, output_dir, "incremental_clusters"), before, after
    )
    reassigned = id_mapping.filter("old_customer_id != new_customer_id")
    return summarize(
        reassigned, "old_customer_id", "new_customer_id", moved_records="count(*)"
    )


def relink_after_rejections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    matches_dir: str | None = None,
) -> DataFrame:
    """Recluster stored customers after link rejections or record deletions, and return all records of changed clusters.

    ``old_customer_map`` is built from every link that was ever auto-merged or approved, and ``customer_map`` from
    the records and links that are still active. Deleted records have a null ``new_customer_id``.
    """
    data = DataFolder(spark, data_dir)
    auto_links = _load_auto_links(spark, data_dir, matches_dir)
    platforms = data.platforms()
    decisions = data.read(REVIEW_DECISIONS)
    review_queue = DataFolder(spark, matches_dir or data_dir).read(REVIEW_MATCHES)
    verdicts = latest_verdicts(decisions)
    deleted_ids = checkpoint(
        get_latest_changes(data.read(CUSTOMER_FEED))
        .filter("deleted")
        .select("unique_id")
    )
    active_records = platforms.each(
        lambda df: df.join(deleted_ids, "unique_id", "left_anti")
    )
    id_mapping = _map_old_to_new_customer_ids(
        OutputFolder(spark, output_dir, "relink_after_rejections"),
        before=(
            platforms,
            union_by_name(auto_links, get_ever_approved_links(decisions, review_queue)),
        ),
        after=(
            active_records,
            union_by_name(
                exclude_rejected_links(auto_links, verdicts),
                get_approved_links(verdicts, review_queue),
            ),
        ),
    )
    changed_customer_ids = (
        id_mapping.filter("old_customer_id IS DISTINCT FROM new_customer_id")
        .select("old_customer_id")
        .distinct()
    )
    affected = checkpoint(
        lookup_join(
            id_mapping,
            changed_customer_ids,
            "old_customer_id",
            how="left_semi",
            spread_by="unique_id",
        )
    )
    cluster_sizes = summarize(affected, "new_customer_id", new_size="count(*)")
    return lookup_join(
        affected, cluster_sizes, "new_customer_id", spread_by="unique_id"
    ).select(*id_mapping.columns, "new_size")


def _map_old_to_new_customer_ids(
    folder: OutputFolder,
    before: tuple[Platforms, DataFrame],
    after: tuple[Platforms, DataFrame],
) -> DataFrame:
    """Sync both stored customer maps with their records and links, and return each record's old and new customer id."""

    def sync_map(
        customer_map: CustomerMap, platforms: Platforms, links: DataFrame
    ) -> None:
        customer_map.follow(
            platforms.stacked(),
            customers.get_valid_links(links.select(*UNORDERED_PAIR_KEYS), platforms),
        )

    old_map = CustomerMap(folder, "old_customer_map")
    new_map = CustomerMap(folder, "customer_map")
    sync_map(old_map, *before)
    new_map.start_from(old_map)
    sync_map(new_map, *after)
    return old_map.read("old_customer_id").join(
        new_map.read("new_customer_id"), "unique_id", "left"
    )


def _write_customers(
    platforms: Platforms, links: DataFrame, output: RunOutput
) -> DataFrame:
    """Write the unified customers and the customer map, and return the records with their ``customer_id``."""
    members = checkpoint(_assign_customer_ids(platforms, links))
    output.table("customer_map", members.select("unique_id", "customer_id"))
    output.table(
        "unified_customers", customers.build_golden_records(members, POS_PLACEHOLDERS)
    )
    return members


def _assign_customer_ids(platforms: Platforms, links: DataFrame) -> DataFrame:
    return customers.assign_customers(
        platforms,
        customers.get_valid_links(links.select(*UNORDERED_PAIR_KEYS), platforms),
    )


def _load_auto_links(
    spark: SparkSession, data_dir: str, matches_dir: str | None
) -> DataFrame:
    return with_unordered_keys(
        DataFolder(spark, matches_dir or data_dir).read(AUTO_MATCHES)
    )


def _load_approved_links(
    spark: SparkSession, data_dir: str, matches_dir: str | None
) -> DataFrame:
    verdicts = latest_verdicts(DataFolder(spark, data_dir).read(REVIEW_DECISIONS))
    return get_approved_links(
        verdicts, DataFolder(spark, matches_dir or data_dir).read(REVIEW_MATCHES)
    )


def _load_all_links(
    spark: SparkSession, data_dir: str, matches_dir: str | None
) -> DataFrame:
    return union_by_name(
        _load_auto_links(spark, data_dir, matches_dir),
        _load_approved_links(spark, data_dir, matches_dir),
    )
