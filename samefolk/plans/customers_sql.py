"""DuckDB SQL equivalents of the jobs in ``samefolk.plans.customers``."""

from string import ascii_lowercase, ascii_uppercase

from samefolk.plans.shared_sql import RECORDS, SAVED_MATCHES, VERDICTS, safe_divide_sql


def _connected_components_sql(cte_name: str, links: str) -> str:
    """Build CTEs ending in ``cte_name``, which labels each record with the minimum id in its connected component."""
    return f"""
    {cte_name}_arcs AS (
        SELECT DISTINCT unnest([id_low, id_high]) AS source, unnest([id_high, id_low]) AS target FROM {links}
        WHERE id_low IN (SELECT unique_id FROM records) AND id_high IN (SELECT unique_id FROM records)
    ),
    {cte_name}_reach(unique_id, origin) AS (
        SELECT unique_id, unique_id FROM records
        UNION
        SELECT target, origin FROM {cte_name}_reach JOIN {cte_name}_arcs ON source = unique_id WHERE origin < target
    ),
    {cte_name} AS (
        FROM records
        JOIN (SELECT unique_id, min(origin) AS customer_id FROM {cte_name}_reach GROUP BY ALL) USING (unique_id)
    )"""


_AUTO_MEMBERS = f"""{RECORDS},
auto_links AS (
    SELECT least(unique_id_l, unique_id_r) AS id_low, greatest(unique_id_l, unique_id_r) AS id_high,
           max(match_probability) AS match_probability
    FROM auto_matches WHERE unique_id_l <> unique_id_r GROUP BY ALL
),
{_connected_components_sql("auto_members", "auto_links")}"""

_ALL_MEMBERS = f"""{_AUTO_MEMBERS}, {VERDICTS},
approved AS (SELECT queue.* FROM queue JOIN latest_verdicts USING (id_low, id_high) WHERE decision = 'accept'),
{_connected_components_sql("members", "(FROM auto_links UNION ALL FROM approved)")}"""

CUSTOMER_CLUSTERS = f"""
WITH RECURSIVE {_ALL_MEMBERS}
SELECT unique_id, customer_id, count(*) OVER (PARTITION BY customer_id) AS cluster_size FROM members"""

HOUSEHOLD_GROUPS = rf"""
WITH RECURSIVE {_ALL_MEMBERS},
homes AS (
    SELECT DISTINCT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS line,
           regexp_replace(translate(address, '{ascii_uppercase}', '{ascii_lowercase}'),
                          '[\x00-\x2f\x3a-\x60\x7b-\x7f]', '', 'g') AS place
    FROM members WHERE place <> '' AND trim(line, '0') <> ''
),
mates AS (
    SELECT DISTINCT one.customer_id AS source, other.customer_id AS target
    FROM homes one JOIN homes other USING (place, line) WHERE source <> target
),
reach(customer_id, origin) AS (
    SELECT source, source FROM mates UNION SELECT target, origin FROM reach JOIN mates ON source = customer_id
)
SELECT customer_id, household_id, count(*) OVER household AS household_customers,
       (sum(size) OVER household)::BIGINT AS household_records
FROM (SELECT customer_id, min(origin) AS household_id FROM reach GROUP BY ALL)
JOIN (SELECT customer_id, count(*) AS size FROM members GROUP BY ALL) USING (customer_id)
WINDOW household AS (PARTITION BY household_id)"""

RELINK_AFTER_REJECTIONS = f"""
WITH RECURSIVE {_ALL_MEMBERS},
deleted AS (
    SELECT unique_id FROM customer_feed GROUP BY ALL HAVING last(change_type ORDER BY changed_at, event_id) = 'delete'
),
ever AS (
    FROM auto_links UNION ALL FROM queue SEMI JOIN (FROM verdicts WHERE decision = 'accept') USING (id_low, id_high)
),
standing AS (
    FROM (FROM approved UNION ALL
          FROM auto_links ANTI JOIN (FROM latest_verdicts WHERE decision = 'reject') USING (id_low, id_high))
    WHERE id_low NOT IN (FROM deleted) AND id_high NOT IN (FROM deleted)
),
{_connected_components_sql("earlier", "ever")}, {_connected_components_sql("later", "standing")}
SELECT unique_id, earlier.customer_id AS old_customer_id, remaining.customer_id AS new_customer_id, new_size
FROM earlier LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS new_size FROM later ANTI JOIN deleted USING (unique_id)
) remaining USING (unique_id)
QUALIFY new_size IS DISTINCT FROM count(*) OVER (PARTITION BY earlier.customer_id)"""


def _best_value_sql(field: str, placeholder: str = "") -> str:
    sort_keys = f"trim({field}, ' ') IN ('', '{placeholder}'), platform = 'shop', length({field}) DESC, {field} DESC"
    return (
        f"first({field} ORDER BY {sort_keys}) FILTER ({field} IS NOT NULL) AS {field}"
    )


UNIFY_CUSTOMERS = f"""
WITH RECURSIVE {_ALL_MEMBERS}
SELECT customer_id, count(*) FILTER (platform = 'shop') AS shop_records,
       count(*) FILTER (platform = 'billing') AS billing_records, coalesce(sum(order_count), 0)::BIGINT AS order_count,
       coalesce(sum(total_spent), 0)::DOUBLE AS total_spent, coalesce(sum(lifetime_value), 0)::DOUBLE AS lifetime_value,
       coalesce(bool_or(subscription_active), false) AS subscription_active,
       {_best_value_sql("name")}, {_best_value_sql("email", "walkin@till.example")}, {_best_value_sql("phone", "000-000-0000")},
       {_best_value_sql("address")}, {_best_value_sql("zipcode", "00417")}
FROM members GROUP BY customer_id"""

OVERMERGED_CLUSTERS = f"""
WITH RECURSIVE {_AUTO_MEMBERS},
sizes AS (
    SELECT customer_id, count(*) FILTER (platform = 'shop') AS shop_records,
           count(*) FILTER (platform = 'billing') AS billing_records, count(DISTINCT email) AS distinct_emails
    FROM auto_members GROUP BY ALL
),
inner_links AS (
    SELECT l.customer_id, count(*) AS links, min(match_probability) AS weakest_link
    FROM auto_links JOIN auto_members l ON l.unique_id = id_low JOIN auto_members r ON r.unique_id = id_high
    GROUP BY ALL
),
hubs AS (
    SELECT customer_id, source AS hub_id, count(*) AS hub_degree
    FROM auto_members_arcs JOIN auto_members ON unique_id = source GROUP BY customer_id, source
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY hub_degree DESC, hub_id) = 1
)
SELECT customer_id, shop_records, billing_records, links, weakest_link, hub_id, hub_degree, distinct_emails
FROM sizes JOIN inner_links USING (customer_id) JOIN hubs USING (customer_id)
WHERE shop_records >= 2 OR billing_records >= 2"""

CLUSTER_ACCURACY = f"""
WITH RECURSIVE {_AUTO_MEMBERS},
labelled AS (SELECT unique_id, customer_id, true_customer_id FROM auto_members WHERE true_customer_id IS NOT NULL),
in_one_cluster AS (
    SELECT count(*) AS clustered_pairs,
           count(DISTINCT customer_id) FILTER (l.true_customer_id <> r.true_customer_id) AS mixed_clusters
    FROM labelled l JOIN labelled r USING (customer_id) WHERE l.unique_id < r.unique_id
),
with_one_label AS (
    SELECT count(*) AS true_pairs, count(*) FILTER (l.customer_id = r.customer_id) AS correct_pairs,
           count(DISTINCT true_customer_id) FILTER (l.customer_id <> r.customer_id) AS split_entities
    FROM labelled l JOIN labelled r USING (true_customer_id) WHERE l.unique_id < r.unique_id
)
SELECT clustered_pairs, true_pairs, correct_pairs, {safe_divide_sql("correct_pairs", "clustered_pairs")} AS pair_precision,
       {safe_divide_sql("correct_pairs", "true_pairs")} AS pair_recall, mixed_clusters, split_entities
FROM in_one_cluster POSITIONAL JOIN with_one_label"""

UNIFIED_VALUE_KPIS = f"""
WITH RECURSIVE {_AUTO_MEMBERS},
customers AS (
    SELECT count(*) AS size, count(DISTINCT platform) = 2 AS on_both,
           coalesce(sum(total_spent), 0) + coalesce(sum(lifetime_value), 0) AS worth
    FROM auto_members GROUP BY customer_id
)
SELECT coalesce(sum(size), 0)::BIGINT AS total_records, count(*) AS unique_customers,
       total_records - unique_customers AS duplicates_removed, count(*) FILTER (on_both) AS cross_platform_customers,
       coalesce(sum(worth) FILTER (on_both), 0)::DOUBLE AS hidden_value,
       {safe_divide_sql("hidden_value", "cross_platform_customers")} AS avg_value,
       count(*) FILTER (on_both AND worth > 2000) AS vip_count
FROM customers"""

INCREMENTAL_CLUSTERS = f"""
WITH RECURSIVE {_ALL_MEMBERS}
SELECT auto_members.customer_id AS old_customer_id, members.customer_id AS new_customer_id, count(*) AS moved_records
FROM auto_members JOIN members USING (unique_id) WHERE auto_members.customer_id <> members.customer_id GROUP BY ALL"""


def _cluster_stats_sql(percent: int) -> str:
    return f"""(
    WITH RECURSIVE {RECORDS}, {SAVED_MATCHES},
    {_connected_components_sql("members", f"(FROM saved WHERE match_probability >= {percent} / 100)")},
    sizes AS (SELECT count(*) AS size FROM members GROUP BY customer_id)
    SELECT {percent} AS threshold_pct, coalesce(sum(size - 1), 0)::BIGINT AS duplicates_removed,
           count(*) FILTER (size > 1) AS merged_customers, count(*) FILTER (size > 2) AS larger_than_pairs,
           coalesce(max(size) FILTER (size > 1), 0) AS largest_cluster, count(*) AS unique_customers
    FROM sizes)"""


CLUSTERS_BY_THRESHOLD = " UNION ALL ".join(
    map(_cluster_stats_sql, (75, 80, 85, 90, 95, 99))
)
