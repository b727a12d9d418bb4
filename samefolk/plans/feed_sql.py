"""DuckDB SQL equivalents of the jobs in ``samefolk.plans.feed``."""

from samefolk.plans.shared_sql import RECORDS, tiered_matches_sql

LATEST_EVENTS = """
latest_events AS (
    FROM customer_feed QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY changed_at DESC, event_id DESC) = 1
)"""

MERGE_CUSTOMER_FEED = f"""
WITH {RECORDS}, {LATEST_EVENTS}
SELECT unique_id, source_platform, name, email, phone, address, zipcode, amount::DOUBLE AS amount,
       changed_at::TIMESTAMP AS changed_at
FROM latest_events WHERE change_type <> 'delete'
UNION ALL
SELECT unique_id, source_platform, name, email, phone, address, zipcode,
       if(platform = 'shop', total_spent, lifetime_value), NULL
FROM records ANTI JOIN latest_events USING (unique_id)"""

INCREMENTAL_RELINK = f"""
WITH merged AS ({MERGE_CUSTOMER_FEED}),
shop AS (FROM merged WHERE source_platform = 'shop'),
billing AS (FROM merged WHERE source_platform <> 'shop'),
relinked AS (
    SELECT *, unique_id_l IN (SELECT unique_id FROM customer_feed) AS shop_touched,
           unique_id_r IN (SELECT unique_id FROM customer_feed) AS billing_touched
    FROM ({tiered_matches_sql("shop", "billing", "merged")})
)
SELECT unique_id_l, unique_id_r, match_probability, tier,
       CASE WHEN NOT billing_touched THEN 'shop' WHEN NOT shop_touched THEN 'billing' ELSE 'both' END AS touched
FROM relinked WHERE shop_touched OR billing_touched"""
