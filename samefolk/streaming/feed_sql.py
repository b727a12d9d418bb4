"""DuckDB reference queries for the output of ``samefolk.streaming.feed`` after all input is processed."""

from samefolk.plans.feed_sql import LATEST_EVENTS
from samefolk.plans.shared_sql import CONTACT_FIELDS, RECORDS, tiered_matches_sql

_UPSERTS = (
    "upserts AS (SELECT DISTINCT * FROM customer_feed WHERE change_type <> 'delete')"
)

STREAM_CURRENT_RECORDS = f"""
WITH {LATEST_EVENTS}
SELECT unique_id, event_id, changed_at::TIMESTAMP AS changed_at, source_platform, change_type = 'delete' AS deleted,
       {", ".join(f"if(deleted, NULL, {field}) AS {field}" for field in CONTACT_FIELDS)},
       if(deleted, NULL, amount)::DOUBLE AS amount
FROM latest_events"""

STREAM_LINK_ARRIVALS = f"""
WITH {RECORDS}, {_UPSERTS},
arrivals AS (SELECT * REPLACE (event_id AS unique_id) FROM upserts)
SELECT event_id, unique_id_r AS matched_id, upserts.unique_id, match_probability, tier
FROM ({tiered_matches_sql("arrivals", "records", "records", where="(l.source_platform = 'shop') = (r.platform = 'billing')")})
JOIN upserts ON event_id = unique_id_l"""

STREAM_CROSS_PLATFORM_ARRIVALS = f"""
WITH {_UPSERTS}
SELECT s.event_id AS shop_event_id, b.event_id AS billing_event_id, s.unique_id AS shop_uid,
       b.unique_id AS billing_uid, email, (epoch_us(b.changed_at) - epoch_us(s.changed_at)) / 1000000 AS gap_seconds
FROM upserts s JOIN upserts b USING (email)
WHERE s.source_platform = 'shop' AND b.source_platform = 'billing' AND abs(gap_seconds) <= 86400"""
