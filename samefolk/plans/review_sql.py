"""DuckDB SQL reference queries for ``samefolk.plans.review``."""

from samefolk.plans.shared_sql import (
    SAVED_MATCHES,
    VERDICTS,
    code_point_distance_sql,
    filter_fields_sql,
    comparison_vectors_sql,
    join_records_sql,
)

APPLY_DECISIONS = f"""
WITH {VERDICTS}
SELECT id_low, id_high, match_probability,
       CASE decision WHEN 'accept' THEN 'accepted' WHEN 'reject' THEN 'rejected' ELSE 'pending' END AS status,
       analyst, decided_at::TIMESTAMP AS decided_at, coalesce(verdicts, 0) AS verdicts
FROM queue LEFT JOIN latest_verdicts USING (id_low, id_high)"""

PENDING_REVIEW_QUEUE = f"""
WITH {VERDICTS},
pending AS (
    FROM queue
    ANTI JOIN (FROM latest_verdicts WHERE decision IN ('accept', 'reject')) USING (id_low, id_high)
    ANTI JOIN auto_matches ON id_low = least(unique_id_l, unique_id_r) AND id_high = greatest(unique_id_l, unique_id_r)
),
both_ways AS (
    SELECT id_low AS unique_id_l, id_high AS unique_id_r, match_probability FROM pending
    UNION SELECT id_high, id_low, match_probability FROM pending
),
evidence AS (
    SELECT unique_id_l AS shop_uid, unique_id_r AS billing_uid, match_probability,
           (coalesce(l.total_spent, 0) + coalesce(r.lifetime_value, 0))::DOUBLE AS value_at_stake,
           {code_point_distance_sql("jaro_winkler_similarity", "name")} AS name_similarity,
           ({code_point_distance_sql("levenshtein", "email")})::INT AS email_distance,
           ({code_point_distance_sql("levenshtein", "phone")})::INT AS phone_distance,
           ({code_point_distance_sql("levenshtein", "address")})::INT AS address_distance
    FROM {join_records_sql("FROM both_ways")}
)
SELECT shop_uid, billing_uid, row_number() OVER (ORDER BY value_at_stake DESC, shop_uid, billing_uid) AS queue_position,
       * EXCLUDE (shop_uid, billing_uid)
FROM evidence"""

_BIDIRECTIONAL_PAIRS = "SELECT unnest([id_low, id_high]) AS unique_id_l, unnest([id_high, id_low]) AS unique_id_r FROM queue"

REVIEW_QUEUE_REASONS = f"""
WITH {VERDICTS}
SELECT {filter_fields_sql("{gamma} = {top}")} AS equal_fields,
       {filter_fields_sql("{gamma} BETWEEN 1 AND {top} - 1")} AS close_fields,
       {filter_fields_sql("{gamma} = 0")} AS different_fields, {filter_fields_sql("{gamma} = -1")} AS missing_fields,
       count(*) AS pairs, count(*) FILTER (decision = 'accept') AS accepted,
       count(*) FILTER (decision = 'reject') AS rejected, pairs - accepted - rejected AS pending,
       accepted / nullif(accepted + rejected, 0) AS accept_rate
FROM ({comparison_vectors_sql(_BIDIRECTIONAL_PAIRS)}) p
LEFT JOIN latest_verdicts
       ON id_low = least(p.unique_id_l, p.unique_id_r) AND id_high = greatest(p.unique_id_l, p.unique_id_r)
GROUP BY 1, 2, 3, 4"""

HOUSEHOLD_AWARE_LINKS = f"""
WITH {SAVED_MATCHES},
pairs AS (
    SELECT *, struct_pack(name := name_l, email := nullif(email_l, 'walkin@till.example')) AS l,
              struct_pack(name := name_r, email := nullif(email_r, 'walkin@till.example')) AS r
    FROM saved
    QUALIFY row_number() OVER (PARTITION BY id_low, id_high ORDER BY source_file = 'review', row_id) = 1
),
judged AS (
    SELECT *, coalesce(round({code_point_distance_sql("jaro_winkler_similarity", "name")}, 9) >= 0.8
                       OR {code_point_distance_sql("levenshtein", "email")} <= 2, false) AS alike
    FROM pairs
)
SELECT unique_id_l, unique_id_r, match_probability,
       if(source_file = 'auto' AND alike, 'auto_merge', 'needs_review') AS tier,
       source_file = 'auto' AND NOT alike AS held_back
FROM judged"""
