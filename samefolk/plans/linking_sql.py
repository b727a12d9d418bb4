"""DuckDB SQL equivalents of the jobs in ``samefolk.plans.linking`` that use a saved model."""

from samefolk.plans.shared_sql import (
    CLEANED_RECORDS,
    CONTACT_FIELDS,
    RECORDS,
    SAVED_MATCHES,
    filter_fields_sql,
    comparison_vectors_sql,
    tiered_matches_sql,
    safe_divide_sql,
    scored_pairs_sql,
    tier,
    join_records_sql,
)

_LINKED = tiered_matches_sql("shop_customers", "billing_customers", "records")
_DEDUPED = tiered_matches_sql(
    "cleaned", "cleaned", "cleaned", where="l.unique_id < r.unique_id"
)

LINK_WITH_SAVED_MODEL = f"""
WITH {RECORDS}
SELECT unique_id_l, unique_id_r, match_weight, match_probability, tier FROM ({_LINKED})"""

DEDUPE_MERGED_CUSTOMERS = f"""
WITH {CLEANED_RECORDS}
SELECT unique_id_l, unique_id_r, match_probability, tier, l.platform = r.platform AS same_platform
FROM {join_records_sql(_DEDUPED, "records", "records")}"""


def _link_mode_metrics_sql(link_mode: str, pairs_sql: str) -> str:
    is_auto_merge = "tier = 'auto_merge'"
    return f"""
    SELECT '{link_mode}' AS link_mode, count(*) AS predictions, count(*) FILTER (correct) AS true_positives,
           count(*) FILTER (correct IS NULL) AS unlabelled,
           count(*) FILTER (NOT correct AND same_platform) AS false_same_platform,
           count(*) FILTER (NOT correct AND NOT same_platform) AS false_cross_platform,
           {safe_divide_sql(f"count(*) FILTER ({is_auto_merge} AND correct)", f"count(correct) FILTER ({is_auto_merge})")}
               AS auto_merge_precision
    FROM (SELECT tier, l.true_customer_id = r.true_customer_id AS correct, l.platform = r.platform AS same_platform
          FROM {join_records_sql(pairs_sql, "records", "records")})"""


LINK_MODE_COMPARISON = f"""
WITH {CLEANED_RECORDS}
{_link_mode_metrics_sql("link_only", _LINKED)} UNION ALL {_link_mode_metrics_sql("dedupe_only", _DEDUPED)}"""

MATCH_WATERFALL = f"""
WITH {RECORDS},
steps AS (
    SELECT unique_id_l, unique_id_r, unnest([0, 1, 2, 3, 4, 5, 6]) AS step_no,
           unnest(['prior', 'email', 'email_tf', 'name', 'phone', 'address', 'zipcode']) AS term,
           unnest([NULL, gamma_email, NULL, gamma_name, gamma_phone, gamma_address, gamma_zipcode]) AS gamma,
           unnest([prior, email, email_tf, name, phone, address, zipcode]) AS bayes_factor
    FROM ({_LINKED})
)
SELECT *, log2(bayes_factor) AS weight,
       sum(log2(bayes_factor)) OVER (PARTITION BY unique_id_l, unique_id_r ORDER BY step_no) AS running_weight
FROM steps"""

RESCORE_SAVED_MATCHES = f"""
WITH {RECORDS}, {SAVED_MATCHES},
rescored AS ({scored_pairs_sql(comparison_vectors_sql("SELECT one_id AS unique_id_l, other_id AS unique_id_r FROM either_way"), "records")})
SELECT one_id AS shop_uid, other_id AS billing_uid,
       either_way.match_probability AS old_probability, rescored.match_probability AS new_probability,
       {tier("old_probability")} AS old_tier, {tier("new_probability")} AS new_tier
FROM rescored JOIN either_way ON one_id = unique_id_l AND other_id = unique_id_r"""

_SELF_COMPARISONS = comparison_vectors_sql(
    "SELECT unique_id AS unique_id_l, unique_id AS unique_id_r FROM filled",
    "filled",
    "filled",
)
_BLANKS_TO_NULL = ", ".join(
    f"if(regexp_matches({c}, '[^[:space:]]'), {c}, NULL) AS {c}" for c in CONTACT_FIELDS
)

UNLINKABLE_RECORDS = f"""
WITH {CLEANED_RECORDS}, filled AS (SELECT * REPLACE ({_BLANKS_TO_NULL}) FROM cleaned)
SELECT unique_id, platform, {filter_fields_sql("{gamma} = -1")} AS missing_fields,
       match_probability AS copy_probability, {tier()} AS copy_tier
FROM ({scored_pairs_sql(_SELF_COMPARISONS, "filled")}) JOIN records ON unique_id = unique_id_l
WHERE match_probability < 0.95"""
