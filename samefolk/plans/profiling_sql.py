"""DuckDB SQL reference queries for ``samefolk.plans.profiling``."""

from samefolk.plans.shared_sql import CONTACT_FIELDS, RECORDS

_FIELD_VALUES = f"""{RECORDS},
field_values AS (
    SELECT unique_id, platform, true_customer_id, unnest({list(CONTACT_FIELDS)}) AS field_name,
           unnest([{", ".join(CONTACT_FIELDS)}]) AS typed
    FROM records
),
every_field AS (
    SELECT platform, unnest({list(CONTACT_FIELDS)}) AS field_name FROM (VALUES ('shop'), ('billing')) t(platform)
)"""

FIELD_COMPLETENESS = f"""
WITH {_FIELD_VALUES},
held AS (SELECT *, count(typed) OVER (PARTITION BY platform, field_name, typed) AS holders FROM field_values)
SELECT platform, field_name, count(unique_id) AS records, count(unique_id) - count(typed) AS null_values,
       count(*) FILTER (replace(typed, ' ', '') = '') AS blank_values, count(DISTINCT typed) AS distinct_values,
       coalesce(max(holders), 0) AS top_count, count(*) FILTER (holders > 1) AS shared_records
FROM every_field LEFT JOIN held USING (platform, field_name) GROUP BY ALL"""

_NORMALIZE = r"""translate(regexp_replace({}, '[\x00-/:-@\[-`\x7b-\x7f]', '', 'g'),
                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')""".format

FIELD_NOISE_PROFILE = f"""
WITH {_FIELD_VALUES},
known AS (
    SELECT true_customer_id, unnest({list(CONTACT_FIELDS)}) AS field_name,
           unnest([{", ".join(f"canonical_{field}" for field in CONTACT_FIELDS)}]) AS canonical
    FROM ground_truth
),
judged AS (
    SELECT unique_id, platform, field_name, bool_or(typed = canonical) AS same_text,
           bool_or({_NORMALIZE("typed")} = {_NORMALIZE("canonical")}) AS same_content
    FROM field_values JOIN known USING (true_customer_id, field_name) GROUP BY ALL
)
SELECT platform, field_name, count(unique_id) FILTER (same_text IS NULL) AS missing,
       count(*) FILTER (same_text) AS identical, count(*) FILTER (same_content AND NOT same_text) AS format_only,
       count(*) FILTER (NOT same_content) AS different
FROM every_field LEFT JOIN judged USING (platform, field_name) GROUP BY ALL"""

EXPECTED_MATCHES = f"""
WITH {RECORDS},
labels AS (SELECT true_customer_id FROM records WHERE true_customer_id IS NOT NULL),
sizes AS (
    SELECT (SELECT count(*) FROM shop_customers) AS shop_records,
           (SELECT count(*) FROM billing_customers) AS billing_records,
           (SELECT count(*) FROM ground_truth) AS truth_rows
)
SELECT *, shop_records + billing_records - truth_rows AS expected_matches,
       (SELECT count(DISTINCT true_customer_id) FROM ground_truth) AS truth_entities,
       (SELECT count(*) FROM records WHERE true_customer_id IS NULL) AS unlabelled_records,
       (SELECT count(*) FROM labels ANTI JOIN ground_truth USING (true_customer_id)) AS unknown_label_records,
       (SELECT count(DISTINCT true_customer_id) FROM ground_truth ANTI JOIN labels USING (true_customer_id))
           AS unseen_entities
FROM sizes"""

EMAIL_TERM_FREQUENCIES = f"""
WITH {RECORDS}
SELECT email, count(*) AS records, count(*) / sum(count(*)) OVER () AS tf
FROM records WHERE email IS NOT NULL GROUP BY email"""

# Exact counts used to validate the two approximate jobs.
RECORDS_PER_BLOCKING_KEY = f"""
WITH {RECORDS}
SELECT key_name, key_value, count(*) FILTER (platform = 'shop') AS shop_records,
       count(*) FILTER (platform = 'billing') AS billing_records
FROM (SELECT platform, unnest(['email', 'email_prefix', 'phone', 'zipcode']) AS key_name,
             unnest([email, left(email, 6), phone, zipcode]) AS key_value
      FROM records)
WHERE key_value IS NOT NULL GROUP BY ALL"""
