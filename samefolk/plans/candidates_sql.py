"""The results of ``samefolk.plans.candidates`` in DuckDB SQL."""

from samefolk.plans.shared_sql import (
    ANY_RULE,
    CANDIDATES,
    CLEANED_RECORDS,
    GAMMAS,
    RECORDS,
    RULE_KEYS,
    RULES,
    TRUE_PAIRS,
    code_point_distance_sql,
    candidates,
    comparison_vectors_sql,
    safe_divide_sql,
    join_records_sql,
)

_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)

_RULE_NAMES = "rules(match_key, rule_name) AS (VALUES (0, 'email'), (1, 'email_prefix'), (2, 'phone'), (3, 'zipcode'))"

_BLOCKS = f"""{RECORDS}, {_RULE_NAMES},
blocks AS (
    SELECT match_key, block_value, count(*) FILTER (platform = 'shop') AS shop_records,
           count(*) FILTER (platform = 'billing') AS billing_records, shop_records * billing_records AS pairs
    FROM (SELECT platform, unnest([0, 1, 2, 3]) AS match_key,
                 unnest([{", ".join(key.format("records") for key in RULE_KEYS.values())}]) AS block_value
          FROM records)
    WHERE block_value IS NOT NULL
    GROUP BY match_key, block_value HAVING pairs > 0
)"""

CANDIDATE_PAIRS = CANDIDATES

_SAME_PLATFORM_PAIRS = candidates(
    "cleaned", "cleaned", where="l.platform = r.platform AND l.unique_id < r.unique_id"
)

DEDUPE_CANDIDATES = f"""
WITH {CLEANED_RECORDS}
SELECT unique_id_l, unique_id_r, l.platform, match_key
FROM {join_records_sql(_SAME_PLATFORM_PAIRS, "cleaned", "cleaned")}"""

PHONE_DIGIT_CANDIDATES = f"""
SELECT l.unique_id AS unique_id_l, r.unique_id AS unique_id_r, phone_digits, l.phone = r.phone AS raw_equal,
       NOT {ANY_RULE} AS is_new
FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits FROM shop_customers) l
JOIN (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits FROM billing_customers) r USING (phone_digits)
WHERE phone_digits <> ''"""

# Every similar pair. The job may miss a few of these, so it is compared by recall rather than for equality.
ALL_SIMILAR_NAME_PAIRS = f"""
WITH {RECORDS},
names AS (
    SELECT unique_id, platform, regexp_replace({_LOWER("name")}, '[ .,]', '', 'g') AS letters,
           list_distinct([substr(letters, start, 3) FOR start IN range(1, length(letters) - 1)]) AS grams
    FROM records
),
grams AS (SELECT unique_id, platform, len(grams) AS size, unnest(grams) AS gram FROM names WHERE len(grams) >= 8),
alike AS (
    SELECT l.unique_id AS unique_id_l, r.unique_id AS unique_id_r,
           count(*) / (l.size + r.size - count(*)) AS name_similarity
    FROM grams l JOIN grams r USING (gram) WHERE l.platform = 'shop' AND r.platform = 'billing'
    GROUP BY l.unique_id, r.unique_id, l.size, r.size HAVING name_similarity >= 0.6
)
SELECT p.*, NOT {ANY_RULE} AS is_new FROM {join_records_sql("FROM alike")}"""

BLOCKING_RULE_COSTS = f"""
WITH {_BLOCKS},
costs AS (
    SELECT match_key, rule_name, count(pairs) AS blocks, coalesce(sum(pairs), 0)::BIGINT AS pairs,
           coalesce(max(pairs), 0) AS largest_block_pairs,
           (SELECT count(*) FROM ({CANDIDATES}) c WHERE c.match_key = rules.match_key) AS new_pairs
    FROM rules LEFT JOIN blocks USING (match_key) GROUP BY match_key, rule_name
)
SELECT *, (sum(new_pairs) OVER (ORDER BY match_key))::BIGINT AS cumulative_pairs FROM costs"""

LARGEST_BLOCKS = f"""
WITH {_BLOCKS}
SELECT match_key, (row_number() OVER (PARTITION BY match_key ORDER BY pairs DESC, block_value))::INT AS block_rank,
       rule_name, block_value, shop_records, billing_records, pairs
FROM blocks JOIN rules USING (match_key) QUALIFY block_rank <= 10"""

BLOCKING_RECALL = f"""
WITH {_RULE_NAMES},
found AS (
    SELECT [{", ".join(f"coalesce({rule}, false)::INT" for rule in RULES)}] AS met FROM {join_records_sql(TRUE_PAIRS)}
)
SELECT match_key, rule_name, count(met) AS true_pairs, count(*) FILTER (met[match_key + 1] = 1) AS found_pairs,
       count(*) FILTER (met[match_key + 1] = 1 AND list_sum(met) = 1) AS only_pairs,
       {safe_divide_sql("count(*) FILTER (list_sum(met[1:match_key + 1]) > 0)", "count(met)")} AS cumulative_recall
FROM rules LEFT JOIN found ON true GROUP BY match_key, rule_name"""

COMPARISON_VECTORS = f"SELECT unique_id_l, unique_id_r, {GAMMAS} FROM ({comparison_vectors_sql(CANDIDATES)})"

_CUSTOM_RULES = (
    f"left({_LOWER('l.email')}, 8) = left({_LOWER('r.email')}, 8)",
    "l.zipcode = r.zipcode AND left(l.name, 1) = left(r.name, 1)",
)

CONFIGURED_COMPARISONS = f"""
SELECT unique_id_l, unique_id_r, match_key,
       coalesce((email = 0)::INT + (email <= 1)::INT + (email <= 3)::INT + (email <= 8)::INT, -1) AS gamma_email,
       coalesce((address = 0)::INT + (address <= 6)::INT, -1) AS gamma_address
FROM (SELECT p.*, {code_point_distance_sql("levenshtein", "email")} AS email, {code_point_distance_sql("levenshtein", "address")} AS address
      FROM {join_records_sql(candidates("shop_customers", "billing_customers", _CUSTOM_RULES))})"""

AGREEMENT_PATTERNS = f"""
SELECT {GAMMAS}, count(*) AS pairs, count(*) / sum(count(*)) OVER () AS pair_share
FROM ({COMPARISON_VECTORS}) GROUP BY {GAMMAS}"""
