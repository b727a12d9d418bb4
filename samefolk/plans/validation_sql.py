"""DuckDB SQL equivalents of the jobs in ``samefolk.plans.validation``."""

from samefolk.plans.shared_sql import (
    ANY_RULE,
    CANDIDATES,
    RECORDS,
    SAVED_MATCHES,
    code_point_distance_sql,
    safe_divide_sql,
    join_records_sql,
)

_LABELLED = f"""{RECORDS}, {SAVED_MATCHES},
labelled AS (
    SELECT unique_id_l, unique_id_r, match_probability, l.true_customer_id AS label_l, r.true_customer_id AS label_r,
           l.platform AS platform_l, r.platform AS platform_r, coalesce(label_l = label_r, false) AS correct
    FROM combined LEFT JOIN records l ON l.unique_id = unique_id_l LEFT JOIN records r ON r.unique_id = unique_id_r
    WHERE match_probability >= 0.75
),
on_both AS (
    SELECT true_customer_id FROM shop_customers WHERE true_customer_id IS NOT NULL
    INTERSECT SELECT true_customer_id FROM billing_customers
)"""

_TRUE_PAIRS = """
shop_customers l JOIN billing_customers r USING (true_customer_id)
LEFT JOIN either_way ON one_id = l.unique_id AND other_id = r.unique_id"""

VALIDATE_MATCHES = f"""
WITH {_LABELLED}
SELECT count(*) AS total_predictions, count(*) FILTER (correct) AS true_positives,
       count(*) FILTER (NOT correct) AS false_positives, (SELECT count(*) FROM on_both) AS total_true_pairs,
       {safe_divide_sql("true_positives", "total_predictions")} AS overall_precision,
       {safe_divide_sql("true_positives", "(SELECT count(*) FROM on_both)")} AS overall_recall,
       coalesce(avg(correct::INT) FILTER (match_probability >= 0.95), 0) AS auto_merge_precision
FROM labelled"""

THRESHOLD_SWEEP = f"""
WITH {_LABELLED}
SELECT threshold_pct::INT AS threshold_pct, count(correct) AS predictions, count(*) FILTER (correct) AS true_positives,
       {safe_divide_sql("true_positives", "predictions")} AS match_precision,
       {safe_divide_sql("true_positives", "(SELECT count(*) FROM on_both)")} AS match_recall
FROM range(75, 101) t(threshold_pct) LEFT JOIN labelled ON match_probability >= threshold_pct / 100
GROUP BY t.threshold_pct"""

FALSE_POSITIVE_PAIRS = f"""
WITH {_LABELLED}
SELECT unique_id_l, unique_id_r, match_probability, label_l, label_r,
       CASE WHEN platform_l IS NULL OR platform_r IS NULL THEN 'unknown_record'
            WHEN label_l IS NULL OR label_r IS NULL THEN 'unlabelled' ELSE 'different_customer' END AS reason
FROM labelled WHERE NOT correct"""

MISSED_PAIRS = f"""
WITH {SAVED_MATCHES}
SELECT l.unique_id AS shop_uid, r.unique_id AS billing_uid, true_customer_id, match_probability AS best_probability,
       if({ANY_RULE}, 'scoring', 'blocking') AS lost_at
FROM {_TRUE_PAIRS} WHERE match_probability IS NULL OR match_probability < 0.75"""

TRUE_CROSS_PLATFORM_ENTITIES = """
SELECT true_customer_id, count(DISTINCT l.unique_id) AS shop_records, count(DISTINCT r.unique_id) AS billing_records,
       count(*) AS record_pairs, true_customer_id IN (SELECT true_customer_id FROM ground_truth) AS in_ground_truth
FROM shop_customers l JOIN billing_customers r USING (true_customer_id) GROUP BY true_customer_id"""

HARD_CASE_REPORT = f"""
WITH {_LABELLED},
hard AS (SELECT unique_id FROM records WHERE contains(true_customer_id, 'CUST_HARD'))
SELECT (SELECT count(*) FROM hard) AS hard_records, count(*) AS hard_matches,
       count(*) FILTER (match_probability >= 0.95) AS auto_merged, count(*) FILTER (match_probability < 0.95) AS queued,
       (SELECT count(*) FROM hard) // 2 - count(*) AS missed_estimate,
       (SELECT count(*) FROM on_both
        WHERE contains(true_customer_id, 'CUST_HARD')
          AND true_customer_id NOT IN (SELECT label_l FROM labelled WHERE correct AND platform_l <> platform_r))
           AS missed_entities
FROM labelled WHERE unique_id_l IN (FROM hard) OR unique_id_r IN (FROM hard)"""

HARD_CASE_SCENARIO_RECALL = f"""
WITH {SAVED_MATCHES},
hard_pairs AS (
    SELECT CASE WHEN l.phone = r.phone AND l.address = r.address THEN 'B'
                WHEN string_split(l.email, '@')[1] = string_split(r.email, '@')[1] THEN 'A' ELSE 'C' END AS scenario,
           {ANY_RULE} AS is_candidate, coalesce(match_probability, 0) AS score
    FROM {_TRUE_PAIRS} WHERE contains(true_customer_id, 'CUST_HARD')
)
SELECT scenario, count(score) AS true_pairs, count(*) FILTER (is_candidate) AS candidates,
       count(*) FILTER (score >= 0.95) AS auto_merged, count(*) FILTER (score >= 0.75 AND score < 0.95) AS queued,
       count(*) FILTER (score < 0.75) AS missed
FROM (VALUES ('A'), ('B'), ('C')) t(scenario) LEFT JOIN hard_pairs USING (scenario) GROUP BY ALL"""


def _tradeoff_curve_sql(field: str, comparator: str) -> str:
    jaro, jaro_winkler = (
        f"round({code_point_distance_sql(f'{name}_similarity', field)}, 9)"
        for name in ("jaro", "jaro_winkler")
    )
    # DuckDB would also apply the Winkler prefix bonus when floating-point error pushes a Jaro score just above 0.7.
    similarity = f"CASE WHEN '' IN (l.{field}, r.{field}) THEN 0 WHEN {jaro} > 0.7 THEN {jaro_winkler} ELSE {jaro} END"
    distance = (
        code_point_distance_sql("levenshtein", field)
        if comparator == "levenshtein"
        else f"-{similarity}"
    )
    return f"""(
    WITH points AS (
        SELECT ({distance})::DOUBLE AS distance, count(*) FILTER (l.true_customer_id = r.true_customer_id) AS trues,
               count(*) - trues AS falses
        FROM {join_records_sql("FROM candidates")}
        WHERE l.{field} || r.{field} || l.true_customer_id || r.true_customer_id IS NOT NULL GROUP BY 1
    ),
    curve AS (
        SELECT *, sum(trues) OVER () AS t, sum(falses) OVER () AS f,
               sum(trues) OVER (ORDER BY distance) AS t_in, sum(falses) OVER (ORDER BY distance) AS f_in
        FROM points
    ),
    best AS (FROM curve WHERE t * f > 0 ORDER BY t_in * f - f_in * t DESC, distance LIMIT 1)
    SELECT '{field}' AS field_name, '{comparator}' AS comparator, coalesce(max(t), 0)::BIGINT AS true_pairs,
           coalesce(max(f), 0)::BIGINT AS false_pairs,
           sum(trues * (f - f_in + falses / 2)) / nullif(max(t * f), 0) AS auc,
           (SELECT abs(distance) FROM best) AS best_bound, (SELECT t_in / t FROM best) AS true_share,
           (SELECT f_in / f FROM best) AS false_share
    FROM curve)"""


COMPARATOR_TRADEOFF = (
    f"WITH candidates AS MATERIALIZED ({CANDIDATES}) FROM "
    + " UNION ALL FROM ".join(
        _tradeoff_curve_sql(field, comparator)
        for field in ("name", "email", "phone", "address")
        for comparator in ("levenshtein", "jaro_winkler")
    )
)
