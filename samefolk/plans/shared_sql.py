"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The queries favour readability over performance, and share no code with the Spark jobs they validate.
"""

CONTACT_FIELDS = ("name", "email", "phone", "address", "zipcode")
COMPARED_FIELDS = ("email", "name", "phone", "address", "zipcode")
GAMMAS = ", ".join(f"gamma_{field}" for field in COMPARED_FIELDS)

RECORDS = """
records AS (
    FROM (SELECT *, 'shop' AS platform FROM shop_customers
          UNION ALL BY NAME
          SELECT *, 'billing' AS platform FROM billing_customers)
)"""

CLEANED_RECORDS = f"""{RECORDS},
cleaned AS (
    SELECT * REPLACE (
        nullif(zipcode, '00417') AS zipcode,
        nullif(email, 'walkin@till.example') AS email,
        nullif(phone, '000-000-0000') AS phone)
    FROM records
)"""

SAVED_MATCHES = """
saved AS (
    SELECT *, least(unique_id_l, unique_id_r) AS id_low, greatest(unique_id_l, unique_id_r) AS id_high
    FROM (SELECT *, 'auto' AS source_file FROM auto_matches
          UNION ALL
          SELECT *, 'review' FROM review_matches)
),
combined AS (
    SELECT * FROM saved
    QUALIFY row_number() OVER (PARTITION BY unique_id_l, unique_id_r ORDER BY source_file = 'review', row_id) = 1
),
either_way AS (
    SELECT one_id, other_id, max(match_probability) AS match_probability
    FROM (SELECT unique_id_l AS one_id, unique_id_r AS other_id, match_probability FROM saved
          UNION ALL
          SELECT unique_id_r, unique_id_l, match_probability FROM saved)
    GROUP BY ALL
)"""

VERDICTS = """
verdicts AS (
    SELECT DISTINCT *, least(unique_id_l, unique_id_r) AS id_low, greatest(unique_id_l, unique_id_r) AS id_high
    FROM review_decisions
),
latest_verdicts AS (
    SELECT *, count(*) OVER (PARTITION BY id_low, id_high) AS verdicts FROM verdicts
    QUALIFY row_number() OVER (PARTITION BY id_low, id_high ORDER BY decided_at DESC, decision_id DESC) = 1
),
queue AS (
    SELECT least(unique_id_l, unique_id_r) AS id_low, greatest(unique_id_l, unique_id_r) AS id_high,
           max(match_probability) AS match_probability
    FROM review_matches GROUP BY ALL
)"""

RULE_KEYS = {
    "email": "{}.email",
    "email_prefix": "left({}.email, 6)",
    "phone": "{}.phone",
    "zipcode": "{}.zipcode",
}
RULES = tuple(f"{key.format('l')} = {key.format('r')}" for key in RULE_KEYS.values())
ANY_RULE = f"coalesce({' OR '.join(RULES)}, false)"


def safe_divide_sql(dividend: str, divisor: str) -> str:
    """Build a division expression that evaluates to 0 when the divisor is 0."""
    return f"coalesce(({dividend})::DOUBLE / nullif({divisor}, 0), 0)"


def tier(probability: str = "match_probability") -> str:
    """Build a CASE expression that maps a match probability to its tier."""
    return f"""CASE WHEN {probability} >= 0.95 THEN 'auto_merge'
                    WHEN {probability} >= 0.75 THEN 'needs_review' ELSE 'discarded' END"""


def filter_fields_sql(predicate: str) -> str:
    """Build SQL listing the compared fields that satisfy ``predicate``, a template over ``{gamma}`` and ``{top}``."""
    field_exprs = (
        f"if({predicate.format(gamma=f'gamma_{field}', top=1 if field == 'zipcode' else 3)}, '{field}', NULL)"
        for field in COMPARED_FIELDS
    )
    return f"concat_ws(', ', {', '.join(field_exprs)})"


def code_point_distance_sql(function: str, field: str) -> str:
    """Build SQL that applies a string metric to the code points of ``l.<field>`` and ``r.<field>``.

    DuckDB's string distances count bytes, so each distinct character in the pair is first mapped to a single byte.
    """
    alphabet = f"array_to_string(list_sort(list_distinct(string_split(l.{field} || r.{field}, ''))), '')"
    ascii_chars = "array_to_string([chr(code::INT) FOR code IN range(1, 128)], '')"
    left, right = (
        f"translate({side}.{field}, {alphabet}, {ascii_chars})" for side in "lr"
    )
    return f"""CASE WHEN strlen(l.{field} || r.{field}) = length(l.{field} || r.{field})
                    THEN {function}(l.{field}, r.{field}) ELSE {function}({left}, {right}) END"""


def candidates(
    left: str, right: str, rules: tuple[str, ...] = RULES, where: str = "true"
) -> str:
    """Build a query for candidate pair IDs and the index of the first blocking rule each pair satisfies."""
    union_sql = " UNION ALL ".join(
        f"""SELECT l.unique_id AS unique_id_l, r.unique_id AS unique_id_r, {rule_index} AS rule_no
            FROM {left} l JOIN {right} r ON {rule} WHERE {where}"""
        for rule_index, rule in enumerate(rules)
    )
    return f"SELECT unique_id_l, unique_id_r, min(rule_no) AS match_key FROM ({union_sql}) GROUP BY ALL"


def join_records_sql(
    pairs: str, left: str = "shop_customers", right: str = "billing_customers"
) -> str:
    """Build a FROM clause that joins pairs ``p`` to their records ``l`` and ``r``."""
    return f"({pairs}) p JOIN {left} l ON l.unique_id = p.unique_id_l JOIN {right} r ON r.unique_id = p.unique_id_r"


def comparison_vectors_sql(
    pairs: str, left: str = "shop_customers", right: str = "billing_customers"
) -> str:
    """Build a query that computes the five comparison levels (gamma values) for each pair."""

    def gamma_sql(field: str, strict_condition: str, loose_condition: str) -> str:
        return f"""CASE WHEN {field}_equal IS NULL THEN -1 WHEN {field}_equal THEN 3
                        WHEN {field}_measure {strict_condition} THEN 2 WHEN {field}_measure {loose_condition} THEN 1
                        ELSE 0 END AS gamma_{field}"""

    return f"""
    SELECT unique_id_l, unique_id_r, email_l,
           {gamma_sql("email", "<= 1", "<= 2")}, {gamma_sql("name", ">= 0.9", ">= 0.8")},
           {gamma_sql("phone", "<= 2", "<= 5")}, {gamma_sql("address", "<= 5", "<= 10")},
           coalesce(zipcode_equal::INT, -1) AS gamma_zipcode
    FROM (SELECT p.unique_id_l, p.unique_id_r, l.email AS email_l,
                 {", ".join(f"l.{field} = r.{field} AS {field}_equal" for field in COMPARED_FIELDS)},
                 {code_point_distance_sql("levenshtein", "email")} AS email_measure,
                 round({code_point_distance_sql("jaro_winkler_similarity", "name")}, 9) AS name_measure,
                 {code_point_distance_sql("levenshtein", "phone")} AS phone_measure,
                 {code_point_distance_sql("levenshtein", "address")} AS address_measure
          FROM {join_records_sql(pairs, left, right)})"""


def scored_pairs_sql(comparison_vectors: str, population: str) -> str:
    """Build a query that adds Bayes factors, match weight and match probability using ``model_levels``."""
    bayes_factors = ", ".join(
        f"coalesce({field}_level.m / {field}_level.u, 1) AS {field}"
        for field in COMPARED_FIELDS
    )
    level_joins = " ".join(
        f"""LEFT JOIN model_levels {field}_level
            ON {field}_level.comparison = '{field}' AND {field}_level.gamma = gamma_{field}"""
        for field in COMPARED_FIELDS
    )
    return f"""
    SELECT *, prior * email * email_tf * name * phone * address * zipcode AS odds,
           log2(odds) AS match_weight, odds / (1 + odds) AS match_probability
    FROM (SELECT g.*, 0.0001::DOUBLE / 0.9999 AS prior, {bayes_factors},
                 CASE WHEN gamma_email = 3 THEN coalesce(email_level.u / shares.tf, 1) ELSE 1 END AS email_tf
          FROM ({comparison_vectors}) g {level_joins}
          LEFT JOIN (SELECT email AS email_l, count(*) / sum(count(*)) OVER () AS tf
                     FROM {population} WHERE email IS NOT NULL GROUP BY email) shares USING (email_l))"""


def tiered_matches_sql(
    left: str, right: str, population: str, where: str = "true"
) -> str:
    """Build a query for candidate pairs at or above the review threshold, with their tier."""
    pairs = scored_pairs_sql(
        comparison_vectors_sql(candidates(left, right, where=where), left, right),
        population,
    )
    return f"SELECT *, {tier()} AS tier FROM ({pairs}) WHERE match_probability >= 0.75"


CANDIDATES = candidates("shop_customers", "billing_customers")
TRUE_PAIRS = candidates(
    "shop_customers", "billing_customers", ("l.true_customer_id = r.true_customer_id",)
)
