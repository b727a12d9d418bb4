"""DuckDB SQL equivalents of the count-based jobs in ``samefolk.plans.training``."""

from samefolk.plans.shared_sql import (
    COMPARED_FIELDS,
    GAMMAS,
    TRUE_PAIRS,
    candidates,
    comparison_vectors_sql,
    safe_divide_sql,
)

_TRAINING_PAIRS = candidates(
    "shop_customers",
    "billing_customers",
    ("l.email = r.email", "l.zipcode = r.zipcode"),
)

ESTIMATE_PRIOR = f"""
SELECT *, CASE WHEN rule_pairs > 0 AND rule_pairs / 0.7 / possible_pairs < 1
               THEN rule_pairs / 0.7 / possible_pairs ELSE 0.0001 END AS prior
FROM (SELECT count(*) AS rule_pairs,
             (SELECT count(*) FROM shop_customers) * (SELECT count(*) FROM billing_customers) AS possible_pairs
      FROM ({_TRAINING_PAIRS}))"""


def _level_shares_sql(pairs_sql: str, output_col: str) -> str:
    return f"""
    WITH seen AS (
        SELECT unnest({list(COMPARED_FIELDS)}) AS comparison, unnest([{GAMMAS}]) AS gamma FROM ({comparison_vectors_sql(pairs_sql)})
    ),
    levels AS (
        SELECT comparison, unnest(if(comparison = 'zipcode', [0, 1], [0, 1, 2, 3])) AS gamma
        FROM unnest({list(COMPARED_FIELDS)}) t(comparison)
    ),
    counts AS (SELECT comparison, gamma, count(seen.gamma) AS pairs FROM levels LEFT JOIN seen USING (comparison, gamma)
               GROUP BY ALL)
    SELECT *, {safe_divide_sql("pairs", "sum(pairs) OVER (PARTITION BY comparison)")} AS {output_col} FROM counts"""


ESTIMATE_M_FROM_LABELS = _level_shares_sql(TRUE_PAIRS, "m")

# The exact u values that sampling approximates. Compares all pairs, so it is only feasible for small tables.
LEVEL_SHARES_OF_ALL_PAIRS = _level_shares_sql(
    candidates("shop_customers", "billing_customers", ("true",)), "u"
)
