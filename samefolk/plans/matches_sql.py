"""DuckDB SQL equivalents of the jobs in ``samefolk.plans.matches``."""

from samefolk.plans.shared_sql import SAVED_MATCHES, safe_divide_sql, tier

ALL_MATCHES = f"""
WITH {SAVED_MATCHES}
SELECT unique_id_l, unique_id_r, source_file, match_probability, name_l, email_l, {tier()} AS tier FROM combined"""

TIER_COUNTS = f"""
WITH tiered AS ({ALL_MATCHES}),
ends AS (SELECT tier, unique_id_l AS record FROM tiered UNION SELECT tier, unique_id_r FROM tiered),
counts AS (
    SELECT tier, (SELECT count(*) FROM tiered WHERE tiered.tier = t.tier) AS pairs,
           (SELECT count(*) FROM ends WHERE ends.tier = t.tier) AS records
    FROM (VALUES ('auto_merge'), ('needs_review'), ('discarded')) t(tier)
)
SELECT *, {safe_divide_sql("pairs", "sum(pairs) OVER ()")} AS pair_share FROM counts"""

SAMPLE_PAIRS = f"""
WITH {SAVED_MATCHES}
SELECT source_file, row_id, unique_id_l, unique_id_r, match_probability, name_l, name_r, email_l, email_r,
       count(*) OVER (PARTITION BY source_file) AS file_rows
FROM saved QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY row_id) <= 3"""

MUTUAL_BEST_MATCHES = f"""
WITH {SAVED_MATCHES}
SELECT one_id AS shop_uid, other_id AS billing_uid, match_probability,
       count(*) OVER (PARTITION BY one_id) + count(*) OVER (PARTITION BY other_id) - 2 AS rivals
FROM either_way
WHERE match_probability >= 0.75
  AND one_id IN (SELECT unique_id FROM shop_customers) AND other_id IN (SELECT unique_id FROM billing_customers)
QUALIFY row_number() OVER (PARTITION BY one_id ORDER BY match_probability DESC, other_id) = 1
    AND row_number() OVER (PARTITION BY other_id ORDER BY match_probability DESC, one_id) = 1"""

CONFIDENCE_HISTOGRAM = f"""
WITH {SAVED_MATCHES},
scores AS (
    SELECT round(match_probability * 1000000)::BIGINT AS millionths, min(millionths) OVER () AS lowest
    FROM combined WHERE match_probability >= 0.95
)
SELECT bin_no, (lowest + 5000 * (bin_no - 1)) / 1000000 AS bin_start, count(*) AS pairs
FROM (SELECT (1 + (millionths - lowest) // 5000)::INT AS bin_no, lowest FROM scores) GROUP BY ALL"""

CONFIDENCE_BANDS = f"""
WITH {SAVED_MATCHES},
bands AS (
    SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS band_no,
           unnest([0.75, 0.80, 0.85, 0.90, 0.95, 0.975, 0.99])::DOUBLE AS lower_edge,
           unnest([0.80, 0.85, 0.90, 0.95, 0.975, 0.99, 1.0])::DOUBLE AS upper_edge
)
SELECT band_no, lower_edge, upper_edge, count(match_probability) AS pairs
FROM bands LEFT JOIN combined
  ON match_probability >= lower_edge AND (match_probability < upper_edge OR band_no = 7 AND match_probability = 1)
GROUP BY ALL"""

CONFIDENCE_STATS = f"""
WITH {SAVED_MATCHES},
slider AS (
    SELECT round_even(min(match_probability)::DECIMAL(18,15) * 100, 0)::DOUBLE / 100 AS slider_floor,
           greatest(slider_floor, 0.95) AS default_threshold
    FROM combined
)
SELECT slider_floor, default_threshold, count(match_probability) AS pairs, avg(match_probability) AS mean_confidence,
       median(match_probability) AS median_confidence, min(match_probability) AS min_confidence
FROM slider LEFT JOIN combined ON match_probability >= default_threshold GROUP BY ALL"""
