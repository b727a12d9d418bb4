"""DuckDB SQL reference queries for ``samefolk.plans.reports``."""

from samefolk.plans.shared_sql import SAVED_MATCHES, safe_divide_sql

_TOTAL_RECORDS = (
    "((SELECT count(*) FROM shop_customers) + (SELECT count(*) FROM billing_customers))"
)
_MONEY_COLUMNS = "spent::DOUBLE AS shop_spent, billed::DOUBLE AS billing_value, total::DOUBLE AS total_value"
_DISPLAY_COLUMNS = f"shown_name AS name, email_l AS email, {_MONEY_COLUMNS}, 100 * match_probability AS confidence_pct"
_VALUE_RANK = "row_number() OVER (ORDER BY total DESC, row_id)"


def _match_values_sql(matches: str) -> str:
    return rf"""
    pairs AS (
        SELECT m.*, regexp_replace(name_l, '([a-z])([A-Z])', '\1 \2', 'g') AS shown_name,
               coalesce(s.total_spent, 0) AS spent, coalesce(b.lifetime_value, 0) AS billed,
               spent::DECIMAL(19,2) + billed AS total, spent > 0 OR billed > 0 AS is_valued
        FROM (SELECT *, if(contains(unique_id_l, 'SHOP'), unique_id_l, unique_id_r) AS shop_uid,
                     if(contains(unique_id_l, 'SHOP'), unique_id_r, unique_id_l) AS billing_uid
              FROM {matches}) m
        LEFT JOIN shop_customers s ON s.unique_id = shop_uid LEFT JOIN billing_customers b ON b.unique_id = billing_uid
    ),
    valued AS (FROM pairs WHERE is_valued),
    headline AS (
        SELECT {_TOTAL_RECORDS} AS total_records, count(*) AS duplicates_found,
               {_TOTAL_RECORDS} - count(*) AS unique_customers,
               coalesce(sum(total) FILTER (is_valued), 0)::DOUBLE AS hidden_value
        FROM pairs
    )"""


def _json_number_sql(key: str, sql_type: str) -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    return f"if(json_type(document, '$.{key}') IN ({json_types}), try_cast(document ->> '{key}' AS {sql_type}), NULL)"


AUTO_VALUES = _match_values_sql("auto_matches")

_STATES = f"""
states AS (
    SELECT state_id, state_kind, saved_at,
           {_json_number_sql("total_records", "BIGINT")} AS total_records,
           {_json_number_sql("duplicates_found", "BIGINT")} AS duplicates_found,
           {_json_number_sql("unique_customers", "BIGINT")} AS unique_customers,
           {_json_number_sql("hidden_value", "DOUBLE")} AS hidden_value,
           {_json_number_sql("precision", "DOUBLE")} AS match_precision,
           {_json_number_sql("overall_precision", "DOUBLE")} AS overall_precision
    FROM (SELECT *, try_cast(state_json AS JSON) AS document FROM saved_states)
)"""

KPI_REPORT = f"""
WITH {AUTO_VALUES}
SELECT total_records, duplicates_found, unique_customers,
       {safe_divide_sql("100 * duplicates_found", "total_records")} AS reduction_pct, hidden_value,
       {safe_divide_sql("hidden_value", "duplicates_found")} AS avg_value
FROM headline"""

DASHBOARD_REFRESH = f"""
WITH {SAVED_MATCHES}, {_match_values_sql("combined WHERE match_probability >= 0.95")}, {_STATES},
latest AS (FROM states QUALIFY row_number() OVER (PARTITION BY state_kind ORDER BY saved_at DESC, state_id DESC) = 1)
SELECT h.*, v.overall_precision AS match_precision,
       nullif(h.total_records - k.total_records, 0) AS total_records_delta,
       nullif(h.unique_customers - k.unique_customers, 0) AS unique_customers_delta,
       nullif(round(h.hidden_value - k.hidden_value, 2), 0) AS hidden_value_delta
FROM headline h LEFT JOIN latest v ON v.state_kind = 'validation' LEFT JOIN latest k ON k.state_kind = 'kpi'"""

KPI_HISTORY = f"""
WITH {_STATES}
SELECT * EXCLUDE (state_kind, overall_precision),
       nullif(total_records - lag(total_records) OVER runs, 0) AS total_records_delta,
       nullif(unique_customers - lag(unique_customers) OVER runs, 0) AS unique_customers_delta,
       nullif(round(hidden_value - lag(hidden_value) OVER runs, 2), 0) AS hidden_value_delta
FROM states WHERE state_kind = 'kpi' WINDOW runs AS (ORDER BY saved_at, state_id)"""

KPIS_BY_THRESHOLD = f"""
WITH {SAVED_MATCHES}, {_match_values_sql("combined")}
SELECT threshold_pct::INT AS threshold_pct, count(total) AS duplicates_found,
       {_TOTAL_RECORDS} - count(total) AS unique_customers,
       coalesce(sum(total) FILTER (is_valued), 0)::DOUBLE AS hidden_value,
       count(*) FILTER (is_valued AND total > 2000) AS vip_count
FROM range(75, 101) t(threshold_pct) LEFT JOIN pairs ON match_probability >= threshold_pct / 100
GROUP BY t.threshold_pct"""

CROSS_PLATFORM_VALUE = f"""
WITH {AUTO_VALUES}
SELECT row_id, shop_uid, billing_uid, name_l AS name, email_l AS email, match_probability AS match_confidence, {_MONEY_COLUMNS}
FROM valued"""

TOP_CUSTOMERS = f"""
WITH {AUTO_VALUES}
SELECT ({_VALUE_RANK})::INT AS value_rank, row_id, {_DISPLAY_COLUMNS} FROM valued QUALIFY value_rank <= 10"""

ALL_CUSTOMERS_EXPORT = f"WITH {AUTO_VALUES} SELECT row_id, {_VALUE_RANK} AS value_rank, {_DISPLAY_COLUMNS} FROM valued"

SEARCH_CUSTOMERS = f"""
WITH {AUTO_VALUES}
SELECT row_id, {_DISPLAY_COLUMNS} FROM valued
WHERE regexp_matches(shown_name, '[nN] [dDtT]|[+][sS][hH][oO][pP]@')
   OR regexp_matches(email_l, '[nN] [dDtT]|[+][sS][hH][oO][pP]@')"""

BIN_DRILLDOWN = f"""
WITH {AUTO_VALUES}
SELECT row_id, {_VALUE_RANK} AS bin_rank, count(*) OVER () AS bin_customers, {_DISPLAY_COLUMNS}
FROM valued WHERE total > 2000 AND total <= 3000"""

FILTERED_CUSTOMER_VIEW = f"""
WITH {SAVED_MATCHES}, {_match_values_sql("combined WHERE match_probability >= 0.85")}
SELECT unique_id_l, unique_id_r, {_DISPLAY_COLUMNS} FROM valued WHERE billed > spent"""

DASHBOARD_DOWNLOADS = f"""
WITH {SAVED_MATCHES}, {_match_values_sql("combined WHERE match_probability >= 0.85")},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY total DESC, source_file, row_id) AS place FROM valued WHERE billed > spent
),
SELECT list_name, unique_id_l, unique_id_r, row_number() OVER (PARTITION BY list_name ORDER BY place) AS list_rank,
       count(*) OVER (PARTITION BY list_name) AS list_size, {_DISPLAY_COLUMNS}
FROM (SELECT *, unnest(['all', 'top', 'search', 'range']) AS list_name, '(?i)[ÄéÍØÜÑ]|[+]DEAL' AS wanted FROM ranked)
WHERE CASE list_name WHEN 'all' THEN true WHEN 'top' THEN place <= 10 WHEN 'range' THEN total > 3000 AND total <= 5000
                     ELSE regexp_matches(shown_name, wanted) OR regexp_matches(email_l, wanted) END"""

PRIMARY_PLATFORM_SPLIT = f"""
WITH {AUTO_VALUES}
SELECT customer_type, count(total) AS customers, coalesce(sum(spent), 0)::DOUBLE AS shop_total,
       coalesce(sum(billed), 0)::DOUBLE AS billing_total, coalesce(sum(total), 0)::DOUBLE AS combined_total
FROM (VALUES ('all'), ('shop_primary'), ('billing_primary')) t(customer_type)
LEFT JOIN valued ON customer_type IN ('all', if(spent >= billed, 'shop_primary', 'billing_primary'))
GROUP BY ALL"""

VALUE_DISTRIBUTION = f"""
WITH {AUTO_VALUES},
bins(bin_no, value_range, low, high) AS (
    VALUES (1, '$0-500', 0, 500), (2, '$500-1K', 500, 1000), (3, '$1K-2K', 1000, 2000),
           (4, '$2K-3K', 2000, 3000), (5, '$3K-5K', 3000, 5000), (6, '$5K+', 5000, 10000)
)
SELECT bin_no, value_range, count(total) AS customers
FROM bins LEFT JOIN valued ON total <= high AND (total > low OR total = 0 AND bin_no = 1) GROUP BY ALL"""

INSIGHT_COUNTS = f"""
WITH {AUTO_VALUES}
SELECT count(*) AS valued_pairs, count(*) FILTER (total > 2000) AS vip_count,
       count(*) FILTER (billed > 0) AS cross_sell_count,
       count(*) FILTER (billed > 0 AND spent > 0) AS both_platforms_count
FROM valued"""
