"""DuckDB reference query for the output of ``samefolk.streaming.value`` after all input is processed."""

from samefolk.plans.reports_sql import AUTO_VALUES

STREAM_HIDDEN_VALUE = f"""
WITH {AUTO_VALUES}
SELECT (SELECT count(*) FROM pairs) AS duplicates_found, count(*) AS valued_pairs,
       coalesce(sum(spent), 0)::DOUBLE AS shop_total, coalesce(sum(billed), 0)::DOUBLE AS billing_total,
       coalesce(sum(total), 0)::DOUBLE AS hidden_value, count(*) FILTER (total > 2000) AS vip_count
FROM valued"""
