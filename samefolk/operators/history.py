"""Comparison of KPIs with the snapshots saved by earlier runs.

A saved file may be truncated or lack keys. The affected metrics are then null, with no fallback to an older file.
"""

from pyspark.sql import DataFrame

from samefolk.functions.parsing import parse_json_document, extract_json_number
from samefolk.operators.frames import add_columns, combine_summaries, summarize
from samefolk.operators.ranking import number_rows

# The keys of a KPI snapshot and their types.
SNAPSHOT_KEYS = {
    "total_records": "BIGINT",
    "duplicates_found": "BIGINT",
    "unique_customers": "BIGINT",
    "hidden_value": "DOUBLE",
    "precision": "DOUBLE",
}

_DELTA_KEYS = ("total_records", "unique_customers", "hidden_value")


def build_snapshot_history(states: DataFrame) -> DataFrame:
    """Return every KPI snapshot with its metrics and their deltas from the previous snapshot."""
    documents = add_columns(
        states.filter("state_kind = 'kpi'"), document=parse_json_document("state_json")
    )
    metrics = (
        f"{extract_json_number('document', key, sql_type)} AS {key}"
        for key, sql_type in SNAPSHOT_KEYS.items()
    )
    snapshots = documents.selectExpr(
        "state_id", "saved_at", *metrics
    ).withColumnRenamed("precision", "match_precision")

    numbered = number_rows(snapshots, ["saved_at", "state_id"], "position").rows
    previous = numbered.selectExpr(
        "position + 1 AS position", *(f"{key} AS previous_{key}" for key in _DELTA_KEYS)
    )
    return _with_deltas(numbered.join(previous, "position", "left").drop("position"))


def compare_with_last_run(kpis: DataFrame, states: DataFrame) -> DataFrame:
    """Return the current KPIs, the last validated ``match_precision``, and the deltas from the last snapshot."""

    def latest_state_sql(kind: str) -> str:
        return f"max_by(state_json, struct(saved_at, state_id)) FILTER (WHERE state_kind = '{kind}')"

    latest_json = summarize(
        states, validation=latest_state_sql("validation"), kpi=latest_state_sql("kpi")
    )
    previous = add_columns(
        latest_json,
        validation=parse_json_document("validation"),
        kpi=parse_json_document("kpi"),
    ).selectExpr(
        f"{extract_json_number('validation', 'overall_precision', 'DOUBLE')} AS match_precision",
        *(
            f"{extract_json_number('kpi', key, SNAPSHOT_KEYS[key])} AS previous_{key}"
            for key in _DELTA_KEYS
        ),
    )
    current = kpis.select(
        "total_records", "duplicates_found", "unique_customers", "hidden_value"
    )
    return _with_deltas(combine_summaries(current, previous))


def _with_deltas(metrics: DataFrame) -> DataFrame:
    """Replace each ``previous_<key>`` with ``<key>_delta``, which is null when the change is zero or unknown."""
    to_decimal = "try_cast({} AS DECIMAL(36,8))".format
    rounded_delta = f"round({to_decimal('hidden_value')} - {to_decimal('previous_hidden_value')}, 2)"
    return add_columns(
        metrics,
        total_records_delta="nullif(try_subtract(total_records, previous_total_records), 0)",
        unique_customers_delta="nullif(try_subtract(unique_customers, previous_unique_customers), 0)",
        hidden_value_delta=f"nullif(double({rounded_delta}), 0)",
    ).drop(*(f"previous_{key}" for key in _DELTA_KEYS))
