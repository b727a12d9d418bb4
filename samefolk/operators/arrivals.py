"""Find co-arrivals: events from the two platforms that use the same email within a time window.

Events are bucketed into periods twice as long as the maximum gap, so an event's matches fall in at most two periods.
Joining on email and period avoids comparing an email's entire history with itself.
"""

from pyspark.sql import DataFrame

from samefolk.operators.blocking import block_on, probe_join
from samefolk.operators.platforms import Platforms

# Maximum time between two events for them to count as a co-arrival.
MAX_GAP_MICROSECONDS = 24 * 60 * 60 * 1_000_000

ARRIVAL_SCHEMA = "event_id BIGINT, unique_id STRING, source_platform STRING, email STRING, moment BIGINT, period INT"
PAIR_SCHEMA = """
    shop_event_id BIGINT, billing_event_id BIGINT, shop_uid STRING, billing_uid STRING, email STRING,
    gap_seconds DOUBLE"""

_CO_ARRIVAL_RULE = block_on("email", "period").only_where(
    f"abs(l.moment - r.moment) <= {MAX_GAP_MICROSECONDS}"
)


def extract_arrivals(upserts_df: DataFrame) -> DataFrame:
    """Project events that have an email to ``ARRIVAL_SCHEMA``, the minimal state needed for matching."""
    valid_df = upserts_df.filter(
        f"email IS NOT NULL AND source_platform IN {Platforms._fields}"
    )
    micros_expr = "unix_micros(changed_at)"
    return valid_df.selectExpr(
        "event_id",
        "unique_id",
        "source_platform",
        "email",
        f"{micros_expr} AS moment",
        f"{_period(micros_expr)} AS period",
    )


def find_co_arrivals(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the co-arrivals, in ``PAIR_SCHEMA``, between ``new_df`` and ``history_df``, which must include ``new_df``.

    Only the periods of new arrivals and their neighbors are read, so ``history_df`` is best stored partitioned by
    ``period``.
    """
    periods = [row.period for row in new_df.select("period").distinct().collect()]
    pruned_df = history_df.filter(
        history_df.period.isin(
            sorted({period + offset for period in periods for offset in (-1, 0, 1)})
        )
    )
    return (
        probe_join(
            _split_by_platform(new_df),
            _split_by_platform(pruned_df),
            [_CO_ARRIVAL_RULE],
            row_id="event_id",
        )
        .selectExpr(
            "event_id_l AS shop_event_id",
            "event_id_r AS billing_event_id",
            "unique_id_l AS shop_uid",
            "unique_id_r AS billing_uid",
            "email_l AS email",
            "(moment_r - moment_l) / 1e6 AS gap_seconds",
        )
        .distinct()
    )


def _split_by_platform(events_df: DataFrame) -> Platforms:
    """Split events by platform, exploding billing events into every period that may contain a matching shop event."""
    shop_df, billing_df = Platforms.split(events_df)
    earliest, latest = (
        _period(f"moment {sign} {MAX_GAP_MICROSECONDS}") for sign in "-+"
    )
    return Platforms(
        shop_df,
        billing_df.drop("period").selectExpr(
            "*", f"explode(sequence({earliest}, {latest})) AS period"
        ),
    )


def _period(micros_expr: str) -> str:
    return f"int(({micros_expr}) DIV {2 * MAX_GAP_MICROSECONDS})"
