"""DuckDB reference queries for the output of ``samefolk.streaming.review`` after all input is processed."""

from samefolk.plans.shared_sql import VERDICTS

STREAM_ACCEPTED_LINKS = f"""
WITH {VERDICTS}
SELECT id_low, id_high, decision_id, decided_at::TIMESTAMP AS decided_at, analyst
FROM latest_verdicts SEMI JOIN queue USING (id_low, id_high) WHERE decision = 'accept'"""

STREAM_REVIEW_THROUGHPUT = f"""
WITH {VERDICTS}
SELECT date_trunc('day', decided_at::TIMESTAMP)::TIMESTAMP AS day_start, coalesce(analyst, 'unknown') AS analyst,
       count(*) AS verdicts, count(*) FILTER (decision = 'accept') AS accepted,
       count(*) FILTER (decision = 'reject') AS rejected,
       count(*) FILTER (coalesce(decision, '') NOT IN ('accept', 'reject')) AS undecided
FROM verdicts GROUP BY 1, 2"""
