"""Tests for filtering documents by ID."""

import pytest

from samefolk.llm.documents import apply_keep_decisions, filter_by_ids
from samefolk.operators import joins
from samefolk.operators.frames import create_literal_df
from tests.support import collect_sorted_rows

IDS = [
    -(2**63),
    -65,
    -64,
    -1,
    0,
    1,
    31,
    32,
    63,
    64,
    65,
    127,
    2**32,
    2**63 - 2,
    2**63 - 1,
]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_filter_distinguishes_adjacent_and_boundary_ids(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    documents_df = create_literal_df(
        spark,
        [(doc_id, 0, -1) for doc_id in IDS],
        "doc_id BIGINT, word BIGINT, bits BIGINT",
    )
    selected_ids = IDS[broadcasts::2]
    decisions_df = create_literal_df(
        spark,
        [(doc_id, doc_id in selected_ids) for doc_id in IDS],
        "doc_id BIGINT, kept BOOLEAN",
    )
    expected = [(doc_id, 0, -1) for doc_id in selected_ids]
    assert (
        collect_sorted_rows(filter_by_ids(documents_df, decisions_df.filter("kept")))
        == collect_sorted_rows(apply_keep_decisions(documents_df, decisions_df))
        == expected
    )


def test_each_broadcast_row_covers_64_consecutive_ids(
    spark, no_broadcasts, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    documents_df = spark.range(1_000).selectExpr("id AS doc_id", "string(id) AS text")
    for num_ids, is_broadcast in ((640, True), (641, False)):
        filtered_df = filter_by_ids(documents_df, spark.range(num_ids).toDF("doc_id"))
        filtered_df.explain()
        assert (
            "BroadcastHashJoin" in capsys.readouterr().out
        ) == is_broadcast and filtered_df.count() == num_ids
