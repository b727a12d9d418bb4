"""Greedy one-to-one matching of records from two platforms, in descending score order.

A pair is selected unless a better selected pair contains one of its records. This can be decided immediately for
mutual best matches, and for the top pairs of a cluster when processed in rank order. Each iteration resolves both
cases and drops conflicting pairs, so a long chain of conflicts does not need one iteration per link.
"""

from pyspark.sql import DataFrame

from samefolk.functions.sql import let
from samefolk.operators.components import connected_components, map_to_leaders
from samefolk.operators.frames import union_by_name, summarize
from samefolk.operators.joins import lookup_join
from samefolk.operators.linking import PAIR_KEYS
from samefolk.operators.matches import find_mutual_best_matches, exclude_records
from samefolk.session import checkpoint

# Maximum number of pairs per cluster processed greedily in one iteration. The rest are deferred to the next.
PAIRS_PER_TURN = 500

_MERIT = (
    "struct(-match_probability AS rank, unique_id_l, unique_id_r, match_probability)"
)


def match_one_to_one(pairs: DataFrame) -> DataFrame:
    """Select one-to-one matches from distinct scored pairs, with each match's rank for its left and right record."""
    pairs = checkpoint(pairs.select(*PAIR_KEYS, "match_probability"))
    match_dfs = [checkpoint(find_mutual_best_matches(pairs).drop("rivals"))]
    unresolved_df = checkpoint(_exclude_matched_records(pairs, match_dfs[0]))
    clusters_df = connected_components(
        unresolved_df.selectExpr("unique_id_l AS id_low", "unique_id_r AS id_high")
    )
    unresolved_df = checkpoint(
        map_to_leaders(
            unresolved_df.selectExpr("*", "unique_id_l AS cluster"),
            clusters_df,
            "cluster",
        )
    )
    while not unresolved_df.isEmpty():
        new_matches_df = union_by_name(
            find_mutual_best_matches(unresolved_df), _match_greedily(unresolved_df)
        )
        match_dfs.append(checkpoint(new_matches_df.select(pairs.columns).distinct()))
        unresolved_df = checkpoint(
            _exclude_matched_records(unresolved_df, match_dfs[-1])
        )
    return _add_choice_ranks(union_by_name(*match_dfs), pairs)


def _exclude_matched_records(pairs: DataFrame, matches_df: DataFrame) -> DataFrame:
    return exclude_records(
        pairs,
        matches_df.selectExpr("explode(array(unique_id_l, unique_id_r)) AS unique_id"),
    )


def _match_greedily(unresolved_df: DataFrame) -> DataFrame:
    ranked_df = unresolved_df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY cluster ORDER BY {_MERIT}) AS turn"
    )
    has_conflict = "exists(taken, one -> one.unique_id_l = pair.unique_id_l OR one.unique_id_r = pair.unique_id_r)"
    greedy_expr = f"reduce(queue, slice(queue, 1, 0), (taken, pair) -> IF({has_conflict}, taken, taken || array(pair)))"
    top_pairs_df = summarize(
        ranked_df.filter(f"turn <= {PAIRS_PER_TURN}"),
        "cluster",
        pairs=f"collect_list({_MERIT})",
    )
    return top_pairs_df.selectExpr(
        f"inline({let('queue', 'sort_array(pairs)', greedy_expr)})"
    )


def _add_choice_ranks(matches_df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``choice_l`` and ``choice_r``, the 1-based rank of each match among its left and right record's pairs."""
    record_expr = "explode(array(unique_id_l, unique_id_r)) AS record"
    candidates_df = pairs.selectExpr(f"{_MERIT} AS offer", record_expr)
    record_matches_df = matches_df.selectExpr("*", record_expr)
    return summarize(
        lookup_join(
            candidates_df, record_matches_df, "record", how="inner", spread_by="offer"
        ).filter(f"offer <= {_MERIT}"),
        *PAIR_KEYS,
        "match_probability",
        choice_l="count_if(record = unique_id_l)",
        choice_r="count_if(record = unique_id_r)",
    )
