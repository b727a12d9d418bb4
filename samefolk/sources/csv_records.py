"""Reassemble multiline CSV records from file splits, without reading any file sequentially.

A line in the middle of a file may start inside or outside a quoted value, so both cases are evaluated. ``opens`` is
true if the line ends inside quotes when it starts outside them, and ``stays`` if it does when it starts inside. The
same two flags describe a sequence of lines, so they are accumulated within each split first, and then across the
file's splits using one summary row per split.
"""

from pyspark.sql import DataFrame

from samefolk.functions.parsing import has_unclosed_quote, split_csv_fields
from samefolk.operators.frames import add_columns, summarize
from samefolk.session import checkpoint

_SPLIT_WINDOW = "PARTITION BY _file, _split ORDER BY _order"
_FILE_WINDOW = "PARTITION BY _file ORDER BY _split"
_PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_NOT_BLANK = r"value RLIKE r'[^\x00-\x20]'"


def ends_in_quotes(line: str) -> str:
    """Return a SQL predicate for whether ``line`` ends inside a quoted value, assuming it starts a record."""
    return f"""(contains({line}, '"') AND {has_unclosed_quote(line, split_csv_fields(line))})"""


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Combine lines (_file, _split, _order, value), including line terminators, into records (_file, _order, value).

    Records are numbered from 0 in each file, and blank lines between records are dropped. Raises ``ValueError`` if a
    file ends inside a quoted value.
    """
    flagged_df = add_columns(
        lines_df,
        opens=ends_in_quotes("value"),
        stays=ends_in_quotes("""('"' || value)"""),
    )
    count_exprs = {
        flag: f"count_if(NOT {flag} AND {_NOT_BLANK})" for flag in ("opens", "stays")
    }
    index_exprs = {
        f"number_{flag}": f"{expr} OVER ({_SPLIT_WINDOW} {_PRECEDING_ROWS})"
        for flag, expr in count_exprs.items()
    }
    lines_df = checkpoint(
        add_columns(_accumulate_quote_state(flagged_df, _SPLIT_WINDOW), **index_exprs)
    )

    end_state_exprs = {flag: f"max_by({flag}, _order)" for flag in count_exprs}
    splits_df = summarize(
        lines_df,
        "_file",
        "_split",
        **end_state_exprs,
        **{f"records_{flag}": expr for flag, expr in count_exprs.items()},
    )
    splits_df = add_columns(
        _accumulate_quote_state(splits_df, _FILE_WINDOW),
        begins_inside=f"lag(opens, 1, false) OVER ({_FILE_WINDOW})",
        is_last=f"lead(_split) OVER ({_FILE_WINDOW}) IS NULL",
    )
    offset_expr = f"sum(IF(begins_inside, records_stays, records_opens)) OVER ({_FILE_WINDOW} {_PRECEDING_ROWS})"
    splits_df = checkpoint(
        add_columns(splits_df, records_before=f"coalesce({offset_expr}, 0)")
    )
    if unterminated_split := splits_df.filter("is_last AND opens").first():
        raise ValueError(f"{unterminated_split['_file']} ends inside a quoted value.")

    concat_expr = (
        "array_join(sort_array(collect_list(struct(_split, _order, value))).value, '')"
    )
    records_df = summarize(
        lines_df.join(
            splits_df.select("_file", "_split", "begins_inside", "records_before"),
            ["_file", "_split"],
        ),
        "_file",
        "records_before + IF(begins_inside, number_stays, number_opens) AS number",
        value=rf"regexp_replace({concat_expr}, r'\A[\x00-\x20]*[\r\n]|(?:\r\n|\r|\n)\z', '')",
    )
    return records_df.filter(_NOT_BLANK).withColumnRenamed("number", "_order")


def _accumulate_quote_state(df: DataFrame, window: str) -> DataFrame:
    """Replace ``opens`` and ``stays`` with the cumulative quote state up to and including each row.

    A row with equal flags resets the state regardless of earlier rows. Any other row preserves or toggles it.
    """
    flips_df = add_columns(df, flips=f"count_if(opens AND NOT stays) OVER ({window})")
    resets_df = add_columns(
        flips_df,
        settled=f"last(IF(opens = stays, int(opens) - flips, NULL), true) OVER ({window})",
    )
    state_exprs = {
        flag: f"(coalesce(settled, {initial_state}) + flips) % 2 = 1"
        for initial_state, flag in enumerate(("opens", "stays"))
    }
    return add_columns(resets_df, **state_exprs).drop("flips", "settled")
