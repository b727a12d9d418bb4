"""Article extraction from web pages using per-host wrapper induction.

Each host's pages are hash-partitioned into cohorts of a few megabytes to avoid skew from large hosts. Only page
alignment is local to a cohort; template detection and article location use host-level aggregates. The shuffled pages
are read in three passes: to count texts, to weight slots by their variable text, and to extract the articles.
"""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from samefolk.functions.draws import random_int_below
from samefolk.functions.sql import text
from samefolk.functions.text import ascii_lower
from samefolk.llm.dom import Node, parse_html
from samefolk.llm.workers import prepare_workers
from samefolk.llm.wrappers import Weights, Wrapper
from samefolk.operators.frames import add_columns, union_by_name, summarize
from samefolk.operators.joins import lookup_join
from samefolk.session import checkpoint

COHORT_BYTES = 2_000_000

# Approximate minimum and maximum number of pages per cohort, regardless of page size.
FEWEST_COHORT_PAGES, MOST_COHORT_PAGES = 16, 128

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]+)"


def extract_articles(pages: DataFrame) -> DataFrame:
    """Extract the article from each (page_id, url, html) row and return ``page_id``, ``url`` and ``text``.

    The text has one line per block, and is empty if the HTML is null or contains no article. If a URL has no host, or
    a host has only one page, no template can be inferred and extraction relies on markup alone. Duplicate pages,
    including duplicate rows, count once during wrapper induction but are all returned.
    """
    host_expr = f"nullif(regexp_extract({ascii_lower('url')}, {text(_HOST)}), '')"
    site_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(make_valid_utf8(html), '') AS html",
        f"xxhash64(coalesce({host_expr}, '/' || page_id, '/' || xxhash64(html))) AS site",
    )
    weight_expr = f"least(greatest(octet_length(html) / {COHORT_BYTES}, 1 / {MOST_COHORT_PAGES}), 1 / {FEWEST_COHORT_PAGES})"
    cohort_counts = summarize(
        site_pages,
        "site",
        cohorts=f"bigint(ceil(sum(CAST({weight_expr} AS DECIMAL(8, 7)))))",
    )
    large_sites = checkpoint(cohort_counts.where("cohorts > 1"))
    joined = lookup_join(
        site_pages,
        large_sites,
        "site",
        spread_by="page_id, url",
        table_rows=large_sites.count(),
    )
    cohort_expr = (
        f"xxhash64(site, {random_int_below('coalesce(cohorts, 1)', 'page_id', 'url')})"
    )
    cohort_pages = joined.selectExpr(
        *site_pages.columns,
        "cohorts IS NOT NULL AS is_split",
        f"{cohort_expr} AS cohort",
    )
    prepare_workers(pages.sparkSession)

    # All three passes are in one query plan and read the same rows and columns, so they reuse one shuffle of the pages.
    def group_by_cohort() -> GroupedData:
        return cohort_pages.toDF(*cohort_pages.columns).groupBy("cohort")

    counts = _aggregate_host_totals(
        group_by_cohort().applyInArrow(
            _compute_cohort_counts, _partial_totals_schema(["pages"])
        )
    ).where("pages > 1")
    weights = (
        group_by_cohort()
        .cogroup(counts.groupBy("cohort"))
        .applyInArrow(_compute_cohort_weights, _partial_totals_schema(Weights._fields))
    )
    totals = union_by_name(counts, _aggregate_host_totals(weights)).groupBy("cohort")
    return (
        group_by_cohort()
        .cogroup(totals)
        .applyInArrow(_extract_cohort, "page_id BIGINT, url STRING, text STRING")
    )


def _aggregate_host_totals(partial_totals: DataFrame) -> DataFrame:
    """Return host-level totals for each (cohort, key). A page duplicated across cohorts is counted once."""
    measures = partial_totals.schema["amounts"].dataType.elementType.names[1:]
    flagged = add_columns(
        partial_totals, counted="cohort = min(cohort) OVER (PARTITION BY page)"
    )
    exploded = flagged.selectExpr("cohort", "counted", "inline(amounts)")
    cohort_totals = summarize(
        exploded,
        "cohort",
        "key",
        **{name: f"sum(IF(counted, {name}, 0))" for name in measures},
    )
    return add_columns(
        cohort_totals,
        **{name: f"sum({name}) OVER (PARTITION BY key)" for name in measures},
    )


def _partial_totals_schema(measures: Sequence[str]) -> StructType:
    return from_arrow_schema(_arrow_schema(measures))


def _arrow_schema(measures: Sequence[str]) -> pa.Schema:
    element_type = pa.struct([(name, pa.int64()) for name in ("key", *measures)])
    return pa.schema(
        {"cohort": pa.int64(), "page": pa.int64(), "amounts": pa.list_(element_type)}
    )


def _compute_cohort_counts(cohort: pa.Table) -> pa.Table:
    return _compute_partial_totals(
        cohort,
        {},
        ["pages"],
        lambda wrapper, page: [(key, 1) for key in wrapper.count(page)],
    )


def _compute_cohort_weights(cohort: pa.Table, totals: pa.Table) -> pa.Table:
    def compute_page_weights(wrapper: Wrapper, page: Node) -> list[tuple]:
        return [(key, *weights) for key, weights in wrapper.weigh(page).items()]

    return _compute_partial_totals(
        cohort, dict(_rows(totals, "pages")), Weights._fields, compute_page_weights
    )


def _compute_partial_totals(
    cohort: pa.Table,
    counts: dict[int, int],
    measures: Sequence[str],
    measure_page: Callable[[Wrapper, Node], list[tuple]],
) -> pa.Table:
    """Return one row per distinct page. Single-cohort hosts yield no rows, since they are aggregated during extraction."""
    rows = []
    if cohort["is_split"][0].as_py():
        wrapper = Wrapper(_parse_cohort(cohort)[1], cohort["site"][0].as_py(), counts)
        base_row = {"cohort": cohort["cohort"][0].as_py()}
        rows = [
            base_row | {"page": key, "amounts": measure_page(wrapper, page)}
            for key, page in wrapper.different.items()
        ]
    return pa.Table.from_pylist(rows, _arrow_schema(measures))


def _extract_cohort(cohort: pa.Table, totals: pa.Table) -> pa.Table:
    counts = weights = None
    if cohort["is_split"][0].as_py():
        counts = dict(_rows(totals, "pages"))
        weights = {
            key: Weights(*sums) for key, *sums in _rows(totals, *Weights._fields)
        }
    ids, pages = _parse_cohort(cohort)
    wrapper = Wrapper(pages, cohort["site"][0].as_py(), counts, weights)
    return ids.append_column("text", pa.array(map(wrapper.article, pages), pa.string()))


def _parse_cohort(cohort: pa.Table) -> tuple[pa.Table, list[Node]]:
    """Return the (page_id, url) table and parsed trees in a deterministic order, so every pass aligns them identically."""
    cohort = cohort.sort_by([("page_id", "ascending"), ("html", "ascending")])
    return cohort.select(["page_id", "url"]), [
        parse_html(html) for html in cohort["html"].to_pylist()
    ]


def _rows(totals: pa.Table, *measures: str) -> Iterable[tuple]:
    return zip(*totals.select(["key", *measures]).drop_null().to_pydict().values())
