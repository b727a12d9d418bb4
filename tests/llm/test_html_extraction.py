"""Tests for article extraction. All pages, including reader comments, are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from samefolk.llm import jobs
from samefolk.llm.dom import parse_html
from samefolk.llm.html_extraction import extract_articles
from samefolk.llm.wrappers import Wrapper
from samefolk.operators.frames import create_literal_df
from tests.llm.support import prose, with_conflicting_columns
from tests.support import read_records, collect_sorted_rows

# In each layout, {title} and {body} form the article, and {other} is non-article text that varies by page.
LAYOUTS = {
    "semantic": """
        <header><h1>Daily Kalo</h1></header><nav><a href=/>{other}</a></nav><main><article><header><h1>{title}</h1>
        </header>{body}<div class="ad-slot">{other}</div><footer>{other}</footer><section id=comments><article>
        <p>{other}</article></section></article></main><aside>{other}</aside><form><p>{other}<input></form>""",
    "meaningless classes": """
        <div class=q1><div class=zz>Daily Kalo, since 1990</div><div class=k><div class=m><h1>{title}</h1>
        <div class=t>Tell your friends about us.</div>{body}<p>Thank you for reading.</p></div>
        <div class=s><h3>Most read</h3><p>{other}</p></div></div><div class=f>Printed on recycled bits.</div></div>""",
    "bare divs": """
        <div><a href=a>{other}</a> <a href=b>More</a></div><div>We use biscuits.</div>
        <div><h1>{title}</h1>{body}</div><div>Daily Kalo, {other}</div>""",
    "table": """
        <table><tr><td>Daily Kalo<tr><td><a href=a>Home</a><br><a href=b>{other}</a><td><h1>{title}</h1>{body}
        <td>{other}</table>""",
    "flat": "<p><a href=/>{other}</a></p><div>Daily Kalo</div><h1>{title}</h1>{body}<div>The small print.</div>",
    "headline apart": """
        <form><div class="page has-sidebar"><div class=top><h1>{title}</h1></div><div class=text>{body}</div>
        <div class=sidebar>{other}</div></div></form>""",
    "unnamed comments": """
        <div class=a><h1>{title}</h1>{body}</div>
        <div class=b><div class=c>{other} {other} {other} {other}</div>
        <div class=c>{other} {other} {other}</div></div>""",
}


def site(layout: str, seeds) -> tuple[list[str], list[str]]:
    """Generate HTML pages in the given layout, along with their expected article texts."""
    pages, articles = [], []
    for seed in seeds:
        title, *paragraphs = (
            prose(100 * seed + i, 40 if i else 5) for i in range(2 + seed % 4)
        )
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        pages.append(
            LAYOUTS[layout].format(
                title=title, body=body, other=prose(100 * seed + 50, 6)
            )
        )
        articles.append("\n".join([title, *paragraphs]))
    return pages, articles


def extracted(*pages: str) -> list[str]:
    trees = [parse_html(page) for page in pages]
    return list(map(Wrapper(trees).article, trees))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_only_article_text(layout):
    pages, articles = site(layout, range(8))
    assert extracted(*pages) == articles


@pytest.mark.parametrize("lead_words", [10, 60, 400])
@pytest.mark.parametrize("body_box", ["<p>{}</p>", "<div class=inner><p>{}</p></div>"])
def test_preserves_lead_and_body_in_separate_containers(lead_words, body_box):
    layout = f"""<div class=top><h1>{{}}</h1><p>{{}}</p></div><div class=ad>Buy.</div><div class=text>{body_box}</div>
        <div class=s><h3>Most read</h3><p>{{}}</p></div>"""
    articles = [
        (prose(i, 5), prose(10 + i, lead_words), prose(20 + i, 100)) for i in range(8)
    ]
    pages = [
        layout.format(*article, prose(30 + i, 6)) for i, article in enumerate(articles)
    ]
    assert extracted(*pages) == ["\n".join(article) for article in articles]


def test_detecting_static_boilerplate_requires_multiple_pages():
    pages, _ = site("meaningless classes", [3, 2])
    assert (
        "Tell your friends" in extracted(pages[0])[0]
        and "Tell your friends" not in extracted(*pages)[0]
    )


def test_supports_multiple_layouts_per_host():
    (pages, articles), (table_pages, table_articles) = site(
        "meaningless classes", range(5)
    ), site("table", range(5, 11))
    assert extracted(*pages, *table_pages) == articles + table_articles


@pytest.mark.parametrize("layout", ["semantic", "bare divs"])
def test_exact_and_near_duplicates_are_not_treated_as_boilerplate(layout):
    pages, articles = site(layout, [3] * 30 + [1, 2])
    assert extracted(*pages) == articles
    edited_pages = [
        pages[0].replace("</p><p>", f" edit {i}</p><p>", 1) for i in range(6)
    ]
    assert extracted(*edited_pages) == [extracted(page)[0] for page in edited_pages]


def test_preserves_paragraph_shared_by_many_articles():
    pages, _ = site("semantic", range(10))
    pages[:6] = (
        page.replace("</header><p>", "</header><p>A popular saying.<p>")
        for page in pages[:6]
    )
    assert ["A popular saying." in text for text in extracted(*pages)] == [True] * 6 + [
        False
    ] * 4


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  text", "just text"),
        (
            "<P>a&amp;b &lt;p&gt; &#233;&eacute;\n\t x<B>y</B>z &amp;lt;",
            "a&b <p> éé xyz &lt;",
        ),
        (
            "<p><b>one<br><p>two<ul><li>three<li>four</ul>five</i></div>",
            "one\ntwo\nthree\nfour\nfive",
        ),
        (
            "<title>t</title><script>a='</p><p>'</script><style>p{}</style><!-- <p>c --><p title='>'>1 < 2",
            "1 < 2",
        ),
        (
            "<p>a <button><span>b</span></button><span hidden>c</span><svg/>d <a href=/x/>link</a> here",
            "a d link here",
        ),
        (
            "<article><p><a href=x>A linked line.</a><table><tr><td>1<td>2</table></article>",
            "A linked line.\n1\n2",
        ),
        ("<nav>menu</nav><div class=ad>buy</div><article></article>", ""),
        ("<p>cut off <a href='", "cut off"),
        ("<div>" * 5_000 + "deep<p>er", "deep\ner"),
        ("&#" + "9" * 5_000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(10),
)
def test_parses_html_leniently(html, text):
    assert extracted(html) == [text]


@pytest.mark.parametrize("depth", [3, 127, 128, 5_000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    boilerplate = "<nav><div>menu</div>more</nav><aside>tip</aside><div class=comment>hi</div><b hidden>x</b>"
    assert extracted(f"{'<div>' * depth}<p>one{boilerplate}<p class=ad>buy<p>two") == [
        "one\ntwo"
    ]


TAGS = [
    "p",
    "div",
    "a",
    "b",
    "li",
    "td",
    "tr",
    "h1",
    "article",
    "main",
    "nav",
    "button",
    "div class=ad",
    "script",
]
TAG_SOUP = st.lists(
    st.sampled_from(
        [
            *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
            "one",
            "two ",
            "<",
            "&",
        ]
    )
)


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(st.lists(TAG_SOUP.map("".join), min_size=1, max_size=5))
def test_malformed_html_yields_whitespace_normalized_lines(pages):
    for text in extracted(*pages):
        assert not text or all(
            line and line == " ".join(line.split()) for line in text.split("\n")
        )


def test_splits_large_host_and_preserves_edge_case_rows(spark):
    pages, articles = site("meaningless classes", range(400))
    long_text = prose(1, 100_000)
    rows = [
        (i, f"https://user@Big.test:{i}/{i}", *page)
        for i, page in enumerate(zip(pages, articles))
    ]
    rows += [
        rows[0],
        (-1, "https://big.test", None, ""),
        (None, None, "", ""),
        (-2, "//a.test", long_text, long_text),
    ]
    rows += [
        (i, "no url", f"<div class=a>Shared.</div><p>{i}", f"Shared.\n{i}")
        for i in range(500, 506)
    ]
    schema = "page_id BIGINT, url STRING, html STRING"
    result_df = extract_articles(
        with_conflicting_columns(
            create_literal_df(spark, [row[:3] for row in rows], schema)
        )
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_articles(create_literal_df(spark, [], schema)).isEmpty()


def count_single_host_extraction_errors(
    spark, *sites: tuple[list[str], list[str]]
) -> int:
    """Count the pages whose extracted text differs from the expected article."""
    pages, articles = (sum(part, []) for part in zip(*sites))
    rows = [
        (page_id, f"https://big.test/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    result_df = extract_articles(
        create_literal_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )
    return sum(
        row.text != article
        for row, article in zip(sorted(result_df.collect()), articles, strict=True)
    )


def test_removes_boilerplate_from_rare_layouts_on_large_host(spark):
    rare_sites = (
        site("meaningless classes", range(30)),
        site("table", range(30, 40)),
        site("bare divs", range(40, 44)),
    )
    assert (
        count_single_host_extraction_errors(
            spark, *rare_sites, site("semantic", range(44, 3_000))
        )
        == 0
    )


def test_duplicates_across_cohorts_count_as_one_page(spark):
    assert (
        count_single_host_extraction_errors(
            spark,
            site("bare divs", [0] * 200 + [1, 2, 3]),
            site("semantic", range(4, 2_800)),
        )
        == 0
    )


def test_job_extracts_article_element_from_every_page(spark, small_data):
    expected = []
    for page in read_records(small_data, "pages"):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(jobs.extract_page_texts(spark, small_data)) == sorted(
        expected
    )
