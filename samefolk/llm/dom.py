"""A lenient HTML parser that builds a tree of block elements with visible text nodes as leaves."""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

TEXT = "#text"

# Block-level content and layout elements. All other elements are treated as inline.
CONTENT_TAGS = frozenset(
    f"{TEXT} address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary ul".split()
)
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav section "
    "table tbody td tfoot th thead tr".split()
)

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe".split()
)

# Elements nested deeper than this still delimit blocks and mark boilerplate, but are flattened to their text nodes.
MAX_DEPTH = 128

_BLOCK_TAGS = CONTENT_TAGS | LAYOUT_TAGS
_NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# The open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|textarea|title) (?=[\s/>]) (?: [^<>]*/> | .*?(?:</\1\s*>|\Z) )
           | (/?) ([a-z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*+) (?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Matches numeric character references that may exceed Python's digit limit for integer conversion.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{600,};?")

# Classes such as 'has-sidebar' and 'tag-cookies' describe the page, not the element.
_PAGE_MODIFIER_PATTERN = re.compile(
    r"(?:^|[-_])(?:category|has|no|tag|with|without)[-_]"
)


class Node:
    """A block element or text node.

    label: the tag, classes and id, with digits stripped from the latter two; identifies nodes of the same kind.
    furniture: whether the markup identifies the node as boilerplate; ``by_name_only`` is set if that is only a hint.
    prose, linked: the subtree's character counts outside and inside links, excluding boilerplate.
    """

    __slots__ = (
        "tag",
        "label",
        "furniture",
        "by_name_only",
        "children",
        "text",
        "prose",
        "linked",
    )

    def __init__(
        self,
        tag: str,
        label: str,
        is_boilerplate: bool = False,
        by_name_only: bool = False,
    ) -> None:
        self.tag = tag
        self.label = label
        self.furniture = is_boilerplate
        self.by_name_only = by_name_only
        self.children: list[Node] = []
        self.text, self.prose, self.linked = "", 0, 0

    def outermost(self, *tags: str) -> Iterator["Node"]:
        """Yield the outermost descendants matching any of ``tags`` in document order, skipping boilerplate subtrees."""
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            if node.furniture:
                continue
            if node.tag in tags:
                yield node
            else:
                stack += node.children[::-1]


def parse_html(html: str) -> Node:
    """Parse a page into a tree, tolerating missing, unmatched and misnested end tags."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._blocks = [Node("body", "body")]
        # Stack of open elements: the tag, and whether it is inline boilerplate whose content is skipped.
        self._open: list[tuple[str, bool]] = []
        self._open_counts = defaultdict(int)
        self._skipping = 0
        self._run: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        if not self._skipping:
            self._run.append(
                unescape(
                    _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            )
            if self._open_counts["a"]:
                self._linked += len(self._run[-1])

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS and not self._skipping
        if is_block or tag in ("br", "hr"):
            self._end_run()
        while is_block and (
            self._blocks[-1].tag == "p"
            or self._blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        if tag in _NO_CONTENT_TAGS or tag in ("br", "hr"):
            return
        if tag == "a":
            self.end("a")
        elif not is_block and attributes.endswith("/"):
            return
        in_article = self._open_counts["article"] + self._open_counts["main"] > 0
        label, is_boilerplate, by_name_only = _classify_element(
            tag, attributes, in_article
        )
        if is_block:
            self._blocks.append(Node(tag, label, is_boilerplate, by_name_only))
        is_skipped = not is_block and (is_boilerplate or self._skipping > 0)
        self._open.append((tag, is_skipped))
        self._open_counts[tag] += 1
        self._skipping += is_skipped

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._skipping:
            self._end_run()
        while self._open_counts[tag]:
            innermost_tag, is_skipped = self._open[-1]
            closes_block_early = (
                innermost_tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and not is_skipped
            )
            if closes_block_early or self._close() == tag:
                return

    def finish(self) -> Node:
        self._end_run()
        while self._open:
            self._close()
        return self._blocks[0]

    def _close(self) -> str:
        tag, is_skipped = self._open.pop()
        self._open_counts[tag] -= 1
        self._skipping -= is_skipped
        if tag in _BLOCK_TAGS and not is_skipped:
            self._end_run()
            node = self._blocks.pop()
            if node.by_name_only and _is_article_container(node):
                node.furniture = False
            if len(self._blocks) == MAX_DEPTH:
                node.children = list(node.outermost(TEXT))
            self._attach(node)
        return tag

    def _end_run(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            node = Node(TEXT, TEXT)
            node.text, node.linked = text, min(self._linked, len(text))
            node.prose = len(text) - node.linked
            self._attach(node)
        self._run, self._linked = [], 0

    def _attach(self, node: Node) -> None:
        parent = self._blocks[-1]
        parent.children.append(node)
        if not node.furniture:
            parent.prose += node.prose
            parent.linked += node.linked


def _is_article_container(node: Node) -> bool:
    """Return whether the node contains a ``main`` element, or an ``h1`` plus substantial other text."""
    return any(
        inner.tag == "main" or node.prose > 200 + inner.prose
        for inner in node.outermost("main", "h1")
    )


@lru_cache(maxsize=1024)
def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, bool, bool]:
    """Return the element's label, whether it is boilerplate, and whether that is based only on a name hint."""
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = sorted(
        re.sub(r"\d+", "", f"{attrs.get('class', '')} {attrs.get('id', '')}").split()
    )
    words = {
        word
        for name in names
        if not _PAGE_MODIFIER_PATTERN.search(name)
        for word in re.split("[-_]", name)
    }
    style = attrs.get("style", "").replace(" ", "")
    is_hidden = (
        "hidden" in attrs or "display:none" in style or "visibility:hidden" in style
    )
    has_explicit_marker = (
        is_hidden or tag in BOILERPLATE_TAGS or attrs.get("role") in BOILERPLATE_ROLES
    )
    is_page_header = (
        "header" in (tag, *words)
        and not in_article
        and words.isdisjoint(("article", "entry", "post"))
    )
    has_name_hint = tag != "main" and (
        is_page_header or tag == "form" or not words.isdisjoint(BOILERPLATE_NAMES)
    )
    return (
        ".".join([tag, *names]),
        has_explicit_marker or has_name_hint,
        has_name_hint and not has_explicit_marker,
    )
