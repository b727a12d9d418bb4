"""Wrapper induction: learn a site's template from its pages and use it to extract each page's article.

Pages are incrementally aligned with a tree of slots using simple tree matching (Yang 1991; Zhai and Liu 2005). Text
that is constant within a slot across pages is template text. Slots whose text varies are content, and the article is
the region of the page where they contain prose rather than links, ads or comments.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from math import inf
from typing import NamedTuple

from xxhash import xxh64_intdigest

from samefolk.llm.dom import CONTENT_TAGS, TEXT, Node

# A text is constant if at least this fraction of pages has it in the same slot.
CONSTANT_TEXT_RATIO = 0.8

# With fewer distinct pages than this, a shared paragraph may be a coincidence.
MIN_SUPPORT_PAGES = 4

# Share of varying prose a region needs to qualify as the article. The lower threshold applies if it has the headline.
ARTICLE_SHARE, SHARE_WITH_HEADLINE = 0.6, 0.25

# Paragraphs next to that region are also part of the article if their share exceeds this threshold.
NOISE_RATIO = 0.05

# A slot is a link list if more than this fraction of its text is link text.
LINK_DENSITY_THRESHOLD = 0.7

# Siblings with these bare labels are distinguished by position, unless there are enough to indicate a list.
_POSITIONAL_LABELS = frozenset(("center", "div", "table", "td", "tr"))
_MAX_POSITIONAL_SIBLINGS = 12

_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


@dataclass(slots=True, eq=False)
class Slot:
    """A position in the site's layout, with its observed ``texts`` and a ``key`` that identifies it across wrappers."""

    label: str
    children: list["Slot"] = field(default_factory=list)
    texts: set[str] = field(default_factory=set)
    key: int = 0


class Weights(NamedTuple):
    """Character counts for a slot's subtree, summed over all distinct pages that contain the slot.

    ``in_parent`` and ``in_page`` count the varying prose in the parent and the whole page on those pages only, so the
    slot's share does not depend on how common its layout is.
    """

    varying_prose: int = 0
    prose: int = 0
    linked: int = 0
    in_parent: int = 0
    in_page: int = 0

    @property
    def share(self) -> float:
        return self.varying_prose / max(self.in_parent, 1)


class Outline(NamedTuple):
    """A page's tree with repeated siblings, such as paragraphs, collapsed into one entry that lists their ``nodes``."""

    label: str
    children: list["Outline"]
    nodes: list[Node]


class Matching(NamedTuple):
    """An alignment of slots to outline entries that preserves ancestry and order. Equal text raises the ``score``."""

    score: int
    pairs: tuple[tuple[Slot, Outline], ...]


_NO_MATCH = Matching(0, ())
_ZERO_WEIGHTS = Weights()


def build_outline(*nodes: Node) -> Outline:
    """Build a single outline from nodes that share a label."""
    groups: dict[tuple[str, int], list[Node]] = {}
    for node in nodes:
        use_position = len(node.children) <= _MAX_POSITIONAL_SIBLINGS
        for index, child in enumerate(node.children):
            position = (
                index if use_position and child.label in _POSITIONAL_LABELS else 0
            )
            groups.setdefault((child.label, position), []).append(child)
    return Outline(
        nodes[0].label,
        [build_outline(*group) for group in groups.values()],
        list(nodes),
    )


def match_trees(slot: Slot, outline: Outline) -> Matching:
    """Return the highest-scoring matching of two trees whose roots have the same label."""
    row = [_NO_MATCH] * (len(outline.children) + 1)
    labels = {child.label for child in outline.children}
    for child_slot in (child for child in slot.children if child.label in labels):
        prev_row, row = row, [_NO_MATCH]
        for index, child in enumerate(outline.children):
            best = (
                row[-1]
                if row[-1].score > prev_row[index + 1].score
                else prev_row[index + 1]
            )
            if child_slot.label == child.label:
                prefix_match = prev_row[index]
                subtree_match = match_trees(child_slot, child)
                if prefix_match.score + subtree_match.score > best.score:
                    best = Matching(
                        prefix_match.score + subtree_match.score,
                        prefix_match.pairs + subtree_match.pairs,
                    )
            row.append(best)
    return Matching(
        1 + (outline.nodes[0].text in slot.texts) + row[-1].score,
        ((slot, outline), *row[-1].pairs),
    )


class Wrapper:
    """The layout shared by a set of pages from one site. Pages with identical text are counted once.

    If ``pages`` is only a subset of the site, ``site_counts`` and ``site_weights`` are the results of ``count`` and
    ``weigh`` summed over all of the site's distinct pages. Counts below two may be omitted.
    """

    def __init__(
        self,
        pages: Sequence[Node],
        site_key: int = 0,
        site_counts: Mapping[int, int] | None = None,
        site_weights: Mapping[int, Weights] | None = None,
    ) -> None:
        self.root = Slot("body")
        self.different: dict[int, Node] = {}
        self._slots: dict[Node, Slot] = {}
        self._site_counts = site_counts
        self._site_weights = site_weights
        for page in pages:
            page_text = "\n".join(node.text for node in page.outermost(TEXT))
            is_new = (
                self.different.setdefault(_stable_hash(site_key, page_text), page)
                is page
            )
            outline = build_outline(page)
            matched_slots = {
                id(entry): slot for slot, entry in match_trees(self.root, outline).pairs
            }
            self._absorb(self.root, outline, matched_slots, is_new)
        self._name_slots(site_key)

    def article(self, page: Node) -> str:
        """Extract the article text from one of the wrapper's pages, one block per line."""
        return "\n".join(
            text
            for part in self._article_parts(page)
            for text in self._content(part, part)
        )

    def count(self, page: Node) -> set[int]:
        """Return the keys this page counts toward: the root, each text slot and each (slot, text) pair."""
        slot_texts = [
            (self._slots[node].key, node.text) for node in page.outermost(TEXT)
        ]
        return {
            self.root.key,
            *(key for key, _ in slot_texts),
            *(_stable_hash(key, text) for key, text in slot_texts),
        }

    def weigh(self, page: Node) -> dict[int, Weights]:
        """Return the page's contribution to each slot's weights, by slot key."""
        sums = defaultdict(lambda: [0, 0, 0])
        parent_keys = {}

        def visit(node: Node, parent_key: int) -> int:
            key = self._slots[node].key
            if node.tag == TEXT:
                varying_prose = 0 if self._is_constant(node) else node.prose
            else:
                varying_prose = sum(
                    [
                        visit(child, key)
                        for child in node.children
                        if not child.furniture
                    ]
                )
            parent_keys[key], slot_sums = parent_key, sums[key]
            slot_sums[:] = (
                slot_sums[0] + varying_prose,
                slot_sums[1] + node.prose,
                slot_sums[2] + node.linked,
            )
            return varying_prose

        page_total = visit(page, self.root.key)
        return {
            key: Weights(*slot_sums, sums[parent_keys[key]][0], page_total)
            for key, slot_sums in sums.items()
        }

    @cached_property
    def _counts(self) -> Mapping[int, int]:
        if self._site_counts is not None:
            return self._site_counts
        return Counter(
            key for page in self.different.values() for key in self.count(page)
        )

    @cached_property
    def _totals(self) -> Mapping[int, Weights]:
        if self._site_weights is not None:
            return self._site_weights
        weights_by_slot = defaultdict(list)
        for page in self.different.values():
            for key, weights in self.weigh(page).items():
                weights_by_slot[key].append(weights)
        return {
            key: Weights(*map(sum, zip(*weights)))
            for key, weights in weights_by_slot.items()
        }

    def _absorb(
        self, slot: Slot, outline: Outline, matched_slots: dict[int, Slot], is_new: bool
    ) -> None:
        """Merge the outline's nodes into the slot. Unmatched children get a new slot after their left sibling's."""
        for node in outline.nodes:
            self._slots[node] = slot
        if is_new and outline.label == TEXT:
            slot.texts.update(node.text for node in outline.nodes)
        index = 0
        for child in outline.children:
            if matched_slot := matched_slots.get(id(child)):
                index = slot.children.index(matched_slot, index)
            else:
                slot.children.insert(index, Slot(child.label))
            self._absorb(slot.children[index], child, matched_slots, is_new)
            index += 1

    def _name_slots(self, site_key: int) -> None:
        """Assign each slot a key from its label path. Slots that share a path are distinguished by index and count."""
        slots_by_path = defaultdict(list)
        stack = [(self.root, site_key)]
        while stack:
            slot, parent_hash = stack.pop()
            path_hash = _stable_hash(parent_hash, slot.label)
            slots_by_path[path_hash].append(slot)
            stack += [(child, path_hash) for child in reversed(slot.children)]
        for path_hash, slots in slots_by_path.items():
            for index, slot in enumerate(slots):
                slot.key = _stable_hash(path_hash, f"{index} of {len(slots)}")

    def _pages_with(self, text_node: Node) -> int:
        return self._counts.get(
            _stable_hash(self._slots[text_node].key, text_node.text), 0
        )

    def _is_constant(self, text_node: Node) -> bool:
        page_count = self._pages_with(text_node)
        # With enough support, compare against only the pages that contain the slot instead of all pages.
        baseline_slot = (
            self._slots[text_node] if page_count >= MIN_SUPPORT_PAGES else self.root
        )
        return (
            page_count > 1
            and page_count >= CONSTANT_TEXT_RATIO * self._counts[baseline_slot.key]
        )

    def _is_template(self, text_node: Node, container: Node) -> bool:
        if not self._is_constant(text_node):
            return False
        weights = self._weights(container)
        if not weights.varying_prose and container.tag not in ("article", "h1"):
            return True
        # Constant text in an article may be coincidental. If most of it is constant, the pages are near-duplicates.
        return (
            self._pages_with(text_node) >= MIN_SUPPORT_PAGES
            and 2 * weights.varying_prose > weights.prose
        )

    def _weights(self, node: Node) -> Weights:
        return self._totals.get(self._slots[node].key, _ZERO_WEIGHTS)

    def _weight(self, node: Node) -> int:
        return self._weights(node).varying_prose

    def _headlines(self, node: Node) -> list[Node]:
        return [
            heading
            for heading in ([node] if node.tag == "h1" else node.outermost("h1"))
            if self._weight(heading)
        ]

    def _article_parts(self, page: Node) -> list[Node]:
        """Return the article's element and its same-slot or adjacent siblings, preceded by any separate headline."""
        articles = list(page.outermost("article"))
        if articles:
            best = max(
                articles,
                key=lambda node: (bool(self._headlines(node)), self._weight(node)),
            )
            if self._headlines(best):
                return [
                    node
                    for node in articles
                    if self._slots[node] is self._slots[best] and self._headlines(node)
                ]
            if self._weight(best) >= SHARE_WITH_HEADLINE * self._weights(
                best
            ).in_page or not self._headlines(page):
                return self._headlines(page)[:1] + [
                    node for node in articles if self._slots[node] is self._slots[best]
                ]
        region, before, after = page, [], []
        while subregion := self._narrower(region):
            siblings = [child for child in region.children if not child.furniture]
            index, slot_counts = siblings.index(subregion), Counter(
                self._slots[child] for child in siblings
            )
            can_extend = subregion.tag != "main" and not any(
                subregion.outermost("main")
            )
            candidates = {
                child
                for child in siblings
                if can_extend and slot_counts[self._slots[child]] == 1
            }
            # An article begins at its headline.
            leading = (
                []
                if self._headlines(subregion)
                else self._adjoining(siblings[:index][::-1], candidates)
            )
            for sibling in siblings[:index]:
                before += [sibling] if sibling in leading else self._headlines(sibling)
            region, after = (
                subregion,
                self._adjoining(siblings[index + 1 :], candidates) + after,
            )
        return [*before, region, *after]

    def _adjoining(self, siblings: list[Node], candidates: set[Node]) -> list[Node]:
        """Return the siblings that continue the article, given those on one side of it ordered nearest first."""
        parts = []
        for sibling in siblings:
            if (
                not self._weight(sibling)
                or _has_high_link_density(sibling)
                or sibling.tag in CONTENT_TAGS
            ):
                continue
            if sibling not in candidates or not self._holds_article_text(sibling):
                break
            parts.append(sibling)
            if self._headlines(sibling):
                break
        return parts

    def _holds_article_text(self, container: Node) -> bool:
        """Return whether the container's own paragraphs vary. A leading constant heading marks it as unrelated."""
        has_headline = bool(self._headlines(container))
        share = self._weights(container).share
        while True:
            children = [child for child in container.children if not child.furniture]
            if (
                children
                and children[0].tag in _HEADINGS
                and not self._weight(children[0])
                and not has_headline
            ):
                return False
            varying_nodes = [child for child in children if self._weight(child)]
            if len(varying_nodes) != 1 or varying_nodes[0].tag in CONTENT_TAGS:
                break
            container = varying_nodes[0]
        # Treat small amounts of text outside paragraphs as a date or byline.
        return any(
            child.tag == "p" or (child.tag == TEXT and share > SHARE_WITH_HEADLINE)
            for child in varying_nodes
        )

    def _narrower(self, region: Node) -> Node | None:
        """Return the child that contains the article, or None if it spans the region's own paragraphs or sections."""
        children = [child for child in region.children if not child.furniture]
        containers = [child for child in children if child.tag not in CONTENT_TAGS]
        for child in containers:
            if child.tag == "main" or any(child.outermost("main")):
                return child
        paragraph_weights = {
            self._slots[child]: self._weights(child)
            for child in children
            if child.tag in ("p", TEXT)
        }
        if sum(weights.share for weights in paragraph_weights.values()) > NOISE_RATIO:
            return None
        slot_counts = Counter(self._slots[child] for child in containers)
        for child in sorted(
            containers,
            key=lambda child: -inf if self._headlines(child) else -self._weight(child),
        ):
            is_paragraph = [node.tag for node in child.children] == [
                TEXT
            ] and child.label in _POSITIONAL_LABELS
            has_body = (
                self._weight(child)
                > 2 * sum(map(self._weight, self._headlines(child)))
                > 0
            )
            threshold = SHARE_WITH_HEADLINE if has_body else ARTICLE_SHARE
            if (
                slot_counts[self._slots[child]] == 1
                and not is_paragraph
                and self._weights(child).share > threshold
            ):
                return child
        return None

    def _content(self, node: Node, container: Node) -> Iterator[str]:
        if node.tag not in CONTENT_TAGS and node.tag not in ("header", "hgroup"):
            container = node
        for child in node.children:
            if child.tag == TEXT:
                if not self._is_template(child, container):
                    yield child.text
            elif not child.furniture and not self._is_link_list(child, container):
                yield from self._content(child, container)

    def _is_link_list(self, node: Node, container: Node) -> bool:
        """Return whether the node is a list of links.

        At the top level of a page, any link-dense block qualifies. Within an article, it must be a div or section
        that is also link-dense across pages.
        """
        if node.tag == "h1" or not _has_high_link_density(node):
            return False
        return container.tag == "body" or (
            node.tag in ("div", "section")
            and _has_high_link_density(self._weights(node))
        )


def _stable_hash(seed: int, value: str) -> int:
    """Return a hash that fits in a BIGINT and is deterministic across processes."""
    return xxh64_intdigest(value.encode(errors="surrogatepass"), seed % 2**64) - 2**63


def _has_high_link_density(stats: Node | Weights) -> bool:
    return stats.linked > LINK_DENSITY_THRESHOLD * (stats.linked + stats.prose)
