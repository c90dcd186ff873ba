"""Parse web pages into trees of block elements and text nodes, and compute per-node features."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np

from moodmill.llm.arrays import sizes_to_offsets

# Block-level HTML elements, grouped by role.
BLOCK_ROLES = {
    "paragraph": "p pre blockquote dt dd figcaption caption address summary",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl menu table thead tbody tfoot tr",
    "item": "li td th",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "nav footer aside dialog search",
    "form": "form fieldset legend",
    "box": "div section center figure details hgroup hr",
}
# Elements whose content is not rendered as body text.
NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas video audio select textarea button".split()
)
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
FORM_FIELD_TAGS = frozenset("input select textarea button label".split())
# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
# Keywords in class, id and role attributes that suggest main content or boilerplate.
CONTENT_WORDS = frozenset(
    "article blog body content entry main post prose story text".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright discussion disqus foot footer gdpr login
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended related
    replies reply respond responses search share sharing side sidebar signup social sponsor sponsored
    subscribe tags toolbar topbar trending widget""".split()
)

ROLES = ("page", "text", *BLOCK_ROLES)
_ROLE_BY_TAG = {
    tag: ROLES.index(role) for role, tags in BLOCK_ROLES.items() for tag in tags.split()
}
_HEADINGS = tuple(f"h{level}" for level in range(1, 7))
_CLOSED_BY = {
    tag: {"p", *_HEADINGS, *IMPLIED_END_TAGS.get(tag, "").split()}
    for tag in _ROLE_BY_TAG
}
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_MARKUP_START_PATTERN = re.compile("<[a-zA-Z!/?]")
_COLUMNS = (
    "parent",
    "end",
    "role",
    "content",
    "clutter",
    "chars",
    "linked",
    "stops",
    "inline",
    "fields",
)
_END = _COLUMNS.index("end")
_FIELDS = _COLUMNS.index("fields")


class DomForest:
    """The DOM trees of a batch of pages, stored as flat node arrays in document order.

    The subtree of node ``n`` spans ``n .. end[n] - 1``; a page's root is its own parent. ``texts`` holds each text
    node's content, with character references decoded and whitespace collapsed, and None for elements.
    """

    def __init__(self, pages: Iterable[str]):
        trees = [_TreeBuilder(page) for page in pages]
        self.texts = [text for tree in trees for text in tree.texts]
        self.offsets = sizes_to_offsets([len(tree.nodes) for tree in trees])
        self.root = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        table = np.array(
            [node for tree in trees for node in tree.nodes], np.int64
        ).reshape(-1, len(_COLUMNS))
        self._own = dict(zip(_COLUMNS, table.T))
        self.parent, self.end = (
            self._own["parent"] + self.root,
            self._own["end"] + self.root,
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values)[: len(values)])

    def features(self) -> dict[str, np.ndarray]:
        columns = self._own
        parent = self.parent
        root = self.root
        index = np.arange(len(self.parent))
        has_role = {
            name: columns["role"] == role_id for role_id, name in enumerate(ROLES)
        }
        chars = self.below(columns["chars"])
        link_density = self.below(columns["linked"]) / np.maximum(chars, 1)
        page_share = chars / np.maximum(chars[root], 1)
        form_fields = self.below(columns["fields"])

        # An element that wraps the main article is not boilerplate, regardless of its tag or attributes.
        is_boilerplate = (
            has_role["furniture"] | has_role["form"] | (columns["clutter"] > 0)
        )
        is_first_title = has_role["title"] & (
            self._within_page(has_role["title"] & (link_density < 0.5)) == 1
        )
        wraps_article = self.below(is_first_title | has_role["main"]) > 0
        boilerplate_depth = self.above(is_boilerplate & ~wraps_article)
        prose_chars = self.below(
            np.where(boilerplate_depth == 0, columns["chars"] - columns["linked"], 0)
        )
        paragraph_chars = (
            np.bincount(
                parent,
                prose_chars * (has_role["paragraph"] | has_role["text"]),
                len(index),
            )
            * ~has_role["paragraph"]
        )
        is_densest = (paragraph_chars > 0) & (
            paragraph_chars == self._greatest(root, paragraph_chars)
        )
        child_counts = np.bincount(parent, parent != index, len(index))
        return {
            **{f"is_{name}": mask for name, mask in has_role.items()},
            **{f"inside_{name}": self.above(has_role[name]) for name in BLOCK_ROLES},
            "content_words": columns["content"],
            "clutter_words": columns["clutter"],
            "content_words_above": self.above(columns["content"]),
            "clutter_words_above": self.above(columns["clutter"]),
            "asides_above": boilerplate_depth,
            "in_open_article": (boilerplate_depth == 0)
            & (self.above(has_role["article"]) == 1),
            "frames_article": wraps_article,
            "titles_before": self._within_page(has_role["title"]),
            "chars": chars,
            "chars_per_tag": chars / (self.below(columns["inline"]) + self.end - index),
            "chars_per_run": chars / np.maximum(self.below(has_role["text"]), 1),
            "stop_density": self.below(columns["stops"]) / np.maximum(chars, 1),
            "link_density": link_density,
            "parent_link_density": link_density[parent],
            "grandparent_link_density": link_density[parent[parent]],
            "fields": form_fields,
            "parent_fields": form_fields[parent],
            "page_share": page_share,
            "parent_page_share": page_share[parent],
            "grandparent_page_share": page_share[parent[parent]],
            "prose_share": prose_chars / np.maximum(prose_chars[root], 1),
            "holds_densest": self.below(is_densest),
            "inside_densest": self.above(is_densest),
            "after_densest": self._within_page(is_densest),
            "depth": self.above(np.ones(len(index))),
            "children": child_counts,
            "siblings": child_counts[parent],
            "sibling_mean_chars": chars[parent] / np.maximum(child_counts[parent], 1),
            "share_of_largest_sibling": chars
            / np.maximum(self._greatest(parent, chars * (parent != index)), 1),
            "place_in_parent": (index - parent) / (self.end[parent] - parent),
        }

    def _within_page(self, mask: np.ndarray) -> np.ndarray:
        """Return the inclusive cumulative sum of ``mask`` within each page."""
        prefix_sums = sizes_to_offsets(mask)
        return prefix_sums[1:] - prefix_sums[self.root]

    @staticmethod
    def _greatest(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        group_max = np.zeros(len(group_ids), values.dtype)
        np.maximum.at(group_max, group_ids, values)
        return group_max[group_ids]


class _TreeBuilder(HTMLParser):
    """Parses one page into ``nodes`` and ``texts``. Unmatched end tags are ignored and missing ones are inferred."""

    def __init__(self, page: str):
        super().__init__()
        self.nodes: list[list[int]] = []
        self.texts: list[str | None] = []
        # Stack of open elements as (tag, nearest block, is_hidden). Inline elements are pushed only if hidden.
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = self._inline = 0
        self._in_link = False
        self._add_node(ROLES.index("page"))
        self.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", page))
        # Do not flush an unterminated tag or comment at the end of the page as text.
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            self.close()
        self._end_run()
        while self._open:
            self._close_innermost()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        role = _ROLE_BY_TAG.get(tag)
        if role is not None:
            if not self._open[-1][2]:
                self._end_run()
            while self._open[-1][0] in _CLOSED_BY[tag]:
                self._close_innermost()
        _, block, is_parent_hidden = self._open[-1]
        self.nodes[block][_FIELDS] += tag in FORM_FIELD_TAGS
        attributes = dict(attrs)
        is_hidden = (
            is_parent_hidden
            or tag in NON_CONTENT_TAGS
            or bool(attrs)
            and _is_hidden(attributes)
        )
        if tag in VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
        elif is_hidden or role is not None:
            if not is_hidden:
                attr_text = (
                    " ".join(
                        attributes.get(name) or "" for name in ("class", "id", "role")
                    )
                    if attrs
                    else ""
                )
                words = set(map(str.lower, _ATTRIBUTE_WORD_PATTERN.findall(attr_text)))
                block = self._add_node(
                    role, len(words & CONTENT_WORDS), len(words & BOILERPLATE_WORDS)
                )
            self._open.append((tag, block, is_hidden))
            self._open_tags[tag] += 1
        else:
            self._inline += 1
            self._in_link |= tag == "a" and "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADINGS and self._open[-1][0] in _HEADINGS:
            tag = self._open[-1][0]
        if tag == "a":
            self._in_link = False
        while self._open_tags[tag]:
            if not self._open[-1][2]:
                self._end_run()
            if self._close_innermost() == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(data)
            self._linked += len(data) * self._in_link

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises on unrecognized marked sections."""
        return self.parse_bogus_comment(i, report)

    def _add_node(
        self,
        role: int,
        content_hits: int = 0,
        boilerplate_hits: int = 0,
        text: str | None = None,
    ) -> int:
        punctuation_count = sum(map(text.count, ".,。")) if text else 0
        stats = (
            (len(text), min(self._linked, len(text)), punctuation_count, self._inline)
            if text
            else (0, 0, 0, 0)
        )
        self.nodes.append(
            [
                self._open[-1][1],
                len(self.nodes) + 1,
                role,
                content_hits,
                boilerplate_hits,
                *stats,
                0,
            ]
        )
        self.texts.append(text)
        return len(self.nodes) - 1

    def _end_run(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self._add_node(ROLES.index("text"), text=text)
            self._pieces, self._linked, self._inline = [], 0, 0

    def _close_innermost(self) -> str:
        tag, block, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self.nodes[block][_END] = len(self.nodes)
        return tag


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
