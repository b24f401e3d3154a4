"""A lenient HTML parser that builds an element tree and flags hidden and boilerplate nodes."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements grouped by layout behaviour.
HEADING_TAGS = _words("h1 h2 h3 h4 h5 h6")
CONTAINER_TAGS = _words(
    "article aside body center div footer form header main nav section td"
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | _words(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr "
        "legend li menu ol p pre summary table tbody tfoot th thead tr ul"
    )
)
_VOID_TAGS = _words(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _words(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video"
)
_DOCUMENT_STRUCTURE_TAGS = _words("html head body")

# Maps a start tag to (tags it implicitly closes, scope tags). An element stays open if a scope tag
# was opened after it.
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = _words("aside dialog footer form header menu nav")
_BOILERPLATE_ROLES = _words(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_WORDS = _words(
    "ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies copyright discussion disqus foot footer "
    "gdpr header login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply respond share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget"
)
# Classes with these prefixes describe the page, not the element, e.g. `has-sidebar` or `tag-social`.
_MODIFIER_WORDS = _words("category has no tag with without")

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# HTMLParser raises on numeric character references with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Node:
    """An HTML element, or a text node if ``tag`` is empty.

    ``number`` is the node's index in document order, so its subtree spans ``number`` to ``last``
    inclusive. ``block`` is the index of the nearest block-level element at or above the node.
    ``furniture`` is true if the markup identifies the element as boilerplate.
    """

    tag: str
    number: int
    parent: int
    block: int
    last: int
    text: str = ""
    classes: str = ""
    shown: bool = True
    furniture: bool = False
    children: list[int] = field(default_factory=list)


def parse_page(html: str) -> list[Node]:
    """Parse a page into a list of nodes, body first. Malformed and unclosed tags are tolerated."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    for node in reversed(builder.nodes):
        node.last = (
            builder.nodes[node.children[-1]].last if node.children else node.number
        )
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", number=0, parent=0, block=0, last=0)]
        self._path = [self.nodes[0]]
        self._open: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_STRUCTURE_TAGS:
            return
        if tag in BLOCK_TAGS and self.nodes[self._path[-1].block].tag == "p":
            self._close_from(self._path[-1].block)
        if tag in _IMPLIED_END_TAGS:
            close_idx, scope_idx = (
                max(map(self._innermost, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_idx > scope_idx:
                self._close_from(close_idx)
        elif tag == "a":
            self.handle_endtag("a")

        node = self._add(tag)
        node.shown, node.furniture = tag not in _NON_TEXT_TAGS, tag in _BOILERPLATE_TAGS
        if attrs:
            attributes = {name: value or "" for name, value in attrs}
            node.classes = attributes.get("class", "")
            node.shown &= not _is_hidden(attributes)
            if tag not in HEADING_TAGS and (
                tag in BLOCK_TAGS or self._path[-1].tag in CONTAINER_TAGS
            ):
                node.furniture |= _has_boilerplate_attributes(attributes)
        if tag not in _VOID_TAGS:
            self._path.append(node)
            self._open[tag].append(node.number)

    def handle_endtag(self, tag: str) -> None:
        if not (index := self._innermost(tag)):
            return
        if (
            tag in BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or self.nodes[index].block == self._path[-1].block
        ):
            self._close_from(index)

    def handle_data(self, data: str) -> None:
        self._add("").text = data

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _add(self, tag: str) -> Node:
        parent, index = self._path[-1], len(self.nodes)
        node = Node(
            tag,
            index,
            parent.number,
            index if tag in BLOCK_TAGS else parent.block,
            index,
        )
        parent.children.append(index)
        self.nodes.append(node)
        return node

    def _innermost(self, tag: str) -> int:
        return self._open[tag][-1] if self._open[tag] else 0

    def _close_from(self, index: int) -> None:
        while self._path[-1].number >= index:
            self._open[self._path.pop().tag].pop()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(words[:1]) and not _BOILERPLATE_WORDS.isdisjoint(
            words
        ):
            return True
    return attributes.get("role", "").lower() in _BOILERPLATE_ROLES
