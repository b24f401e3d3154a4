"""Main content extraction by composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its characters per tag, discounted by its proportion of link text. The container
with the largest sum of child densities is the core of the article. The minimum density on the path
from the core to the body is used as a threshold: other subtrees must reach it to be included, and
link lists inside the article are dropped unless they exceed it.

Density alone cannot distinguish a long notice or user comment from an article, so elements marked
as boilerplate are treated as empty. So are similar sibling containers that start with a byline.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from aislestats.llm.frames import null_to_empty
from aislestats.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Node,
    parse_page,
)

# The density formula only distinguishes long from short text if the page has some links.
_MIN_PAGE_LINK_SHARE = 0.1
# Minimum density sum, relative to the core's, for a sibling to be included. In order: same markup
# as the subtree containing the core, different markup, and sidebar- or comment-like links or bylines.
_SIMILAR_NODE_RATIO = 0.15
_COMPETING_NODE_RATIO = 0.5
_CLUTTER_RATIO = 2
# Density sum multipliers inside an <article> or <main> element, and inside the title's container.
_DECLARED_WEIGHT = 5
_TITLED_WEIGHT = 3
_BYLINE_CHARS = 80
_BOX_TAGS = CONTAINER_TAGS - {"td"}
_LINK_CONTAINER_TAGS = _BOX_TAGS | {"ol", "table", "ul"}


def extract_main_text(
    df: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add ``output_col`` with the article text of each full HTML page, one block per line.

    Character references are decoded, whitespace within a block is collapsed, and ``<br>`` ends a
    block. Null, empty and boilerplate-only pages produce an empty string. Malformed markup and
    arbitrarily deep nesting are supported. Rows are processed independently, without a shuffle.
    An existing ``output_col`` is replaced; all other columns pass through.
    """

    @arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(page.as_py()) for page in batch),
            pa.string(),
            size=len(batch),
        )

    return df.withColumn(output_col, extract_text_udf(null_to_empty(html_col)))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    tree = DensityTree(parse_page(html))
    blocks = (
        " ".join(block.split())
        for root in tree.article()
        for block in tree.blocks(root)
    )
    return "\n".join(filter(None, blocks))


def composite_density(
    n_chars: int, n_tags: int, n_link_chars: int, n_links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that is 0 if all text and tags are links."""
    if not n_chars:
        return 0.0
    n_tags = max(n_tags, 1)
    link_penalty = (
        n_chars / max(n_chars - n_link_chars, 1) * n_link_chars
        + page_link_ratio * n_chars
    )
    inverse_link_density = n_chars / max(n_link_chars, 1) * n_tags / max(n_links, 1)
    return (
        n_chars
        / n_tags
        * math.log(inverse_link_density, math.log(link_penalty + math.e))
    )


class DensityTree:
    """A page's per-node ``density`` and ``density_sum``, its ``core`` node and its ``threshold``."""

    def __init__(self, nodes: list[Node]) -> None:
        self._nodes = nodes
        in_link = self._inherited(node.tag == "a" for node in nodes)
        self._declared = self._inherited(
            node.tag in ("article", "main") for node in nodes
        )
        text_lengths = [len(node.text.strip()) for node in nodes]
        self._ignored = ignored = self._furniture(text_lengths, in_link)
        self._chars = self._totals(text_lengths, ignored)
        self._link_chars = self._totals(
            (n * link for n, link in zip(text_lengths, in_link)), ignored
        )
        self._links = self._totals((node.tag == "a" for node in nodes), ignored)
        self._titles = self._totals((node.tag == "h1" for node in nodes), ignored)
        tag_counts = self._totals((bool(node.tag) for node in nodes), ignored)

        page_link_ratio = max(
            self._link_chars[0] / max(self._chars[0], 1), _MIN_PAGE_LINK_SHARE
        )
        self.density = [
            composite_density(
                n_chars, n_subtree_tags - 1, n_link_chars, n_links, page_link_ratio
            )
            for n_chars, n_subtree_tags, n_link_chars, n_links in zip(
                self._chars, tag_counts, self._link_chars, self._links
            )
        ]
        self.density_sum = [
            sum(self.density[child] for child in node.children) for node in nodes
        ]
        self.core = self._densest_container()
        self.threshold = min(
            self.density[node.number] for node in self._path(self.core)
        )

    def article(self) -> list[Node]:
        """Return the roots of the subtrees that make up the article, in document order."""
        path = list(self._path(self.core))
        if article_node := next((node for node in path if node.tag == "article"), None):
            return [article_node]
        roots = [self.core]
        for node, parent in itertools.pairwise(path):
            if node.tag == "main":
                break
            siblings = (
                self._nodes[child] for child in parent.children if child != node.number
            )
            roots += [sibling for sibling in siblings if self._continues(node, sibling)]
        return sorted(roots, key=lambda root: root.number)

    def blocks(self, root: Node) -> Iterator[str]:
        """Yield the raw text of each block under ``root``, skipping boilerplate and link lists."""
        fragments = []
        current_block = root.block
        index = root.number
        while index <= root.last:
            node = self._nodes[index]
            if (
                node.tag in BLOCK_TAGS
                or node.tag == "br"
                or node.block != current_block
            ):
                yield "".join(fragments)
                fragments, current_block = [], node.block
            if self._ignored[index] or self._is_link_list(node):
                index = node.last + 1
            else:
                fragments.append(node.text)
                index += 1
        yield "".join(fragments)

    def _continues(self, node: Node, sibling: Node) -> bool:
        """Return whether ``sibling`` is part of the article contained in ``node``.

        A title confirms the article and marks its start, so stricter rules apply if there is one.
        """
        has_title = self._titles[node.number] > 0
        precedes_node = sibling.number < node.number
        if sibling.tag in HEADING_TAGS:
            return (
                precedes_node and not has_title and not self._link_chars[sibling.number]
            )
        if has_title and precedes_node and not self._titles[sibling.number]:
            return False
        has_same_markup = (sibling.tag, sibling.classes) == (node.tag, node.classes)
        if (
            has_same_markup
            and node is self.core
            and (node.classes or node.tag == "section")
        ):
            return True
        if has_same_markup and node.classes:
            min_ratio = _SIMILAR_NODE_RATIO
        else:
            min_ratio = (
                _CLUTTER_RATIO
                if has_title and self._is_cluttered(sibling)
                else _COMPETING_NODE_RATIO
            )
        max_density_sum = max(self.density_sum[sibling.number : sibling.last + 1])
        return (
            self.density[sibling.number] >= self.threshold
            and max_density_sum >= min_ratio * self.density_sum[self.core.number]
        )

    def _is_cluttered(self, root: Node) -> bool:
        """Return whether a subtree contains a link list, a byline or a linked teaser heading."""
        return any(
            self._is_link_list(node)
            or self._byline(node, self._chars)
            or (node.tag in HEADING_TAGS and self._is_mostly_links(node))
            for node in self._nodes[root.number : root.last + 1]
        )

    def _is_link_list(self, node: Node) -> bool:
        return (
            node.tag in _LINK_CONTAINER_TAGS
            and self._is_mostly_links(node)
            and self.density[node.number] <= self.threshold
        )

    def _is_mostly_links(self, node: Node) -> bool:
        return 2 * self._link_chars[node.number] > self._chars[node.number]

    def _furniture(self, text_lengths: list[int], in_link: list[bool]) -> list[bool]:
        """Flag hidden nodes, boilerplate, comments and teasers, along with their descendants.

        Boilerplate markers are ignored on a wrapper containing the page's title or main element and
        much of its text, on a form containing nearly all the text, and on an article's title header.
        """
        nodes = self._nodes
        hidden = self._inherited(not node.shown for node in nodes)
        non_link_chars = self._totals(
            (n * (not link) for n, link in zip(text_lengths, in_link)), hidden
        )
        title_counts = self._totals(
            (node.tag in ("h1", "main") for node in nodes), hidden
        )
        paragraph_counts = self._totals((node.tag == "p" for node in nodes), hidden)
        post_indices = set(
            self._posts(self._totals(text_lengths, hidden), title_counts)
        )

        def is_content(node: Node) -> bool:
            text_ratio = non_link_chars[node.number] / max(non_link_chars[0], 1)
            has_prose = paragraph_counts[node.number] > 1
            if title_counts[node.number]:
                return (
                    text_ratio > (0.2 if has_prose else 0.5)
                    or self._declared[node.number]
                )
            return node.tag == "form" and text_ratio > 0.8 and has_prose

        return self._inherited(
            not node.shown
            or node.number in post_indices
            or (node.furniture and not is_content(node))
            for node in nodes
        )

    def _posts(self, char_counts: list[int], title_counts: list[int]) -> Iterator[int]:
        """Yield the node indices of comments and teasers.

        These are sibling containers with the same markup, each with a byline followed by a block.
        If they make up nearly all of their parent, yield the parent so their heading is dropped too.
        """
        sibling_groups = defaultdict(list)
        for node in self._nodes:
            if not title_counts[node.number] and (
                leading_tags := self._byline(node, char_counts)
            ):
                sibling_groups[
                    node.parent, node.tag, node.classes, leading_tags
                ].append(node.number)
        for (parent, *_), siblings in sibling_groups.items():
            if parent and len(siblings) > 1:
                fills_parent = (
                    sum(char_counts[i] for i in siblings) + _BYLINE_CHARS
                    >= char_counts[parent]
                )
                yield from (
                    [parent] if fills_parent and not title_counts[parent] else siblings
                )

    def _byline(self, node: Node, char_counts: list[int]) -> tuple[str, str] | None:
        """Return the first two non-empty children's tags if a short byline precedes a block."""
        if node.tag not in _BOX_TAGS:
            return None
        children = [self._nodes[i] for i in node.children if char_counts[i]]
        has_byline = (
            any(child.tag in BLOCK_TAGS for child in children[1:])
            and char_counts[children[0].number] <= _BYLINE_CHARS
            and children[0].tag not in HEADING_TAGS
            and (children[0].tag, children[0].classes) not in (("p", ""), ("", ""))
            and (children[0].tag, children[0].classes)
            != (children[1].tag, children[1].classes)
        )
        return (children[0].tag, children[1].tag) if has_byline else None

    def _totals(self, values: Iterable[int], ignored: list[bool]) -> list[int]:
        """Sum ``values`` over each node's subtree, excluding ignored nodes."""
        totals = [
            0 if is_ignored else value for value, is_ignored in zip(values, ignored)
        ]
        for node in reversed(self._nodes[1:]):
            totals[node.parent] += totals[node.number]
        return totals

    def _inherited(self, node_flags: Iterable[bool]) -> list[bool]:
        """Return whether each node or any of its ancestors is flagged."""
        flags = list(node_flags)
        for node in self._nodes:
            flags[node.number] |= flags[node.parent]
        return flags

    def _densest_container(self) -> Node:
        """Return the nearest container at or above the node with the top weighted density sum."""
        titles = (
            node
            for node in self._nodes
            if node.tag == "h1" and self.density[node.number]
        )
        title_containers = {self._container_of(title).number for title in titles}
        title_flags = self._inherited(
            node.number in title_containers for node in self._nodes
        )
        scores = [
            density_sum * _DECLARED_WEIGHT**in_article * _TITLED_WEIGHT**near_title
            for density_sum, in_article, near_title in zip(
                self.density_sum, self._declared, title_flags
            )
        ]
        return self._container_of(self._nodes[scores.index(max(scores))])

    def _container_of(self, node: Node) -> Node:
        return next(
            ancestor for ancestor in self._path(node) if ancestor.tag in CONTAINER_TAGS
        )

    def _path(self, node: Node) -> Iterator[Node]:
        """Yield the node and its ancestors, up to the body."""
        yield node
        while node.number:
            node = self._nodes[node.parent]
            yield node
