"""Main content extraction from HTML using composite text density (Sun, Song and Liao, 2011).

Article content has a lot of text and few tags or links, while boilerplate is the opposite. Each node gets a
density from those counts, and the node with the highest sum of child densities is the core of the page.
The minimum density on the path from the body to the core is the threshold for including other content.

Semantic markup is used where available: text marked as a menu, advert or comment counts as link text,
and density sums inside ``<article>`` or ``<main>`` are weighted higher.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from loadprism.llm.batches import map_texts
from loadprism.llm.corpus import sanitize_text
from loadprism.llm.page_tree import HEADINGS, Node, parse_page

_ARTICLE_BONUS = 8

#: A container anywhere on the page is treated as a menu or advert if at least this fraction of its text is links.
_CONTAINERS = {"div", "dl", "ol", "section", "table", "ul"}
_MENU_SHARE = 0.7

#: Matches comment or related-article headings in English, German, French and Spanish, with an optional count.
_TRAILING_SECTION_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)|related (?:articles|posts|stories)"
    r"|you (?:may|might) also like|(?:leser)?kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by the ratios of text to link text and of tags to links."""
    if node.chars == node.link_chars:
        return 0.0
    tags = max(node.tags, 1)
    content_ratio = node.chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    link_penalty = (
        node.chars / (node.chars - node.link_chars) * node.link_chars
        + page_link_ratio * node.chars
    )
    return node.chars / tags * math.log(content_ratio, math.log(link_penalty + math.e))


def _mark_trailing_sections(nodes: list[Node]) -> None:
    """Flag containers as boilerplate if they come after a paragraph and start with a heading like "12 comments".

    Containers holding the headline are exempt, as are those inside an article, which may have a section of that name.
    """
    first_text_node: dict[Node, Node] = {}
    headline_ancestors = set()
    for node in nodes[:0:-1]:
        if node.chars or node in first_text_node:
            first_text_node[node.parent] = first_text_node.get(node, node)
        if node.tag == "h1" or node in headline_ancestors:
            headline_ancestors.add(node.parent)
    trailing_headings = {
        text_node
        for text_node in set(first_text_node.values())
        if _is_trailing_section_heading(text_node)
    }
    article_nodes, seen_paragraph = set(), False
    for node in nodes[1:]:
        if node.tag == "article" or node.parent in article_nodes:
            article_nodes.add(node)
        elif (
            seen_paragraph
            and node.tag in ("div", "section")
            and node not in headline_ancestors
        ):
            node.is_furniture |= first_text_node.get(node) in trailing_headings
        seen_paragraph |= node.parent.tag == "p" and node.chars > node.link_chars


def _is_trailing_section_heading(text_node: Node) -> bool:
    return text_node.parent.tag in HEADINGS and bool(
        _TRAILING_SECTION_PATTERN.fullmatch(
            " ".join("".join(filter(None, text_node.parts)).split())
        )
    )


def _propagate_boilerplate(nodes: list[Node]) -> None:
    """Propagate boilerplate flags to descendants.

    Markers such as ``with-sidebar`` are ignored on wrappers: nodes that contain a headline and are either an
    ``<article>`` or ``<main>``, or hold most of the page's text.
    """
    for node in nodes[:0:-1]:
        node.parent.chars += node.chars
        node.parent.has_headline |= node.has_headline
    for node in nodes[1:]:
        is_wrapper = node.has_headline and (
            node.tag in ("article", "main") or 2 * node.chars > nodes[0].chars
        )
        node.is_furniture = (
            node.parent.is_furniture or node.is_furniture and not is_wrapper
        )


def _compute_densities(nodes: list[Node]) -> None:
    """Aggregate counts bottom-up, then compute each node's density and the sum of its children's densities."""
    for node in nodes[:0:-1]:
        if node.is_furniture:
            node.link_chars = node.furniture_chars = node.chars
        node.parent.furniture_chars += node.furniture_chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + (node.parts is None)
        node.parent.links += node.links
    page_link_ratio = max(nodes[0].link_chars, 1) / max(nodes[0].chars, 1)
    for node in nodes:
        node.density = composite_density(node, page_link_ratio)
        if node.parent:
            node.parent.density_sum += node.density


def _find_densest_descendants(nodes: list[Node]) -> dict[Node, Node]:
    """Map each node to the node in its subtree with the highest density sum, preferring the outermost on ties."""

    def score(node: Node) -> float:
        return node.density_sum * (_ARTICLE_BONUS if node.in_article else 1)

    densest = {node: node for node in nodes}
    for node in nodes[:0:-1]:
        if score(densest[node]) > score(densest[node.parent]):
            densest[node.parent] = densest[node]
    return densest


def _iter_path_to_root(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _find_content_roots(nodes: list[Node]) -> set[Node]:
    """Return the roots of the subtrees that make up the main text.

    The search is scoped to the nearest element around the core that is an article or also contains a headline.
    Each node in scope that is reachable through nodes at or above the threshold contributes its densest subtree.
    """
    densest = _find_densest_descendants(nodes)
    path = list(_iter_path_to_root(densest[nodes[0]]))
    threshold = min(node.density for node in path)
    nodes_with_headline = {
        node for node in nodes if node.tag == "h1" and not node.is_furniture
    }
    for node in nodes[:0:-1]:
        if node in nodes_with_headline:
            nodes_with_headline.add(node.parent)
    candidate_scopes = (
        node
        for node in path
        if node.tag == "article"
        or node in nodes_with_headline
        and node.tag not in ("h1", "section")
    )
    scope = next(candidate_scopes, nodes[0])
    reachable = {scope}
    core_path = set(path[:-1])
    roots = {path[0]}
    for node in nodes[1:]:
        if node.parent not in reachable:
            continue
        # Include headings and paragraphs adjacent to the core, regardless of their length.
        if (
            node.tag == "h1"
            or node.parent in core_path
            and (node.tag in HEADINGS or node.tag == "p")
        ):
            roots.add(node)
        if node.density >= threshold:
            roots.add(densest[node])
        if node.density >= threshold or node in nodes_with_headline:
            reachable.add(node)
    return roots | {scope} if scope.tag == "article" else roots


def _is_menu(node: Node) -> bool:
    content_chars = node.chars - node.furniture_chars
    return (
        node.tag in _CONTAINERS
        and node.link_chars - node.furniture_chars >= _MENU_SHARE * content_chars
    )


def main_text(html: str) -> str:
    """Extract the main text of a single page, with one line per block."""
    nodes = parse_page(html)
    _mark_trailing_sections(nodes)
    _propagate_boilerplate(nodes)
    _compute_densities(nodes)
    content_nodes = _find_content_roots(nodes)
    lines = []
    for node in nodes[1:]:
        if node.parent in content_nodes and not _is_menu(node):
            content_nodes.add(node)
        if node.parts and node in content_nodes and not node.is_furniture:
            for is_text, parts in groupby(node.parts, lambda part: part is not None):
                lines.append(" ".join("".join(parts).split()) if is_text else "")
    return "\n".join(filter(None, lines))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    in document order. ``<br>`` also produces a newline. Malformed markup is parsed as a browser would, at any
    nesting depth. Pages that are null, empty or have no main text produce an empty string.
    """

    def extract_batch(htmls: pa.Array) -> dict[str, pa.Array]:
        return {"text": pa.array(map(main_text, htmls.to_pylist()), pa.string())}

    return map_texts(
        pages.select("page_id", "url", sanitize_text("html")),
        extract_batch,
        "text string",
    )
