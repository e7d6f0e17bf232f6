"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Main content has a high text-to-tag ratio and few links. Each element gets a density score, and the
element with the highest sum of child densities is the main content node. The minimum density on
its path to the body is the threshold that any other part of the page must reach.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.blocks import map_blocks, to_valid_utf8
from tidemark.llm.dom import BLOCK_TAGS, HEADING_TAGS, Element, parse

# Density alone cannot distinguish a long comment or notice from an article, so also use markup
# hints: these tags, and these keywords in a class, id or role attribute.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright foot footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share side sidebar signup social sponsor sponsored subscribe topbar
    widget""".split()
)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Matches comment section headings in several common languages.
_COMMENTS_HEADING = re.compile(
    r"(?i)[\W\d]*(reader )?(comments?|kommentare|comm?enta(ire|rio)s)[\W\d]*"
)
_LINK_DENSITY_THRESHOLD = 0.8
# Elements that never form an article on their own, regardless of text length.
_TEXT_STRUCTURE_TAGS = frozenset("blockquote dl figure li ol table tbody ul".split())


@dataclass
class SubtreeStats:
    """Counts and derived text densities for an element's subtree."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    has_blocks: bool = False
    has_title: bool = False
    has_paragraph: bool = False
    is_furniture: bool = False
    density: float = 0.0
    density_sum: float = 0.0


def extract_main_text(
    pages: DataFrame, *, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Extract the article ``text`` and its code point count ``n_chars`` from each full ``html``.

    Blocks are joined by one newline, and whitespace within a block is collapsed to a single space.
    Pages that are null, empty or have no content yield an empty string. Malformed HTML is tolerated.
    Returns one row per input row, including duplicates, without a shuffle.
    """

    def extract_batch(column: pa.Array) -> list[list]:
        texts = [main_text(html or "") for html in column.to_pylist()]
        return [texts, [len(text) for text in texts]]

    return map_blocks(
        pages, [to_valid_utf8("html")], extract_batch, "text string, n_chars long", keep
    )


def main_text(html: str) -> str:
    """Extract the main text of a single page."""
    elements = parse(html)
    stats = measure(elements)
    blocks = _iter_text_blocks(
        elements[0], _select_content_roots(elements, stats), stats
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def composite_density(subtree: SubtreeStats, body: SubtreeStats) -> float:
    """Return characters per tag, scaled by a log factor that falls to 0 as link density rises."""
    if subtree.chars == subtree.link_chars:
        return 0.0
    tags = max(subtree.tags, 1)
    link_weight = (
        subtree.chars / (subtree.chars - subtree.link_chars) * subtree.link_chars
    )
    page_weight = max(body.link_chars, 1) / body.chars * subtree.chars
    text_link_ratio = (
        subtree.chars / max(subtree.link_chars, 1) * tags / max(subtree.link_tags, 1)
    )
    return (
        subtree.chars
        / tags
        * math.log(text_link_ratio, math.log(link_weight + page_weight + math.e))
    )


def measure(elements: Sequence[Element]) -> dict[Element, SubtreeStats]:
    """Compute each element's subtree counts, density and sum of child densities."""
    direct_chars = {
        element: sum(
            len(child.strip()) for child in element.children if isinstance(child, str)
        )
        for element in elements
    }
    page_chars = sum(direct_chars.values())
    stats = {element: SubtreeStats(chars) for element, chars in direct_chars.items()}
    for element in reversed(elements[1:]):
        subtree = stats[element]
        parent = stats[element.parent]
        is_link = element.tag == "a" and "href" in element.attributes
        subtree.is_furniture = _is_boilerplate(element, subtree, page_chars)
        if is_link or subtree.is_furniture:
            subtree.link_chars, subtree.link_tags = subtree.chars, subtree.tags
        parent.chars += subtree.chars
        parent.tags += subtree.tags + 1
        parent.link_chars += subtree.link_chars
        parent.link_tags += subtree.link_tags + (is_link or subtree.is_furniture)
        parent.has_blocks |= subtree.has_blocks or element.tag in BLOCK_TAGS
        parent.has_title |= subtree.has_title or element.tag in ("h1", "main")
        parent.has_paragraph |= subtree.has_paragraph or element.tag == "p"

    body = stats[elements[0]]
    for element, subtree in stats.items():
        parent = stats.get(element.parent) or SubtreeStats()
        subtree.is_furniture |= parent.is_furniture
        if not subtree.is_furniture:
            subtree.density = composite_density(subtree, body)
            parent.density_sum += subtree.density
            # An element's direct text nodes together count as one additional child.
            subtree.density_sum = composite_density(
                SubtreeStats(direct_chars[element]), body
            )
    return stats


def _is_boilerplate(element: Element, subtree: SubtreeStats, page_chars: int) -> bool:
    labels = " ".join(
        element.attributes.get(name) or "" for name in ("class", "id", "role")
    )
    hints = {word.lower() for word in _LABEL_WORD.findall(labels)} & _BOILERPLATE_WORDS
    hints |= {element.tag} & _BOILERPLATE_TAGS
    if _has_comments_heading(element):
        hints.add("comments")
    if not hints:
        return False
    is_page_wrapper = (
        subtree.has_title and subtree.has_paragraph and 2 * subtree.chars > page_chars
    )
    is_article_header = (
        hints == {"header"}
        and subtree.has_title
        and _enclosing_article(element) is not None
    )
    return not (is_article_header or is_page_wrapper and element.tag != "header")


def _has_comments_heading(element: Element) -> bool:
    first_child = next(
        (child for child in element.children if isinstance(child, Element)), None
    )
    if first_child is None or first_child.tag not in HEADING_TAGS:
        return False
    heading = "".join(child for child in first_child.children if isinstance(child, str))
    return _COMMENTS_HEADING.fullmatch(heading) is not None


def _select_content_roots(
    elements: Sequence[Element], stats: dict[Element, SubtreeStats]
) -> set[Element]:
    """Return the root elements of the subtrees that make up the main content."""
    main_node, candidates = _find_dense_elements(elements, stats)
    # An <article> enclosing the main node defines the content boundary explicitly.
    if article := _enclosing_article(main_node):
        return {article}
    while main_node.tag in _TEXT_STRUCTURE_TAGS:
        main_node = main_node.parent
    # Notices and comments can be dense too. Only keep candidates that lie between the headline and
    # the main node, or that have the same tag and attributes as the main node.
    preceding = (
        [] if stats[main_node].has_title else elements[: elements.index(main_node)]
    )
    headlines = [
        node for node in preceding if node.tag == "h1" and stats[node].density > 0
    ]
    intro_nodes = set(preceding[preceding.index(headlines[-1]) :] if headlines else [])
    signature = main_node.tag, main_node.attributes
    extra_roots = [
        node
        for node in candidates
        if node in intro_nodes or (node.tag, node.attributes) == signature
    ]
    return {
        main_node,
        *headlines[-1:],
        *(node for node in extra_roots if _count_blocks(node) > 1),
    }


def _find_dense_elements(
    elements: Sequence[Element], stats: dict[Element, SubtreeStats]
) -> tuple[Element, set[Element]]:
    """Return the main content node and the candidate content roots.

    Traversal stops at elements below the density threshold, and each visited subtree contributes
    its element with the highest density sum. Only descendants containing blocks are eligible, to
    avoid splitting paragraphs. Ties go to the first. A headline's parent is weighted double so that
    a short article is not outranked by the surrounding page.
    """
    headline_parents = {element.parent for element in elements if element.tag == "h1"}

    def weighted_density_sum(element: Element) -> float:
        return stats[element].density_sum * (2 if element in headline_parents else 1)

    densest = {element: element for element in elements}
    for element in reversed(elements[1:]):
        if stats[element].has_blocks:
            densest[element.parent] = max(
                densest[element], densest[element.parent], key=weighted_density_sum
            )
    main_node = densest[elements[0]]
    threshold = min(stats[element].density for element in _path_to_body(main_node))

    candidates, stack = set(), [elements[0]]
    while stack:
        element = stack.pop()
        if stats[element].density >= threshold:
            candidates.add(densest[element])
            stack += [child for child in element.children if isinstance(child, Element)]
    return main_node, candidates


def _count_blocks(element: Element) -> int:
    return sum(
        isinstance(child, Element) and child.tag in BLOCK_TAGS
        for child in element.children
    )


def _iter_text_blocks(
    body: Element, content_roots: set[Element], stats: dict[Element, SubtreeStats]
) -> Iterator[str]:
    """Yield the raw text of each content block. Two consecutive ``<br>`` tags also end a block."""
    fragments: list[str] = []
    after_break = False
    stack: list[tuple[Element | str | None, bool]] = [(body, False)]
    while stack:
        node, in_content = stack.pop()
        if node is None:
            yield "".join(fragments)
            fragments = []
        elif isinstance(node, str):
            after_break &= node.isspace()
            fragments.append(node if in_content else " ")
        elif node.tag == "br":
            stack.append((None if after_break else " ", in_content))
            after_break = True
        else:
            boundary = [(None, in_content)] if node.tag in BLOCK_TAGS else []
            is_excluded = stats[node].is_furniture or _is_link_list(node, stats)
            in_content = in_content or node in content_roots
            children = (
                []
                if is_excluded
                else [(child, in_content) for child in reversed(node.children)]
            )
            stack += boundary + children + boundary


def _is_link_list(element: Element, stats: dict[Element, SubtreeStats]) -> bool:
    """Return whether the element is an unlabelled menu: a list or row made up mostly of links."""
    subtree = stats[element]
    is_list = (
        element.tag in ("ul", "ol")
        or element.tag in ("div", "td")
        and not subtree.has_blocks
    )
    return (
        is_list
        and subtree.link_tags > 1
        and subtree.link_chars >= _LINK_DENSITY_THRESHOLD * subtree.chars
    )


def _path_to_body(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _enclosing_article(element: Element) -> Element | None:
    return next(
        (node for node in _path_to_body(element) if node.tag == "article"), None
    )
