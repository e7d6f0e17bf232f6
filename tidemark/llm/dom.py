"""Lenient HTML parser that builds a DOM tree of the visible elements."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# These tags are ignored so the tree has a single root, whether or not a page includes them.
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Maps a start tag to the open tags it implicitly closes and the scope tags that stop the search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element with its text nodes and child elements in document order."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    children: list[Element | str] = field(default_factory=list)


def parse(html: str) -> list[Element]:
    """Return visible elements in document order, body first, with character references decoded."""
    builder = _TreeBuilder()
    # Browsers treat "<![" as the start of a comment, but some versions of HTMLParser fail on it.
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", {}, None)]
        self._open = [(self.elements[0], True)]
        self._open_tags: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._end({"p"}, _INVISIBLE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        parent, parent_is_visible = self._open[-1]
        element = Element(tag, dict(attrs), parent)
        is_visible = parent_is_visible and not _is_hidden(element)
        if is_visible:
            parent.children.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._open.append((element, is_visible))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end(HEADING_TAGS if tag in HEADING_TAGS else {tag}, set())

    def handle_data(self, data: str) -> None:
        self._open[-1][0].children.append(data)

    def _end(
        self, tags: set[str] | frozenset[str], scope_tags: set[str] | frozenset[str]
    ) -> None:
        """Close the innermost in-scope element matching ``tags``, and its open descendants."""
        if not any(self._open_tags.get(tag) for tag in tags):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth][0].tag
            if tag in tags:
                while len(self._open) > depth:
                    self._open_tags[self._open.pop()[0].tag] -= 1
            if tag in tags or tag in scope_tags:
                return


def _is_hidden(element: Element) -> bool:
    style = (element.attributes.get("style") or "").replace(" ", "").lower()
    return (
        element.tag in _INVISIBLE_TAGS
        or "hidden" in element.attributes
        or "display:none" in style
    )
