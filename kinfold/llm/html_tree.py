"""Parse a web page into a DOM tree, tolerating malformed HTML."""

from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories, based on the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    """address blockquote caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary
    ul""".split()
)
CONTAINER_TAGS = frozenset(
    """article aside body center details dialog div fieldset footer form header main menu nav
    section table tbody td tfoot th thead tr""".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS
ARTICLE_TAGS = frozenset({"article", "main"})
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. ``content`` holds its text nodes and child elements in document order."""

    tag: str
    attributes: dict[str, str | None]
    number: int
    parent: int
    content: list["Element | str"] = field(default_factory=list)

    def children(self) -> list["Element"]:
        """Return the direct child elements."""
        return [node for node in self.content if isinstance(node, Element)]

    def own_chars(self) -> int:
        """Return the length of this element's direct text, excluding descendants."""
        return sum(len(node.strip()) for node in self.content if isinstance(node, str))


def parse_page(html: str) -> list[Element]:
    """Parse a page and return its elements in document order, starting with the body.

    Character references are decoded, unclosed elements are closed with their parent, and unmatched
    end tags are ignored.
    """
    builder = _TreeBuilder()
    # Outside SVG and MathML a marked section is a comment, but the parser may reject it.
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
    builder.close()
    return builder.elements


def get_ancestor_path(elements: list[Element], element: Element) -> list[Element]:
    """Return an element and its ancestors, innermost first."""
    path = [element]
    while path[-1].number:
        path.append(elements[path[-1].parent])
    return path


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", {}, number=0, parent=-1)]
        self._open = self.elements[:]
        self._open_tags = Counter()

    def updatepos(self, i: int, j: int) -> int:
        """Skip the parser's line number tracking, which is unused here."""
        return j

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS and self._open_tags["p"]:
            self._end_nearest({"p"}, NON_TEXT_TAGS)
        if tag in IMPLIED_END_TAGS:
            self._end_nearest(*IMPLIED_END_TAGS[tag])
        parent = self._open[-1]
        element = Element(tag, dict(attrs), len(self.elements), parent.number)
        self.elements.append(element)
        parent.content.append(element)
        if tag not in VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        self._open[-1].content.append(data)

    def _end_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        if any(self._open_tags[tag] for tag in tags):
            for element in reversed(self._open):
                if element.tag in tags:
                    self.handle_endtag(element.tag)
                    return
                if element.tag in boundary_tags:
                    return
