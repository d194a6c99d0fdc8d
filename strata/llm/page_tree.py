"""A forgiving reader of HTML pages as element trees."""

from __future__ import annotations

from html.parser import HTMLParser
from zlib import crc32

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)

#: Elements that end an open one of the same kind before them.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}

#: Where the search for an open sibling stops.
CONTAINERS = frozenset("ul ol dl table".split())


class Element:
    """An element with its tag, the words of its class, id and role, and its texts and elements in order."""

    __slots__ = ("tag", "names", "children")

    def __init__(self, tag: str, names: str = ""):
        self.tag, self.names, self.children = tag, names, []

    def text(self) -> str:
        return "".join(child if isinstance(child, str) else child.text() for child in self.children)

    def elements(self):
        """All elements below, in page order."""
        for child in self.children:
            if not isinstance(child, str):
                yield child
                yield from child.elements()


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("page")]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._close_paragraph()
        for sibling in SIBLINGS.get(tag, ()):
            self._close(sibling, CONTAINERS)
        names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        element = Element(tag, names)
        self.open[-1].children.append(element)
        if tag not in VOID and len(self.open) < 200:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open[-1].tag == tag:
            self.open.pop()

    def handle_endtag(self, tag):
        blocks = frozenset(e.tag for e in self.open if e.tag not in INLINE) if tag in INLINE else frozenset()
        self._close(tag, blocks)

    def handle_data(self, data):
        self.open[-1].children.append(data)

    def _close_paragraph(self):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == "p":
                del self.open[depth:]
                return
            if self.open[depth].tag not in INLINE:
                return

    def _close(self, tag, barriers):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return
            if self.open[depth].tag in barriers:
                return


def read_page(html: str) -> Element:
    """The page as a tree. Missing end tags are supplied; elements nested more than 200 deep become siblings."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    return reader.open[0]


def subtree_hash(element: Element) -> int:
    """A hash of an element's tag, names and whole content."""
    content = f"{element.tag}|{element.names}|{' '.join(element.text().split())}".encode("utf-8", "replace")
    return crc32(content) << 31 | crc32(content[::-1]) >> 1
