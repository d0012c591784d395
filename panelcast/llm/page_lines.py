"""Parse a web page into one line of text per block element, so minified and indented HTML give the same result."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

from panelcast.llm.page_roles import Role, element_role

# HTML tags grouped by how they affect text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary ul".split()
)
TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form main menu nav section".split()
)
BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | CONTAINER_TAGS | {"header", "hr"}

# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """An HTML element spanning lines ``first`` to ``end`` (exclusive). ``anchor`` holds its id attribute."""

    tag: str
    classes: str = ""
    anchor: str = ""
    parent: Element | None = None
    first: int = 0
    end: int = 0
    unseen: bool = False

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestor blocks, innermost first."""
        element: Element | None = self
        while element:
            yield element
            element = element.parent


@dataclass(eq=False, slots=True)
class Line:
    """The text of a block, or of a segment between line breaks, with counts of its ``tags`` and ``links``."""

    number: int
    text: str
    tags: int
    links: int
    link_chars: int
    block: Element

    @property
    def prose_chars(self) -> int:
        """The number of characters outside links."""
        return max(len(self.text) - self.link_chars, 0)

    @property
    def is_link(self) -> bool:
        """Whether the line is mostly link text, allowing for one separator per link."""
        return self.link_chars > 0 and 4 * (self.prose_chars - 3 * self.links) < len(
            self.text
        )

    @property
    def is_heading(self) -> bool:
        """Whether the line belongs to a heading element."""
        return self.block.tag in HEADING_TAGS


class PrefixSums:
    """Prefix sums of per-line values, giving the total for any element in constant time."""

    def __init__(self, values: Iterable[int]) -> None:
        self._before = [0, *itertools.accumulate(values)]
        self.page = self._before[-1]

    def __getitem__(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.first]


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


class _LineParser(HTMLParser):
    """Collects lines and their enclosing blocks. Like a browser, it tolerates missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Element("body")]
        self._block = self.blocks[0]
        self._open = [self._block]
        self._open_tags: Counter[str] = Counter()
        self._link: Element | None = None
        self._parts: list[str] = []
        self._tags = self._links = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._end_line()
        while tag in BLOCK_TAGS and (
            self._block.tag == "p" or self._block.tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(self._block.tag)
        self._tags += 1
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        classes = f"{attributes.get('class', '')} {attributes.get('role', '')}".strip()
        element = Element(
            tag, classes, attributes.get("id", ""), self._block, len(self.lines)
        )
        inline_role = (
            element_role(tag, classes, "")
            if classes and tag not in BLOCK_TAGS
            else Role.PLAIN
        )
        element.unseen = (
            self._open[-1].unseen
            or tag in IGNORED_TAGS
            or _is_hidden(attributes)
            or inline_role is Role.ADVERT
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS or (
            inline_role >= Role.LAYOUT
            and not self._parts
            and self._block.tag not in PROSE_TAGS
        ):
            self.blocks.append(element)
            self._block = element
        if tag == "a" and "href" in attributes:
            self._abandon_link()
            self._link = element
            self._links += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link = None
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen and (self._parts or not data.isspace()):
            self._parts.append(data)
            if self._link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...]>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        self._abandon_link()
        for element in self._open:
            element.end = len(self.lines)

    def _abandon_link(self) -> None:
        """End an unclosed link, counting only its first line as link text."""
        if self._link and self._link.first < len(self.lines):
            self._link_chars = 0
            for line in self.lines[self._link.first + 1 :]:
                line.link_chars = 0
        self._link = None

    def _close(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._link:
                self._abandon_link()
            if element is self._block:
                self._end_line()
                element.end, self._block = len(self.lines), element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_count = max(self._links, self._link_chars > 0)
            self.lines.append(
                Line(
                    len(self.lines),
                    text,
                    self._tags,
                    link_count,
                    self._link_chars,
                    self._block,
                )
            )
        self._parts, self._tags, self._links, self._link_chars = [], 0, 0, 0


def parse_page(html: str) -> tuple[list[Element], list[Line]]:
    """Return the page's block elements in pre-order, starting with the root, and its visible lines."""
    parser = _LineParser()
    # Very long character references exceed Python's int conversion limit. Cut to nine digits, they stay out of range.
    parser.feed(
        re.sub(r"&#([0-9]{10,})", lambda match: f"&#0{match[1].lstrip('0')[:9]}", html)
    )
    parser.close()
    return parser.blocks, parser.lines
