"""Parse an HTML page into text lines with tag counts, using the standard library's event-based HTML parser.

Most pages are minified, so a line is defined as the text between two block boundaries rather than a source line.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple, Self

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as body text.
SKIPPED_TAGS = frozenset(
    "script style title noscript template svg canvas iframe object video audio select textarea button datalist".split()
)
# Block elements that hold text content, as opposed to layout containers.
TEXT_BLOCK_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address".split()
)
CONTAINER_TAGS = frozenset(
    """html body main article section div center table thead tbody tfoot tr td th details summary fieldset hgroup
    nav header footer aside form menu dialog""".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open blocks.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {
    "tr": {"td", "th", "tr"},
    "p": HEADINGS,
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# HTMLParser raises on unknown marked sections and on character references with thousands of digits.
MARKED_SECTION_PATTERN = re.compile(r"<!\[(?!CDATA\[)")
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,}")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and its line range, from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    parent: Self | None
    first: int
    end: int = 0


class Line(NamedTuple):
    text: str
    tags: int
    link_chars: int
    block: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return the non-empty lines and the block elements in document order. The first element is the page root."""
    parser = _LineParser()
    # No tag can end after the last ">", so the tail is text. Escape it, or each "<" would trigger a scan to the end.
    markup, separator, tail = OVERLONG_CHAR_REF_PATTERN.sub(
        "&#65533", MARKED_SECTION_PATTERN.sub("<! [", html)
    ).rpartition(">")
    parser.feed(markup + separator)
    parser.feed(re.split(r"<[a-zA-Z/!]", tail, maxsplit=1)[0].replace("<", "&lt;"))
    parser.close()
    parser.close_blocks(0)
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines = []
        self.elements = [Element("html", {}, None, 0)]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._pieces = []
        self._tags = 0
        self._link_chars = 0
        self._in_link = False
        self._unread = None
        self._opened_unread = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unread:
            self._opened_unread[tag] += 1
            return
        attributes = dict(attrs)
        if tag in TEXT_BLOCK_TAGS or tag in CONTAINER_TAGS:
            self._end_line()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self.close_blocks(len(self._open) - 1)
            self._open.append(Element(tag, attributes, self._open[-1], len(self.lines)))
            self._open_tags[tag] += 1
            self.elements.append(self._open[-1])
        elif tag in ("br", "hr"):
            self._end_line()
        elif tag in SKIPPED_TAGS or (tag not in VOID_TAGS and is_hidden(attributes)):
            self._unread, self._opened_unread = tag, Counter()
        elif tag == "a":
            self._in_link = "href" in attributes
        self._tags += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._unread:
            if self._opened_unread[tag]:
                self._opened_unread[tag] -= 1
                return
            if tag != self._unread and not self._open_tags[tag]:
                return
            self._unread = None
        self._tags += 1
        if self._open_tags[tag]:
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            self.close_blocks(depth)
        self._in_link &= tag != "a" and tag not in CONTAINER_TAGS

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(data)
            self._link_chars += len(" ".join(data.split())) if self._in_link else 0

    def close_blocks(self, depth: int) -> None:
        """Flush the current line and close all open blocks except the outermost ``depth``."""
        self._end_line()
        while len(self._open) > depth:
            element = self._open.pop()
            element.end = len(self.lines)
            self._open_tags[element.tag] -= 1

    def _end_line(self) -> None:
        """Flush buffered text as a line. If there is none, the tag count carries over to the next non-empty line."""
        text, self._pieces = " ".join("".join(self._pieces).split()), []
        if text:
            self.lines.append(
                Line(text, self._tags, min(self._link_chars, len(text)), self._open[-1])
            )
            self._tags = self._link_chars = 0


def is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
