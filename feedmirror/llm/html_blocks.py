"""Parse possibly malformed HTML into text blocks and their enclosing block-level elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their effect on text extraction. All other tags are inline and do not split the text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul""".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LINE_BREAK_TAGS = frozenset({"br", "hr"})

# Maps a start tag to the elements with optional end tags that it implicitly closes when they are innermost.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Python rejects very long integer strings. Eight digits already exceed the Unicode range, so truncating is safe.
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

Attributes = dict[str, str | None]


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``opening`` is the tag of its first block-level child."""

    tag: str
    attributes: Attributes
    parent: Element | None
    depth: int
    opening: str = ""


@dataclass(frozen=True, slots=True)
class Block:
    """Text between two block-level tags, with whitespace collapsed. ``linked`` counts the characters inside links."""

    element: Element
    text: str
    linked: int


def parse_blocks(
    html: str, is_skipped: Callable[[Attributes], bool]
) -> tuple[list[Element], list[Block], str]:
    """Return a page's elements (root first, parents before children), text blocks (in document order) and title.

    Outside preformatted text, inline elements whose attributes satisfy ``is_skipped`` contribute no text.
    """
    parser = _BlockParser(is_skipped)
    parser.feed(_LONG_NUMERIC_CHARREF.sub(r"&#\1", html))
    # If the page is truncated inside a tag or comment, the remaining input is markup and must not be flushed as text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    return parser.elements, parser.blocks, " ".join(parser.title.split())


def with_descendants(elements: list[Element], roots: Iterable[Element]) -> set[Element]:
    """Return ``roots`` and all their descendants in ``elements``."""
    selected = set(roots)
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected


class _BlockParser(HTMLParser):
    """Collects text blocks from HTML. Unclosed links and skipped elements end with their enclosing block element."""

    def __init__(self, is_skipped: Callable[[Attributes], bool]) -> None:
        super().__init__(convert_charrefs=True)
        self._is_skipped = is_skipped
        self._current = Element("body", {}, None, 0)
        self.elements = [self._current]
        self.blocks = []
        self.title = ""
        self._open, self._pieces = Counter(), []
        self._link_in, self._linked = None, 0
        self._muted_by, self._open_muted = None, Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            self._muted_by = None
        elif self._muted_by:
            self._open_muted[tag] += 1
        elif tag in _BLOCK_TAGS:
            self._enter(tag, dict(attrs))
        elif tag in _VOID_TAGS:
            self._pieces.append(" " if tag in _LINE_BREAK_TAGS else "")
        elif tag in _NON_TEXT_TAGS or (
            attrs and not self._open["pre"] and self._is_skipped(dict(attrs))
        ):
            self._muted_by, self._open_muted = tag, Counter([tag])
        elif tag == "a" and "href" in dict(attrs):
            self._link_in = self._current

    def handle_endtag(self, tag: str) -> None:
        if self._muted_by and self._open_muted[tag]:
            self._open_muted[tag] -= 1
            if not self._open_muted[self._muted_by]:
                self._muted_by = None
        elif self._open[tag]:
            self._muted_by = None
            self.end_block()
            while self._leave() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self.end_block()
        elif tag == "a":
            self._link_in = None

    def handle_data(self, data: str) -> None:
        if not self._muted_by:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._link_in else 0
        elif self._muted_by == "title":
            self.title += data

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush any buffered text as a block."""
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(self._current, text, min(self._linked, len(text))))
        self._pieces, self._linked = [], 0

    def _enter(self, tag: str, attributes: Attributes) -> None:
        self.end_block()
        while (
            self._current.tag == "p"
            or self._current.tag in HEADING_TAGS
            or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._leave()
        parent = self._current
        parent.opening = parent.opening or tag
        self._current = Element(tag, attributes, parent, parent.depth + 1)
        self.elements.append(self._current)
        self._open[tag] += 1

    def _leave(self) -> str:
        closed_element, self._current = self._current, self._current.parent
        self._open[closed_element.tag] -= 1
        if closed_element is self._link_in:
            self._link_in = None
        return closed_element.tag
