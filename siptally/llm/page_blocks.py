"""Parsing of possibly malformed HTML into text blocks and their positions in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from siptally.llm.page_names import BOILERPLATE_NAMES, element_names

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new text block, void elements, and elements whose content is skipped.
_BLOCK_TAGS = HEADINGS | frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset("""
    audio button canvas datalist iframe noscript object script select style svg template textarea
    title video
    """.split())
# Elements whose inline children are always part of the running text, regardless of their names.
_TEXT_TAGS = HEADINGS | frozenset("blockquote dd dt li p pre td th".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADINGS,
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SCREEN_READER_PATTERN = re.compile(
    r"(?<!\S)(?:sr-only|screen-reader-text|visually-?hidden)(?!\S)"
)
# Python rejects integers with thousands of digits, and these are not valid code points anyway.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(frozen=True)
class Element:
    """A block-level element. ``names`` holds the words from its class, id and role."""

    tag: str
    parent: int
    names: frozenset[str]


@dataclass(frozen=True)
class Block:
    """Text directly inside an element, with its ``distance`` in tree edges from the prior block."""

    text: str
    element: int
    link_share: float
    distance: int


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("html", -1, frozenset())]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag, whether it hides its content, path depth before it opened).
        self._open: list[tuple[str, bool, int]] = []
        self._open_counts: Counter[str] = Counter()
        self._block_counts: Counter[str] = Counter()
        self._path = [0]
        self._pieces: list[str] = []
        self._hidden = self._linked = 0
        self._last_depth = self._shallowest = 1
        self._in_link = self._after_break = self._has_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS:
            while (
                top := self.elements[self._path[-1]].tag
            ) == "p" or top in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(top)
            self.end_block()
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            tag in _SKIPPED_TAGS or bool(attributes) and _is_invisible(attributes)
        )
        self._open.append((tag, is_hidden, len(self._path)))
        self._open_counts[tag] += 1
        self._hidden += is_hidden
        self._in_link |= tag == "a" and "href" in attributes
        names = (
            element_names(tag, attributes) if attributes or "-" in tag else frozenset()
        )
        if tag in _BLOCK_TAGS or names & BOILERPLATE_NAMES and self._between_blocks():
            self.end_block()
            self.elements.append(Element(tag, self._path[-1], names))
            self._path.append(len(self.elements) - 1)
            self._block_counts[tag] += 1

    def _between_blocks(self) -> bool:
        """Return whether an inline element starting here is outside any running text or code."""
        in_running_text = (
            self.elements[self._path[-1]].tag in _TEXT_TAGS or self._open_counts["code"]
        )
        return not in_running_text and not self._has_text

    def handle_endtag(self, tag: str) -> None:
        if not self._open_counts[tag]:
            return
        # A misnested inline end tag must not close the blocks that were opened inside it.
        is_inline = (
            not self._block_counts[tag]
            and tag not in _SKIPPED_TAGS
            and not self._hidden
        )
        self._in_link &= tag != "a"
        while not (is_inline and self._open[-1][0] in _BLOCK_TAGS):
            closed_tag, is_hidden, depth = self._open.pop()
            if depth < len(self._path):
                self.end_block()
                self._block_counts[closed_tag] -= 1
                del self._path[depth:]
                self._shallowest = min(self._shallowest, depth)
            self._open_counts[closed_tag] -= 1
            self._hidden -= is_hidden
            self._in_link &= closed_tag != "a"
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._in_link else 0
            self._after_break &= data.isspace()
            self._has_text |= not data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; some Python versions raise an error on it."""
        return self.parse_bogus_comment(start)

    def end_block(self) -> None:
        """Flush the buffered text as a block, unless it is blank."""
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            depth = len(self._path)
            distance = self._last_depth + depth - 2 * self._shallowest
            link_density = min(1.0, self._linked / len(text))
            self.blocks.append(Block(text, self._path[-1], link_density, distance))
            self._last_depth = self._shallowest = depth
        self._pieces, self._linked, self._has_text = [], 0, False


def _is_invisible(attributes: dict[str, str]) -> bool:
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    style = attributes.get("style", "")
    classes = attributes.get("class", "")
    return bool(
        is_hidden
        or _HIDDEN_STYLE_PATTERN.search(style)
        or _SCREEN_READER_PATTERN.search(classes)
    )


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block-level elements, parents first, and the visible text blocks in page order.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` becomes a space,
    and two in a row end a block. An inline or custom element between blocks becomes its own block
    if its names mark it as an advert, a notice or other boilerplate.
    """
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html))
    # Flush any unparsed trailing input as text, unless it is a truncated tag or comment.
    if not re.match(r"<[A-Za-z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.elements, parser.blocks
