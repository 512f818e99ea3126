"""Split an HTML page into text blocks that reference their enclosing elements."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that delimit a text block.
_BLOCK_TAGS = HEADING_TAGS | frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the elements it implicitly closes when their end tags are omitted.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python's int() rejects strings with thousands of digits, and eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A parsed HTML element."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None = None
    depth: int = 0
    # Depth of the nearest block-level element, including this one.
    block_depth: int = 0
    silent: bool = False
    in_link: bool = False
    in_code: bool = False
    # Whether the element was explicitly closed by its own end tag.
    closed: bool = False


@dataclass(eq=False)
class Block:
    """The text between two block boundaries, with character references decoded and whitespace collapsed."""

    text: str
    link_density: float
    # The innermost element containing all of the text, and the nearest block-level element.
    holder: Element
    box: Element

    @property
    def plain_length(self) -> float:
        """Length of the text outside links."""
        return len(self.text) * (1 - self.link_density)


class _BlockParser(HTMLParser):
    """HTML parser that tracks open elements and recovers from unclosed and unmatched tags as browsers do."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("html", {})]
        self.blocks = []
        self._stack = [self.elements[0]]
        self._open_by_tag = defaultdict(list)
        self._parts: list[str] = []
        self._holder: Element | None = None
        self._n_linked, self._after_break = 0, False

    def end_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._parts).split())
            link_density = self._n_linked / (len(text) - text.count(" "))
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    self._holder,
                    self._stack[self._stack[-1].block_depth],
                )
            )
        self._parts, self._holder, self._n_linked, self._after_break = (
            [],
            None,
            0,
            False,
        )

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._open_by_tag[self._stack.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                enclosing := self._stack[self._stack[-1].block_depth]
            ).tag == "p" or enclosing.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                if self._stack[-1].silent and not enclosing.silent:
                    break
                self._close_from(enclosing.depth)
        if tag not in _VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent, depth = self._stack[-1], len(self._stack)
        is_hidden = bool(attributes) and (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        element = Element(
            tag,
            attributes,
            parent,
            depth,
            block_depth=depth if tag in _BLOCK_TAGS else parent.block_depth,
            silent=parent.silent or is_hidden or tag in _NON_CONTENT_TAGS,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_code=parent.in_code or tag in ("code", "pre"),
        )
        for element_list in (self.elements, self._stack, self._open_by_tag[tag]):
            element_list.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open_by_tag[tag]:
            depth = self._open_by_tag[tag][-1].depth
            contains_open_block = depth < self._stack[-1].block_depth
            if contains_open_block:
                self.end_block()
            if (
                tag in _BLOCK_TAGS
                or tag in _NON_CONTENT_TAGS
                or tag == "a"
                or not contains_open_block
            ):
                self._stack[depth].closed = True
                self._close_from(depth)

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if current.silent:
            return
        self._parts.append(data)
        if data.strip():
            self._n_linked += len("".join(data.split())) if current.in_link else 0
            self._after_break, ancestor = False, self._holder or current
            while (
                ancestor.depth > current.depth
                or self._stack[ancestor.depth] is not ancestor
            ):
                ancestor = ancestor.parent
            self._holder = ancestor

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do, instead of failing on unknown keywords."""
        return self.parse_bogus_comment(i, report)


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's elements (parents before children) and visible text blocks, both in document order."""
    parser = _BlockParser()
    # The trailing tag flushes buffered text. Only an unterminated tag or comment is left unparsed.
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html) + "<br>")
    parser.end_block()
    return parser.elements, parser.blocks
