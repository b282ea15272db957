"""A lenient, linear-time HTML parser that produces elements and text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that begin and end a block of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Void elements, plus the document-level tags that the root element represents.
_VOID_OR_IGNORED_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
# Each rule lists the tags that a start tag implicitly closes, then containers that limit its scope.
_CELL_END_RULE = (("td", "th"), ("table",))
_DEFINITION_END_RULE = (("dd", "dt"), ("dl",))
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": _DEFINITION_END_RULE,
    "dt": _DEFINITION_END_RULE,
    "td": _CELL_END_RULE,
    "th": _CELL_END_RULE,
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+"[^"]*"|=\s*+'[^']*'|=)*+)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python refuses to parse very long integers, and eight digits already exceed every code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element, indexed in document order with the root at 0.

    ``block`` is the index of the nearest block-level element, which may be the element itself.
    """

    tag: str
    attributes: dict[str, str]
    parent: int
    block: int


class TextRun(NamedTuple):
    """Text between two tags, with its parent element's index and whether it is inside a link."""

    element: int
    text: str
    linked: bool


class Page:
    """A parsed page: its ``elements`` and text ``blocks`` (lists of runs), in document order."""

    def __init__(self, html: str):
        self.elements = [Element("body", {}, 0, 0)]
        self.blocks: list[list[TextRun]] = [[]]
        self._current = 0
        self._open = defaultdict(list)
        self._link = 0
        position = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            if not match["tag"]:
                continue
            tag = match["tag"].lower()
            if tag in BLOCK_TAGS and self.blocks[-1]:
                self.blocks.append([])
            if match["end"]:
                self._end(tag)
            else:
                self._start(tag, match["rest"])
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        if text:
            self.blocks[-1].append(TextRun(self._current, text, bool(self._link)))

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max((self._open[tag][-1] for tag in tags if self._open[tag]), default=0)

    def _close(self, index: int) -> None:
        while self._current >= index:
            element = self.elements[self._current]
            self._open[element.tag].pop()
            self._current = element.parent
        if self._link >= index:
            self._link = 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            self._end("p")
        if tag in _IMPLIED_END_TAGS:
            open_index, scope_index = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if open_index > scope_index:
                self._end(self.elements[open_index].tag)
        if tag in _VOID_OR_IGNORED_TAGS or (
            raw_attrs.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs.lower())
        }
        index = len(self.elements)
        block = index if tag in BLOCK_TAGS else self.elements[self._current].block
        self.elements.append(Element(tag, attributes, self._current, block))
        self._open[tag].append(index)
        self._current = index
        if tag == "a" and "href" in attributes:
            self._link = index

    def _end(self, tag: str) -> None:
        """Handle an end tag. Unmatched tags are ignored; inline tags don't close nested blocks."""
        if tag == "a":
            self._link = 0
        stack = self._open[tag]
        if stack and (
            tag in BLOCK_TAGS or self.elements[self._current].block < stack[-1]
        ):
            self._close(stack[-1])
