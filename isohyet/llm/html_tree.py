"""HTML parser that builds an element tree and a list of text blocks, skipping boilerplate and hidden text."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Void elements, block-level elements, and boilerplate elements that never contain article text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog fieldset footer iframe label menu nav noscript object script select "
    "style svg template textarea title video".split()
)
# ARIA roles that mark boilerplate around the main content.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Maps each tag with an optional end tag to (open tags it implicitly closes, tags that bound that scope).
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as has-sidebar or tag-cookies describe an element but do not identify its purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:category|has|is|no|tag|with|without)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Keywords that indicate boilerplate even as substrings, as in commentbox or topnav.
_BOILERPLATE_SUBSTRING_PATTERN = re.compile(
    r"\bads|advert|banner|comment(?!ary)|cookie|footer|header|menu|nav\b|sidebar"
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its class, id and role tokens and the index range of the text blocks it contains."""

    tag: str
    names: frozenset[str]
    parent: Element | None
    is_clutter: bool
    first_block: int
    end_block: int = 0


class TextBlock(NamedTuple):
    """The text between two block boundaries, with its link character count and enclosing element."""

    text: str
    link_chars: int
    element: Element


class PageTree(HTMLParser):
    """Single-pass, non-recursive HTML parser that tolerates malformed markup like a browser does.

    ``elements`` holds the block-level elements in document order, starting with the root.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("", frozenset(), None, False, 0)]
        self.blocks: list[TextBlock] = []
        self._open = self.elements[:]
        self._open_blocks = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        # HTMLParser raises on malformed marked sections (really comments) and huge numeric character references.
        self.feed(_LONG_NUMERIC_CHARREF.sub(r"&#\1", html.replace("<![", "<!-[")))
        # If the page is truncated inside a tag or comment, the remaining input is markup, so don't flush it as text.
        if not self.rawdata.startswith("<"):
            self.close()
        self._close_from(0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag != "br" and self._depths["p"]:
                self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        attributes = {name: value or "" for name, value in attrs}
        if tag not in _VOID_TAGS and (tag != "a" or "href" in attributes):
            self._push(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._depths[tag]:
            element = self._open[self._depths[tag][-1]]
            # A misnested inline end tag, as in <b><p>one</b> two</p>, leaves the inner block open.
            if (
                tag in _BLOCK_TAGS
                or tag == "a"
                or element.is_clutter
                or element.parent is self._open_blocks[-1]
            ):
                self._close_from(self._depths[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_clutter:
            self._pieces.append(data)
            if self._depths["a"]:
                self._link_chars += len(" ".join(data.split()))

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        is_boilerplate = (
            self._open[-1].is_clutter
            or tag in _BOILERPLATE_TAGS
            or attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        name_tokens = (
            _extract_name_tokens(attributes)
            if tag in _BLOCK_TAGS and attributes
            else frozenset()
        )
        element = Element(
            tag, name_tokens, self._open_blocks[-1], is_boilerplate, len(self.blocks)
        )
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
            self.elements.append(element)

    def _innermost(self, tags: list[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            del self._depths[element.tag][-1:]
            if element is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop().end_block = len(self.blocks)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(TextBlock(text, self._link_chars, self._open_blocks[-1]))
        self._pieces, self._link_chars = [], 0


def _extract_name_tokens(attributes: dict[str, str]) -> frozenset[str]:
    attr_text = _MODIFIER_CLASS_PATTERN.sub(
        "",
        " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        ),
    )
    return frozenset(
        [
            *map(str.lower, _NAME_TOKEN_PATTERN.findall(attr_text)),
            *_BOILERPLATE_SUBSTRING_PATTERN.findall(attr_text.lower()),
        ]
    )
