"""Parse HTML into text blocks: spans of visible text delimited by block-level tags.

The parser tolerates any malformed markup. Runtime is linear in page length at any nesting depth.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from keystow.llm.batches import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML element categories: void, block-level, raw text (content is not markup) and invisible.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label "
    "legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_INVISIBLE_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# CSS classes that make an element visible only to screen readers.
_SCREEN_READER_CLASSES = frozenset(
    "screen-reader-text sr-only visually-hidden visuallyhidden".split()
)

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("table",)),
    "li": (("li",), ("ul", "ol")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"""|!(?=--).*?(?:--!?>|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END_TAGS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` is the index of its parent in ``Page.elements``."""

    tag: str
    parent: int
    # Space-separated values of the class, role and itemprop attributes.
    names: str = ""
    hidden: bool = False
    linked: bool = False
    id: str = ""


class Block(NamedTuple):
    """A text block. ``holder`` is the index of the innermost element that fully contains it."""

    text: str
    holder: int
    link_share: float


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends with a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and attributes[-2:-1].strip() in ("", '"', "'")


class Page:
    """A parsed page with its ``elements`` (parents first) and ``blocks`` (in document order)."""

    def __init__(self, source: str):
        self.elements = [Element("", 0)]
        self.blocks: list[Block] = []
        self._open = [0]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._runs: list[str] = []
        self._chars = self._link_chars = self._holder = self._shallowest = 0
        self._read(
            source.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}").replace("\0", "")
        )

    def _read(self, source: str) -> None:
        pos = 0
        while markup := _MARKUP.search(source, pos):
            if markup.start() > pos:
                self._add_text(source[pos : markup.start()])
            closing, tag, attributes = markup.groups()
            pos = markup.end()
            if not tag:
                continue
            tag = tag.lower()
            if tag in _BLOCK_TAGS and not self.elements[self._open[-1]].hidden:
                self._end_block()
            if closing:
                self._close(self._depth_of(tag))
            elif (
                tag in _VOID_TAGS
                or tag not in _BLOCK_TAGS
                and _is_self_closing(attributes)
            ):
                continue
            elif tag in _RAW_TEXT_END_TAGS:
                pos = _RAW_TEXT_END_TAGS[tag].search(source, pos).end()
            else:
                self._start(tag, attributes)
        self._add_text(source[pos:])
        self._end_block()

    def _depth_of(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._depths["p"]:
            self._close(self._depth_of("p"))
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._depth_of(*tags_to_close)) and depth > self._depth_of(
                *scope_tags
            ):
                self._close(depth)
        parent = self.elements[self._open[-1]]
        element = Element(
            tag,
            self._open[-1],
            "",
            parent.hidden or tag in _INVISIBLE_TAGS,
            parent.linked,
        )
        if attributes and tag not in ("html", "body"):
            attr_values = {
                key.lower(): raw.strip("\"'")
                for key, raw in _ATTRIBUTE.findall(attributes)
            }
            names = (
                attr_values[key]
                for key in ("class", "role", "itemprop")
                if key in attr_values
            )
            element.names, element.id = " ".join(names), attr_values.get("id", "")
            element.hidden |= not _SCREEN_READER_CLASSES.isdisjoint(
                element.names.split()
            )
            element.linked |= tag == "a" and "href" in attr_values
            if "hidden" in attr_values or _HIDDEN_STYLE.search(
                attr_values.get("style", "")
            ):
                element.hidden = True
        self._depths[tag].append(len(self._open))
        self._open.append(len(self.elements))
        self.elements.append(element)

    def _close(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            self._depths[self.elements[self._open.pop()].tag].pop()
        self._shallowest = min(self._shallowest, len(self._open))

    def _add_text(self, text: str) -> None:
        element = self.elements[self._open[-1]]
        if element.hidden:
            return
        if "&" in text:
            # Truncate long numeric character references to stay within Python's int digit limit.
            text = html.unescape(_LONG_NUMERIC_CHARREF.sub(r"&#\1", text))
        self._runs.append(text)
        if num_chars := len(text.strip()):
            if not self._chars:
                self._shallowest = len(self._open)
            self._holder = self._open[self._shallowest - 1]
            self._chars += num_chars
            self._link_chars += num_chars * element.linked

    def _end_block(self) -> None:
        if self._chars:
            text = " ".join("".join(self._runs).split())
            self.blocks.append(
                Block(text, self._holder, self._link_chars / self._chars)
            )
        self._runs, self._chars, self._link_chars = [], 0, 0
