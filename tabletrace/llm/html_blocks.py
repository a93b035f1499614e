"""Parse a web page into a list of text blocks, each linked to its node in the element tree.

Parsing runs in linear time and handles malformed markup mostly as browsers do.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)
        (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A trailing slash in an unquoted attribute value is part of the value.
_CLOSING_SLASH_PATTERN = re.compile(r"""(?<![^\s"'])/\Z""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_ADVERT_CLASS_PATTERN = re.compile(
    r"(?<![^\s_-])(?:ads?|advert|advertisement)(?![^\s_-])", re.IGNORECASE
)

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_LEVEL_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_PHRASING_TAGS = frozenset(
    "a b big code em font i s small span strike strong tt u".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}


@dataclass(slots=True)
class Element:
    """An HTML element. `parent` and `owner` (nearest block-level element) index `Page.elements`."""

    tag: str
    attributes: dict[str, str]
    parent: int
    owner: int
    depth: int
    is_hidden: bool = False


@dataclass(slots=True)
class Block:
    """A run of text. `distance` is the tree distance from the previous block."""

    text: str
    link_chars: int
    element: int
    distance: int


@dataclass
class Page:
    """A parsed page: its elements in document order, starting with the root, and its text blocks."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", {}, 0, 0, 0)]
    )
    blocks: list[Block] = field(default_factory=list)

    @cached_property
    def chars(self) -> list[int]:
        """Total text length in each element's subtree."""
        return self.totals([len(block.text) for block in self.blocks])

    @cached_property
    def link_chars(self) -> list[int]:
        """Total link text length in each element's subtree."""
        return self.totals([block.link_chars for block in self.blocks])

    @cached_property
    def first_blocks(self) -> list[int | None]:
        """Index of the first block in each element's subtree, or None if it has no blocks."""
        first_indices: list[int | None] = [None] * len(self.elements)
        for block_idx, block in enumerate(self.blocks):
            element_idx = block.element
            while first_indices[element_idx] is None:
                first_indices[element_idx], element_idx = (
                    block_idx,
                    self.elements[element_idx].parent,
                )
        return first_indices

    def owner(self, block: Block) -> Element:
        """Return the nearest block-level element that contains `block`."""
        return self.elements[self.elements[block.element].owner]

    def totals(self, block_values: Sequence[int]) -> list[int]:
        """Sum the per-block values over each element's subtree."""
        totals = [0] * len(self.elements)
        for block, value in zip(self.blocks, block_values, strict=True):
            totals[block.element] += value
        for element_idx in range(len(totals) - 1, 0, -1):
            totals[self.elements[element_idx].parent] += totals[element_idx]
        return totals

    def within(self, is_selected: Sequence[bool]) -> list[bool]:
        """Return a mask of the selected elements and their descendants."""
        is_inside = list(is_selected)
        for element_idx, element in enumerate(self.elements):
            is_inside[element_idx] |= is_inside[element.parent]
        return is_inside


def parse_page(source: str) -> Page:
    """Parse HTML into text blocks, splitting at block-level tags and `<br>`.

    Character references are decoded and whitespace is collapsed.
    """
    builder, position = _PageBuilder(), 0
    while markup := _MARKUP_PATTERN.search(source, position):
        builder.add_text(source[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        if markup["end"]:
            builder.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            builder.start(tag, markup["attributes"])
        elif not _CLOSING_SLASH_PATTERN.search(markup["attributes"]):
            position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).end()
    builder.add_text(source[position:])
    builder.end_block()
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self._open = [0]
        self._open_depths: dict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._link_chars, self._in_link = 0, False
        # Lowest common ancestor of the block's text so far, and depths on the path from the last block.
        self._holder: int | None = None
        self._shallowest = self._last_depth = self._turn_depth = 0

    def add_text(self, raw_text: str) -> None:
        element = self.page.elements[self._open[-1]]
        if not raw_text or element.is_hidden:
            return
        text = _unescape_html(raw_text)
        self._texts.append(text)
        if n_chars := len(text.strip()):
            self._link_chars += n_chars * (
                self._in_link and bool(self._open_depths["a"])
            )
            if self._holder is None:
                self._holder, self._turn_depth = self._open[-1], self._shallowest
            else:
                depth = min(self.page.elements[self._holder].depth, self._shallowest)
                self._holder = self._open[depth]
            self._shallowest = element.depth

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self.end_block()
            if tag != "br":
                self._close(("p",), ("button", "object", "template"))
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag == "a":
            self.end(tag)
        elif tag in _VOID_TAGS or _CLOSING_SLASH_PATTERN.search(raw_attributes):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        parent = self.page.elements[self._open[-1]]
        element_idx = len(self.page.elements)
        owner = element_idx if tag in _BLOCK_LEVEL_TAGS else parent.owner
        element = Element(tag, attributes, self._open[-1], owner, len(self._open))
        element.is_hidden = parent.is_hidden or _is_hidden_or_advert(tag, attributes)
        self._in_link |= tag == "a" and "href" in attributes
        self.page.elements.append(element)
        self._open.append(element_idx)
        self._open_depths[tag].append(element.depth)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self.end_block()
        self._in_link &= tag != "a"
        # A misnested `</b>` may close an unclosed paragraph, but no other block-level element.
        if (
            tag not in _PHRASING_TAGS
            or self._innermost((tag,)) > self._container_depth()
        ):
            self._close(tuple(HEADING_TAGS) if tag in HEADING_TAGS else (tag,), ())

    def end_block(self) -> None:
        if self._holder is not None:
            text = " ".join("".join(self._texts).split())
            depth = self.page.elements[self.page.elements[self._holder].owner].depth
            ancestor_depth = min(self._turn_depth, depth, self._last_depth)
            distance = self._last_depth + depth - 2 * ancestor_depth
            link_chars = min(self._link_chars, len(text))
            self.page.blocks.append(Block(text, link_chars, self._holder, distance))
            self._last_depth = depth
        self._texts, self._link_chars, self._holder = [], 0, None

    def _close(self, tags: tuple[str, ...], boundary_tags: tuple[str, ...]) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            while len(self._open) > depth:
                self._open_depths[self.page.elements[self._open.pop()].tag].pop()
            self._shallowest = min(self._shallowest, depth - 1)

    def _container_depth(self) -> int:
        elements = self.page.elements
        owner = elements[elements[self._open[-1]].owner]
        return (
            elements[elements[owner.parent].owner] if owner.tag == "p" else owner
        ).depth

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._open_depths[tag])),
            default=0,
        )


def _is_hidden_or_advert(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element's text is hidden, or an inline ad that would interrupt a sentence."""
    return (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or (attributes.get("aria-hidden") == "true" and tag not in _BLOCK_LEVEL_TAGS)
        or (
            tag == "span"
            and bool(_ADVERT_CLASS_PATTERN.search(attributes.get("class", "")))
        )
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


def _unescape_html(raw_text: str) -> str:
    """Decode character references, treating numbers too long to parse as invalid code points."""
    if "&#" in raw_text:
        raw_text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw_text)
    return html.unescape(raw_text)
