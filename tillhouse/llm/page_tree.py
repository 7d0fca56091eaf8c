"""Parse HTML into a tree of block elements with text lines as leaves, tolerating malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

LINE_TAG = "#line"

# HTML tags grouped by how the parser handles them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary table tbody tfoot th "
    "thead tr ul".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav search section td".split()
)
BREAK_TAGS = frozenset("br hr".split())
VOID_TAGS = frozenset(
    "area base col embed frame img input link meta param source track wbr".split()
)
DOCUMENT_TAGS = frozenset("html head body".split())
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)

# Maps a start tag to (tags it closes, scope boundaries). The nearest match is closed unless a boundary intervenes.
_LISTS = ("ul", "ol", "menu")
_CELLS = ("td", "th")
IMPLIED_END_TAGS = {
    "a": (("a",), _CELLS),
    "li": (("li",), _LISTS),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(_CELLS, (_CELLS, ("table",))),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python's int() rejects strings with thousands of digits. Eight digits already exceed the largest code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A block element or text line. Nodes are indexed in document order; ``end`` is the subtree's exclusive end.

    ``label`` joins the class, id and role. ``tags``, ``links`` and ``link_chars`` count direct inline markup only.
    """

    tag: str
    parent: int
    label: str = ""
    end: int = 0
    parts: list[str] = field(default_factory=list)
    tags: int = 0
    links: int = 0
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse a page into nodes, starting with the body. Skip comments and content a browser would not display."""
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    builder.close()
    return builder.finish()


class _OpenElement(NamedTuple):
    tag: str
    block: int
    in_link: bool
    unseen: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._nodes = [Node("body", -1)]
        self._open = [_OpenElement("body", 0, False, False)]
        self._depths = defaultdict(list)
        self._line = None

    def finish(self) -> list[Node]:
        self._close_from(1)
        self._nodes[0].end = len(self._nodes)
        return self._nodes

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in DOCUMENT_TAGS:
            return
        if tag in IMPLIED_END_TAGS:
            depth, scope_depth = (
                max(map(self._depth, tags)) for tags in IMPLIED_END_TAGS[tag]
            )
            if depth > scope_depth:
                self._close_from(depth)
        if (
            tag in BLOCK_TAGS
            and self._depth("p")
            and self._open[self._depth("p")].unseen == self._open[-1].unseen
        ):
            self._close_from(self._depth("p"))

        parent, attributes = self._open[-1], dict(attrs)
        block = parent.block
        is_link = tag == "a" and "href" in attributes
        is_hidden = (
            parent.unseen
            or tag in HIDDEN_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        if is_hidden:
            pass
        elif tag in BLOCK_TAGS:
            label = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            ).strip()
            block, self._line = len(self._nodes), None
            self._nodes.append(Node(tag, parent.block, label))
        elif tag in BREAK_TAGS:
            self._line = None
        else:
            container = self._line or self._nodes[block]
            container.tags += 1
            container.links += is_link
        if tag not in VOID_TAGS and tag not in BREAK_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(
                _OpenElement(tag, block, parent.in_link or is_link, bool(is_hidden))
            )

    def handle_endtag(self, tag: str) -> None:
        depth = (
            max(map(self._depth, HEADING_TAGS))
            if tag in HEADING_TAGS
            else self._depth(tag)
        )
        # A misnested formatting tag does not close the blocks opened inside it.
        if depth and (
            tag in BLOCK_TAGS
            or tag in HIDDEN_TAGS
            or tag == "a"
            or self._open[depth].block == self._open[-1].block
        ):
            self._close_from(depth)
        elif tag in ("p", "br") and not self._open[-1].unseen:
            self._line = None

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if parent.unseen or (self._line is None and not data.strip()):
            return
        if self._line is None:
            self._line = Node(LINE_TAG, parent.block, end=len(self._nodes) + 1)
            self._nodes.append(self._line)
        self._line.parts.append(data)
        if parent.in_link:
            self._line.link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _depth(self, tag: str) -> int:
        """Return the stack index of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            closed = self._open.pop()
            self._depths[closed.tag].pop()
            if closed.block != self._open[-1].block:
                self._nodes[closed.block].end, self._line = len(self._nodes), None
