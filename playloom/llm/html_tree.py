"""Parse HTML into a tree of block nodes and their visible text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_TAG = "#text"

# HTML tag categories: block-level elements, void elements, and elements whose content is not body text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
CONTROL_TAGS = frozenset("button input select textarea".split())

# Maps a start tag to the open elements it implicitly closes, and the containers that limit the scope of that rule.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Attribute tokens that often indicate main text or boilerplate. These are model features, not hard rules.
CONTENT_TOKENS = frozenset("article articlebody content entry main post story".split())
BOILERPLATE_GROUPS = {
    "adverts": "ad ads adsense advert advertisement advertising promo sponsor sponsored",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "frame": "banner complementary contentinfo copyright foot footer header masthead rail side sidebar topbar widget",
    "links": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination recommended related search share "
    "sharing skip social tags teaser toolbar trending",
    "notices": "alert consent cookie cookies dialog gdpr login modal newsletter notice popup signup subscribe",
}
BOILERPLATE_TOKENS = frozenset(" ".join(BOILERPLATE_GROUPS.values()).split())

NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
# Names such as "has-sidebar" describe other elements, so they produce no tokens.
_TOKEN_PATTERN = re.compile(
    r"\b(?:has|no|with|without)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+(?![a-z]))"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits. Truncating is safe because eight significant digits already
# exceed the maximum code point.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Node:
    """A block element, or a text node alongside blocks. Only leaf nodes have text in ``parts``."""

    tag: str
    parent: int
    # (name, value) pairs for the attributes in NAMING_ATTRIBUTES.
    names: tuple[tuple[str, str], ...] = ()
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    controls: int = 0
    children: int = 0

    @property
    def tokens(self) -> set[str]:
        return {token for _, value in self.names for token in tokens_of(value)}


def tokens_of(name: str) -> list[str]:
    return [token.lower() for token in _TOKEN_PATTERN.findall(name) if token]


def parse_page(html: str) -> list[Node]:
    """Parse a page into nodes in document order, starting with the root.

    Accepts any string and repairs malformed markup while parsing. As in a browser, an unterminated tag or comment
    extends to the end of the page and produces no text.
    """
    # Browsers treat marked sections outside SVG as comments, but HTMLParser raises on some of them.
    html = _LONG_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<! ["))
    builder = _TreeBuilder()
    # The space flushes pending text. Calling close() would convert unterminated markup to text, in quadratic time.
    builder.feed(html + " ")
    nodes, index_map = [], {-1: -1}
    for index, node in enumerate(builder.nodes):
        if (
            node.tag == TEXT_TAG
            and (parent := builder.nodes[node.parent]).children == 1
        ):
            parent.parts, parent.link_chars = node.parts, node.link_chars
        else:
            index_map[index], node.parent = len(nodes), index_map[node.parent]
            nodes.append(node)
    return nodes


def text_of(nodes: Iterable[Node]) -> str:
    """Join the nodes' text, separating blocks with a single space and collapsing consecutive HTML whitespace."""
    return b" ".join(
        "".join(part for node in nodes for part in node.parts).encode().split()
    ).decode()


class _TreeBuilder(HTMLParser):
    # Raw text elements, inside which only the matching end tag is parsed as markup.
    CDATA_CONTENT_ELEMENTS = (
        "noembed",
        "noframes",
        "script",
        "style",
        "textarea",
        "title",
    )

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1)]
        # Stack of open elements: (tag, index of the node receiving its content, depth of the innermost block, whether
        # its text is ignored). Indexing open elements by tag keeps parsing linear at any nesting depth.
        self._open: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run: Node | None = None
        self._space = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if is_block := tag in BLOCK_TAGS:
            self._end_implied(tag)
        elif (
            tag == "a"
            and self._depth("a") > self._open[-1][2]
            and not self._open[-1][3]
        ):
            self._end_from(self._depth("a"))
        _, node_idx, block_depth, is_ignored = self._open[-1]
        self.nodes[node_idx].controls += tag in CONTROL_TAGS
        if tag in VOID_TAGS:
            self._space |= tag in ("br", "hr")
            return
        is_ignored = is_ignored or tag in IGNORED_TAGS
        for name, value in attrs:
            is_ignored = (
                is_ignored
                or name == "hidden"
                or (name == "style" and bool(_HIDDEN_STYLE_PATTERN.search(value or "")))
            )
        naming_attrs = tuple(
            (name, value)
            for name, value in attrs
            if name in NAMING_ATTRIBUTES and value
        )
        if not is_ignored and (is_block or self._may_be_furniture(naming_attrs)):
            self._add(Node(tag, node_idx, naming_attrs))
            node_idx, self._run, self._space = (
                len(self.nodes) - 1,
                None,
                self._space or is_block,
            )
        self._depths[tag].append(len(self._open))
        self._open.append(
            (tag, node_idx, len(self._open) if is_block else block_depth, is_ignored)
        )

    def handle_endtag(self, tag: str) -> None:
        depth = self._depth(tag)
        if depth and (
            tag in BLOCK_TAGS
            or depth > self._open[-1][2]
            or self._open[depth][3]
            or tag == "a"
        ):
            self._end_from(depth)
        self._space |= tag in ("p", "br")

    def handle_data(self, data: str) -> None:
        _, node_idx, _, is_ignored = self._open[-1]
        if is_ignored:
            return
        if self._run is None:
            if not data.strip(" \t\n\x0b\x0c\r"):
                self._space = True
                return
            self._run = self._add(Node(TEXT_TAG, node_idx))
        self._run.parts.append(" " + data if self._space else data)
        self._run.link_chars += len(data) if self._depths["a"] else 0
        self._space = False

    def _add(self, node: Node) -> Node:
        self.nodes[node.parent].children += 1
        self.nodes.append(node)
        return node

    def _depth(self, tag: str) -> int:
        return depths[-1] if (depths := self._depths.get(tag)) else 0

    def _may_be_furniture(self, naming_attrs: Iterable[tuple[str, str]]) -> bool:
        """Return whether an inline element may be boilerplate and should be scored as its own node.

        Elements inside ``pre`` or ``code`` are excluded, where a class such as "comment" is only syntax highlighting.
        """
        has_boilerplate_token = any(
            not BOILERPLATE_TOKENS.isdisjoint(tokens_of(value))
            for _, value in naming_attrs
        )
        return has_boilerplate_token and not (self._depth("pre") or self._depth("code"))

    def _end_implied(self, tag: str) -> None:
        if (
            self._open[self._open[-1][2]][0] == "p"
            and self._open[-1][3] == self._open[self._open[-1][2]][3]
        ):
            self._end_from(self._open[-1][2])
        if tag in _IMPLIED_END_TAGS:
            depth, container_depth = (
                max(map(self._depth, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            if depth > container_depth:
                self._end_from(depth)

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, node_idx, _, is_ignored = self._open.pop()
            self._depths[tag].pop()
            self._space |= tag in BLOCK_TAGS and not is_ignored
            if node_idx != self._open[-1][1]:
                self._run = None
