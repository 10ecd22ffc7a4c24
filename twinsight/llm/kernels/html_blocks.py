"""Parse a web page into a sequence of leaf blocks: runs of visible text with their tag paths."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# HTML element groups: line-breaking elements, void elements, and elements with no body text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object option script select
    style svg template textarea title video""".split()
)

# Open elements that each start tag implicitly closes. Any block-level tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Page zones, with the tag names and the class, id and role keywords that identify each.
ZONE_KEYWORDS = {
    "article": "article articlebody entry post prose story",
    "main": "content main",
    "header": "header masthead topbar",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toc",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary rail side sidebar widget",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice popup",
    "advert": "ad ads adsense adslot advert advertisement adverts promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
    "links": "popular recommended related share sharing social tags teaser trending",
    "byline": "author byline dateline meta",
}
PATH_TAGS = """a address article aside blockquote dl div figure footer form h1 h2 h3 h4 h5 h6 header
    label li main nav p pre section small table time""".split()

# A tag path is a bitmask of zones and tags. Tags get their own bits, so they are a stronger signal
# than class keywords for the same zone, which sites also use for state, styling and layout.
ZONE_BITS = {zone: 1 << bit for bit, zone in enumerate(ZONE_KEYWORDS)}
TAG_BITS = {tag: 1 << bit for bit, tag in enumerate(PATH_TAGS, len(ZONE_BITS))}

CONTENT_ZONES = ZONE_BITS["article"] | ZONE_BITS["main"]
SIDE_ZONES = sum(ZONE_BITS.values()) - CONTENT_ZONES

_ZONE_BY_KEYWORD = {
    word: ZONE_BITS[zone]
    for zone, words in ZONE_KEYWORDS.items()
    for word in words.split()
}
_ZONE_HINT_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop", "aria-label"})
_NON_ZONE_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE_PATTERN = re.compile("&#[0-9]{100,};?")
_INVISIBLE_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Container:
    """A block-level element that spans the block indices ``[first, end)``."""

    parent: "Container | None"
    depth: int
    first: int
    end: int | None = None


@dataclass(slots=True, eq=False)
class Region:
    """An element marked with ``zones`` that spans the block indices ``[first, end)``.

    ``story`` and ``side`` are the nearest enclosing content and non-content regions.
    """

    zones: int
    story: "Region | None"
    side: "Region | None"
    first: int
    end: int | None = None


@dataclass(slots=True)
class Block:
    """A run of visible text and its position in the DOM.

    ``zone`` is the innermost zone in ``path``, and ``side`` is the innermost region marked as
    non-content. ``joint`` is the depth of the lowest common ancestor container of this block and
    the previous one.
    """

    text: str
    path: int
    zone: int
    link_share: float
    container: Container
    joint: int
    side: Region | None


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE_PATTERN.sub("\ufffd", html))
    parser.close()
    parser.end_block()
    return parser.blocks


@dataclass(slots=True)
class _OpenElement:
    tag: str
    path: int
    zone: int
    unread: bool
    container: Container
    block_level: int
    level: int = 0
    region: Region | None = None
    story: Region | None = None
    side: Region | None = None


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", 0, 0, False, Container(None, 0, 0), 0)]
        self._n_open = Counter()
        self._pieces = []
        self._path = -1
        self._zone = 0
        self._linked = 0
        self._joint = 0
        self._outermost: _OpenElement | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block and not self._stack[-1].unread:
            self.end_block()
        if tag in VOID_TAGS:
            return
        if is_block:
            self._end_implied(tag)
        parent = self._stack[-1]
        zone = _ZONE_BY_KEYWORD.get(tag, 0)
        is_skipped = tag in SKIPPED_TAGS
        for name, value in attrs if tag not in ("html", "body") else ():
            if name in _ZONE_HINT_ATTRIBUTES:
                zone |= _zone_bitmask(value or "")
            elif name == "hidden" or (
                name == "style" and _INVISIBLE_STYLE_PATTERN.search(value or "")
            ):
                is_skipped = True
        container = parent.container
        block_level = parent.block_level
        if is_block:
            container = Container(container, container.depth + 1, len(self.blocks))
            block_level = len(self._stack)
        path = parent.path | zone | TAG_BITS.get(tag, 0)
        is_skipped = is_skipped or parent.unread
        element = _OpenElement(
            tag,
            path,
            zone or parent.zone,
            is_skipped,
            container,
            block_level,
            len(self._stack),
        )
        element.region = (
            Region(zone, parent.story, parent.side, len(self.blocks)) if zone else None
        )
        element.story = element.region if zone & CONTENT_ZONES else parent.story
        element.side = element.region if zone & SIDE_ZONES else parent.side
        self._stack.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag in BLOCK_TAGS:
            self.end_block()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.unread:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._path &= element.path
            self._zone |= element.zone
            if self._outermost is None or element.level < self._outermost.level:
                self._outermost = element
            if element.path & TAG_BITS["a"]:
                self._linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class may raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            container = self._stack[-1].container
            link_density = min(self._linked / len(text), 1.0)
            path = self._path
            zone = self._zone & self._path
            side_region = self._outermost.side
            self.blocks.append(
                Block(
                    text, path, zone, link_density, container, self._joint, side_region
                )
            )
            self._joint = container.depth
        self._pieces, self._path, self._zone, self._linked, self._outermost = (
            [],
            -1,
            0,
            0,
            None,
        )

    def _end_implied(self, tag: str) -> None:
        tags_to_close = IMPLIED_END_TAGS.get(tag, ("p",))
        while self._stack[-1].tag not in SKIPPED_TAGS:
            enclosing_tag = self._stack[self._stack[-1].block_level].tag
            if enclosing_tag not in tags_to_close:
                return
            self.handle_endtag(enclosing_tag)

    def _pop(self) -> str:
        element = self._stack[-1]
        if element.tag in BLOCK_TAGS:
            if not element.unread:
                self.end_block()
            element.container.end = len(self.blocks)
            self._joint = min(self._joint, element.container.depth - 1)
        if element.region:
            element.region.end = len(self.blocks) + (self._outermost is not None)
        self._n_open[self._stack.pop().tag] -= 1
        return element.tag


@lru_cache(maxsize=4096)
def _zone_bitmask(names: str) -> int:
    words = _NAME_WORD_PATTERN.findall(_NON_ZONE_PATTERN.sub("", names))
    return sum({_ZONE_BY_KEYWORD.get(word.lower(), 0) for word in words})
