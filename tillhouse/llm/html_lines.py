"""Extract lines of text from HTML, dropping content that the markup identifies as boilerplate.

Tolerates unclosed and misnested tags. Runs in time linear in the length of the page.
"""

import html
import re
from bisect import bisect_left
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

# Elements whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""

# Capture groups: raw text element name, closing slash, tag name and attributes.
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?"
    rf"|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Character references far outside the Unicode range, which may exceed Python's int digit limit.
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "article blockquote caption dd dt figcaption li main p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address aside body br center details dialog div dl fieldset figure footer form header hgroup "
    "hr html menu nav ol section summary table tbody tfoot thead tr ul".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or ID keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe".split()
)

# Class names containing one of these words describe a layout or topic, e.g. `has-sidebar`.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_ZONE_HINT_ATTRIBUTE = re.compile("class|hidden|id|itemprop|role|style", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_NAME = re.compile(
    "(article|entry|post|story)[-_]*(body|content|text)", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Zone(IntEnum):
    """A page region inferred from markup. `UNMARKED` and above may contain article text."""

    FURNITURE = 0
    FORM = 1
    HEADER = 2
    UNMARKED = 3
    MAIN = 4
    ARTICLE = 5


_ZONE_BY_TAG = {
    "form": Zone.FORM,
    "header": Zone.HEADER,
    "main": Zone.MAIN,
    "article": Zone.ARTICLE,
}


class Line(NamedTuple):
    """A block's text and `tag`. `vouched` is true for prose marked up as article content."""

    text: str
    tag: str
    vouched: bool


class _Block(NamedTuple):
    number: int
    text: str
    tag: str
    zone: Zone
    is_prose: bool


class _Element(NamedTuple):
    tag: str
    block: str
    zone: Zone
    # The zone enclosing an article header; headings inside the header inherit it.
    outer_zone: Zone
    in_link: bool
    first_block: int


def extract_candidate_lines(page: str | None) -> list[Line]:
    """Return candidate article blocks in page order, unescaped and with whitespace normalized.

    If any text is marked up as an article, or failing that as main content, only that text is
    returned. A container that separates the headline and most of the text from the rest of the page
    counts as such markup. Link-only blocks outside an article are dropped as navigation.
    """
    parser = _BlockParser()
    parts = _MARKUP.split(page or "")
    parser.add_text(parts[0])
    for end_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if end_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_line()
    best_zone = max((block.zone for block in parser.blocks), default=Zone.UNMARKED)
    zone_blocks = [block for block in parser.blocks if block.zone == best_zone]
    has_headline = any(block.tag == "h1" for block in zone_blocks)
    main_blocks = _select_main_container_blocks(
        zone_blocks if has_headline else parser.blocks, parser.around_headlines
    )
    is_marked = bool(main_blocks) or best_zone > Zone.UNMARKED
    return [
        Line(block.text, block.tag, is_marked and block.is_prose)
        for block in main_blocks or zone_blocks
    ]


def _select_main_container_blocks(
    blocks: list[_Block], containers: list[range]
) -> list[_Block]:
    """Return the blocks of the innermost multi-block container with most, but not all, text."""
    block_ids = [block.number for block in blocks]
    offsets = [0, *accumulate(len(block.text) for block in blocks)]
    for container in containers:
        start = bisect_left(block_ids, container.start)
        end = bisect_left(block_ids, container.stop)
        if (
            1 < end - start < len(blocks)
            and 2 * (offsets[end] - offsets[start]) > offsets[-1]
        ):
            return blocks[start:end]
    return []


class _BlockParser:
    """Tracks the stack of open elements in a page and collects its text blocks."""

    def __init__(self) -> None:
        self.blocks: list[_Block] = []
        # Block index ranges of closed elements that contain a headline, innermost first.
        self.around_headlines: list[range] = []
        self._last_headline = -1
        self._open = [_Element("", "", Zone.UNMARKED, Zone.UNMARKED, False, 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder = self._open[0]
        self._only_links = True

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.zone < Zone.UNMARKED:
            return
        self._pieces.append(html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)))
        if text and not text.isspace():
            self._holder = element
            self._only_links &= element.in_link

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_line()
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        if is_block:
            while (
                block := self._open[-1].block
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
        parent = self._open[-1]
        zone = _resolve_zone(parent, tag, _declared_zone(tag, attributes))
        outer_zone = parent.outer_zone if zone == Zone.HEADER else zone
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        block = tag if is_block else parent.block
        self._open.append(
            _Element(tag, block, zone, outer_zone, in_link, len(self.blocks))
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        # A misnested inline end tag, such as `</b>`, must not close blocks opened inside it.
        closes_blocks = tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS or tag == "a"
        if self._open[-1].tag == tag or (closes_blocks and self._open_tags[tag]):
            self._close(tag)

    def end_line(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        element = self._holder
        if text and (element.zone == Zone.ARTICLE or not self._only_links):
            is_prose = element.block in _PROSE_TAGS and not self._only_links
            if element.block == "h1":
                self._last_headline = len(self.blocks)
            self.blocks.append(
                _Block(len(self.blocks), text, element.block, element.zone, is_prose)
            )
        self._pieces, self._only_links = [], True

    def _close(self, tag: str) -> None:
        while True:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.first_block <= self._last_headline:
                is_subsection = (
                    closed.tag == "section" or self._open[-1].outer_zone == Zone.ARTICLE
                )
                if closed.tag in _BLOCK_TAGS and not is_subsection:
                    self.around_headlines.append(
                        range(closed.first_block, len(self.blocks))
                    )
            if closed.tag == tag:
                return


def _resolve_zone(parent: _Element, tag: str, declared: Zone | None) -> Zone:
    if declared is None:
        return parent.outer_zone if tag in _HEADING_TAGS else parent.zone
    if declared == Zone.MAIN:
        return max(declared, parent.zone)
    if declared == Zone.ARTICLE:
        # Some sites wrap whole pages in a form. In other boilerplate, this is a teaser or comment.
        return Zone.FURNITURE if parent.zone == Zone.FURNITURE else declared
    if declared == Zone.HEADER and parent.outer_zone <= Zone.UNMARKED:
        return Zone.FURNITURE
    return min(declared, parent.zone)


def _declared_zone(tag: str, attributes: str) -> Zone | None:
    """Return the zone declared by an element's own tag or attributes, if any."""
    if tag in _BOILERPLATE_TAGS:
        return Zone.FURNITURE
    if attributes and tag not in ("html", "body", "main"):
        if (zone := _zone_from_attributes(attributes)) is not None:
            return zone
    return _ZONE_BY_TAG.get(tag)


@lru_cache(1024)
def _zone_from_attributes(attributes: str) -> Zone | None:
    if not _ZONE_HINT_ATTRIBUTE.search(attributes):
        return None
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "itemprop")).split()
    name_parts = ([word.lower() for word in _NAME_WORD.findall(name)] for name in names)
    words = {
        word
        for parts in name_parts
        if _MODIFIER_WORDS.isdisjoint(parts)
        for word in parts
    }
    role = values.get("role", "").lower()
    is_hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
    if is_hidden or role in _BOILERPLATE_ROLES or words & _BOILERPLATE_WORDS:
        return Zone.FURNITURE
    if "header" in words:
        return Zone.HEADER
    if any(map(_ARTICLE_NAME.fullmatch, names)):
        return Zone.ARTICLE
    return Zone.MAIN if role == "main" else None
