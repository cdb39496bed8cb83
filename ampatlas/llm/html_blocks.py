"""Parse possibly malformed HTML into text blocks annotated with markup metadata."""

import re
from collections import Counter
from collections.abc import Mapping
from html import unescape
from operator import add, sub
from typing import NamedTuple
from zlib import crc32

# A block's zone: declared boilerplate such as a menu, unmarked content, the main section, or an article.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)
# Boilerplate subtypes used only during parsing: user comments, and articles nested in boilerplate.
_COMMENTS, _ENCLOSED = -2, -1

BLOCK_SCHEMA = "struct<text string, path bigint, zone int, container int, link_chars int, layout bigint>"

# Standard HTML elements that break the text flow, have no content, or render no body text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())

# Tags, ARIA roles and class or ID keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies search share sidebar social sponsor sponsored subscribe widget""".split()
)
_COMMENT_WORDS = frozenset(["comment", "comments", "replies"])
# A name indicates boilerplate only if its other words are layout terms: ``ad-slot`` does, ``share-price`` does not.
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box btn button buttons col column container entry form global icons inner
    item items left link links list main media mobile outer page panel post posts primary reader right secondary
    section site slot text thread top unit user wrap wrapper""".split()
)
# These boilerplate keywords may also appear on a wrapper around the whole page.
_WRAPPER_WORDS = frozenset(
    "footer form header menu nav navbar navigation sidebar widget".split()
)
# A class such as ``has-sidebar`` or ``tag-social`` describes the content and does not indicate boilerplate.
_DESCRIPTIVE_WORDS = frozenset("category has no tag with".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
            | (iframe|noscript|script|style|textarea|title)(?=[\s>]) {_ATTRIBUTES} (?<!/)>.*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*)({_ATTRIBUTES})>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Truncate long numeric references: int() rejects thousands of digits, and eight already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class _Element(NamedTuple):
    """An open element. ``block`` is the stack depth of the nearest block element, which may be the element itself."""

    tag: str
    block: int
    number: int
    path: int
    zone: int
    in_link: bool
    unread: bool
    layout: int


class _TextStats(NamedTuple):
    """Counts of non-link characters, link characters and ``h1`` titles in part of a page, excluding user comments."""

    chars: int
    link_chars: int
    titles: int


def _declared(
    tag: str, attrs: dict[str, str], parent_zone: int, in_code: bool
) -> tuple[int, bool, bool]:
    """Return an element's declared zone, whether it is hidden, and whether it may be a page wrapper."""
    keywords = {tag} & _BOILERPLATE_TAGS
    hidden = False
    in_article = parent_zone in (ARTICLE, _ENCLOSED)
    if attrs:
        hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        )
        tag = attrs["role"] if attrs.get("role") in ("main", "article") else tag
        # IDs in articles are generated from headings, and classes in code come from syntax highlighting.
        hint_attrs = (
            ["role"]
            + ["class"] * (not in_code)
            + ["id"] * (not in_article or tag in ("div", "section"))
        )
        for name in " ".join(
            attrs.get(attribute, "") for attribute in hint_attrs
        ).split():
            if (
                parts := set(re.findall("[a-z]+", name.removesuffix("-content")))
                - _LAYOUT_WORDS
            ) <= _BOILERPLATE_WORDS:
                keywords |= parts
    if tag in ("html", "body", "main"):
        return MAIN if tag == "main" else UNMARKED, hidden, False
    if parent_zone == _COMMENTS or keywords & _COMMENT_WORDS:
        return _COMMENTS, hidden, False
    if tag == "article":
        return (
            _ENCLOSED if keywords or parent_zone <= FURNITURE else ARTICLE,
            hidden,
            False,
        )
    # An article's header contains its title, so it is not boilerplate.
    keywords -= {"header"} if in_article else set()
    is_wrapper = (
        bool(keywords)
        and keywords <= _WRAPPER_WORDS
        and tag not in _BOILERPLATE_TAGS - {"form"}
    )
    return FURNITURE if keywords else parent_zone, hidden, is_wrapper


def _layout_hash(tag: str, attrs: dict[str, str], zone: int, parent: _Element) -> int:
    """Hash the tags, classes and IDs on the path to an element, ignoring parts that vary within a template."""
    if zone == _COMMENTS:
        return 0
    if parent.zone in (ARTICLE, _ENCLOSED) or parent.zone == zone == MAIN:
        return parent.layout
    names = (
        re.findall("[a-z]+", name)
        for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    )
    stable_names = {
        "-".join(parts)
        for parts in names
        if parts and parts[0] not in _DESCRIPTIVE_WORDS
    }
    return crc32(" ".join([f"<{tag}", *sorted(stable_names)]).encode(), parent.layout)


class _PageParser:
    """Parser for one page. ``zone_overrides`` maps element numbers to a zone, or to None to inherit the parent's."""

    def __init__(self, html: str, zone_overrides: Mapping[int, int | None]):
        self.blocks: list[tuple] = []
        self.frames: dict[int, _TextStats] = {}
        self.articles: dict[int, _TextStats] = {}
        self.read = _TextStats(0, 0, 0)
        self._overruled = zone_overrides
        self._open = [_Element("", 0, 0, 0, UNMARKED, False, False, 0)]
        self._open_tags: Counter = Counter()
        self._elements = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._parse(html)

    def _parse(self, html: str) -> None:
        position = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self.add_text(html[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if closing:
                self.close(tag.lower())
            elif tag:
                self.open(tag.lower(), attributes)
        self.add_text(html[position:])
        self.end_block()
        while len(self._open) > 1:
            self.close(self._open[-1].tag)

    def add_text(self, text: str) -> None:
        if not self._open[-1].unread:
            self._pieces.append(unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)))
            self._link_chars += (
                len(self._pieces[-1].strip()) if self._open[-1].in_link else 0
            )

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            depth = self._open[-1].block
            block = self._open[depth]
            container = self._open[self._open[max(depth - 1, 0)].block]
            self.blocks.append(
                (
                    text,
                    block.path,
                    block.zone,
                    container.number,
                    self._link_chars,
                    block.layout,
                )
            )
            if block.zone != _COMMENTS:
                delta = (
                    len(text) - self._link_chars,
                    self._link_chars,
                    block.tag == "h1" and block.zone > FURNITURE,
                )
                self.read = _TextStats(*map(add, self.read, delta))
        self._pieces, self._link_chars = [], 0

    def close(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._pieces and self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag, _, number, *_ = self._open.pop()
            self._open_tags[closed_tag] -= 1
            for element_stats in (self.frames, self.articles):
                if number in element_stats:
                    element_stats[number] = _TextStats(
                        *map(sub, self.read, element_stats[number])
                    )
            if closed_tag == tag:
                break

    def open(self, tag: str, attributes: str) -> None:
        if is_block := tag in _BLOCK_TAGS:
            self.end_block()
            enclosing_tag = self._open[self._open[-1].block].tag
            if (enclosing_tag == "p" and tag != "br") or (
                enclosing_tag == tag and tag in _OPTIONAL_END_TAGS
            ):
                self.close(enclosing_tag)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        parent = self._open[-1]
        in_code = bool(self._open_tags["pre"] or self._open_tags["code"])
        attrs = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes.lower())
        }
        zone, hidden, is_wrapper = _declared(tag, attrs, parent.zone, in_code)
        self._elements += 1
        if self._elements in self._overruled:
            zone = (
                parent.zone
                if self._overruled[self._elements] is None
                else self._overruled[self._elements]
            )
        elif is_wrapper or ARTICLE == zone != parent.zone:
            (self.frames if is_wrapper else self.articles)[self._elements] = self.read
        skipped = (
            parent.unread
            or hidden
            or tag in _SKIPPED_TAGS
            or (not is_block and FURNITURE >= zone != parent.zone)
        )
        block = len(self._open) if is_block else parent.block
        path = crc32(tag.encode(), parent.path)
        in_link = parent.in_link or tag == "a"
        layout = _layout_hash(tag, attrs, zone, parent)
        self._open.append(
            _Element(tag, block, self._elements, path, zone, in_link, skipped, layout)
        )
        self._open_tags[tag] += 1


def _chars_by_zone(page: _PageParser) -> Counter:
    chars = Counter()
    for text, _, zone, _, link_chars, _ in page.blocks:
        chars[zone] += len(text) - link_chars
    return chars


def _find_content_wrappers(page: _PageParser) -> dict[int, None]:
    """Find forms and layout elements that contain most of the page's text and so are content, not boilerplate."""
    content_chars = sum(
        chars for zone, chars in _chars_by_zone(page).items() if zone > FURNITURE
    )
    return {
        n: None
        for n, stats in page.frames.items()
        if stats.chars > max(page.read.chars / 2, 4 * content_chars)
    }


def _find_teasers(page: _PageParser) -> dict[int, int | None]:
    """Return zone overrides for a page's articles when its main content is outside them.

    An article becomes boilerplate if it has link text or the page has a title; otherwise it inherits its parent's zone.
    """
    chars = _chars_by_zone(page)
    article_titles = sum(stats.titles for stats in page.articles.values())
    if (
        0 < article_titles == page.read.titles
        or (chars[MAIN] or chars[UNMARKED]) <= 2 * chars[ARTICLE]
    ):
        return {}
    return {
        n: FURNITURE if stats.link_chars or page.read.titles else None
        for n, stats in page.articles.items()
    }


def read_blocks(html: str) -> list[tuple]:
    """Return visible blocks in page order as ``BLOCK_SCHEMA`` rows, with entities decoded and whitespace collapsed.

    ``path`` is a hash of the block's enclosing tags, and ``container`` is the number of its parent block element.
    ``layout`` also hashes classes and IDs, but stops at a declared body and is 0 in user comments.
    Markup is only a hint: if it would discard most of the text, the page is reparsed with those zones overridden.
    """
    page, zone_overrides = _PageParser(html, {}), {}
    for find_overrides in (_find_content_wrappers, _find_teasers):
        if new_overrides := find_overrides(page):
            zone_overrides |= new_overrides
            page = _PageParser(html, zone_overrides)

    # An article nested in boilerplate is a teaser, unless the boilerplate element wraps the whole page.
    chars = _chars_by_zone(page)
    is_body = (
        chars[_ENCLOSED] > chars[UNMARKED] and not chars[MAIN] and not chars[ARTICLE]
    )
    resolved_zones = {
        _COMMENTS: FURNITURE,
        _ENCLOSED: ARTICLE if is_body else FURNITURE,
    }
    return [
        (text, path, resolved_zones.get(zone, zone), *rest)
        for text, path, zone, *rest in page.blocks
    ]
