"""Parse an HTML page into a stream of tags and text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Inline elements continue the current text block. Any other tag ends it.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span
    strike strong sub sup time tt u var wbr""".split()
)
# Elements that divide a page into regions.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements that are implicitly closed by a sibling's start tag.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
} | dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Tags, and keywords in class names, ids and roles, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header login masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Class names with these prefixes describe the page rather than the element, e.g. "has-sidebar" or "tag-social".
_MODIFIER_PREFIXES = frozenset("category has no tag with".split())
_MIN_ARTICLE_CHARS = 200
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fast path: most tags are simple enough to skip HTMLParser's handling of case, quoting and character references.
_TEXT_AND_SIMPLE_TAG_PATTERN = re.compile(
    r'([^<]*+)<(?:/([a-z][a-z0-9]*+)|([a-z][a-z0-9]*+)((?: [a-z-]++="[^"&<>]*+")*+))>'
)
_SIMPLE_ATTRIBUTE_PATTERN = re.compile(r' ([a-z-]+)="([^"]*)"')
# Elements whose content the parser may treat as raw text instead of markup.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the text blocks from ``first_block`` to ``end_block`` (exclusive).

    ``label`` has two tokens, the tag and its classes, and ``path`` is a hash of the labels leading to the element.
    ``furniture`` is true if the element or an ancestor is marked up as boilerplate (a menu, advert, comment, etc.).
    ``box`` is the nearest ancestor that is a layout container rather than a text-level element.
    """

    tag: str
    parent: "Element | None"
    label: str = ""
    path: int = 0
    first_block: int = 0
    end_block: int = 0
    furniture: bool = False
    silent: bool = False
    in_link: bool = False
    in_main: bool = False
    article: "Element | None" = None
    box: "Element | None" = None


@dataclass(slots=True, eq=False)
class Block:
    """Text between two block-level tags, with whitespace collapsed. ``item`` is its index in ``Page.items``."""

    number: int
    item: int
    text: str
    element: Element
    link_share: float


@lru_cache(maxsize=4096)
def _has_boilerplate_name(names: str) -> bool:
    split_names = (
        re.findall("[a-z0-9]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())
        for name in names.split()
    )
    return any(
        words[0] not in _MODIFIER_PREFIXES
        for words in split_names
        if not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    )


class _TagInfo(NamedTuple):
    """Metadata parsed from a start tag. ``named`` is true if a class, id or role marks it as boilerplate."""

    label: str
    role: str
    item_property: str | None
    language: str
    named: bool
    hidden: bool
    link: bool


@lru_cache(maxsize=256)
def _parse_tag_info(tag: str, *attributes: tuple[str, str | None]) -> _TagInfo:
    attr_map = {name: value or "" for name, value in attributes}
    classes = attr_map.get("class", "")
    role = attr_map.get("role", "")
    label = f"{tag} .{'.'.join(classes.split())}"
    has_boilerplate_name = tag not in ("html", "body") and _has_boilerplate_name(
        f"{classes} {attr_map.get('id', '')} {role}"
    )
    is_hidden = "hidden" in attr_map or bool(
        _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
    )
    language = attr_map.get("lang", "").strip().lower()
    is_link = tag == "a" and "href" in attr_map
    return _TagInfo(
        label,
        role,
        attr_map.get("itemprop"),
        language,
        has_boilerplate_name,
        is_hidden,
        is_link,
    )


class Page(HTMLParser):
    """A parsed page. ``items`` lists its block-level tags and text in order; ``blocks`` describes each text item."""

    def __init__(self, html: str):
        super().__init__()
        self.items: list[str] = []
        self.blocks: list[Block] = []
        self.language = ""
        self._elements = [Element("", None)]
        self._current = self._elements[0]
        self._containers = [self._current]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_characters = 0
        self.feed(html)
        self.close()
        self._end_block()
        while self._current is not None:
            self._close_current()
        self._settle_furniture()

    def handle_data(self, data: str) -> None:
        if not self._current.silent:
            self._pieces.append(data)
            if self._current.in_link:
                self._link_characters += sum(map(len, data.split()))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        (
            label,
            role,
            item_property,
            language,
            has_boilerplate_name,
            is_hidden,
            is_link,
        ) = _parse_tag_info(tag, *attrs)
        if tag == "html":
            self.language = self.language or language
        is_inline = tag in _INLINE_TAGS or tag in _IGNORED_TAGS
        if not is_inline and not (self._current.silent and tag in _VOID_TAGS):
            self._end_implied(tag)
            self._add_tag(f"<{label}>")
        if tag in _VOID_TAGS:
            return

        parent = self._current
        path_hash = xxh3_64_intdigest(label.encode(), self._containers[-1].path)
        element = Element(
            tag,
            parent,
            label,
            path_hash,
            len(self.blocks),
            in_main=parent.in_main,
            article=parent.article,
        )
        # In syntax-highlighted code, a span with the class "comment" is content, not boilerplate.
        is_inline_boilerplate = (
            is_inline
            and has_boilerplate_name
            and not (self._open_tags["pre"] or self._open_tags["code"])
        )
        element.silent = (
            parent.silent or tag in _IGNORED_TAGS or is_hidden or is_inline_boilerplate
        )
        element.furniture = not is_inline and (
            has_boilerplate_name or tag in _BOILERPLATE_TAGS
        )
        element.box = (
            parent if parent.tag in CONTAINER_TAGS or parent.box is None else parent.box
        )
        element.in_link = parent.in_link or is_link
        self._note_landmarks(element, role, item_property)

        self._current = element
        self._elements.append(element)
        self._open_tags[tag] += 1
        if not is_inline:
            self._containers.append(element)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        # An inline end tag does not close a block-level element that was opened inside it.
        if tag in _INLINE_TAGS and self._current is self._containers[-1]:
            return
        while self._close_current() != tag:
            pass

    def parse_starttag(self, start: int) -> int:
        """Parse consecutive simple tags with a regex fast path, falling back to ``HTMLParser`` for the rest."""
        end = start
        while tag_match := _TEXT_AND_SIMPLE_TAG_PATTERN.match(self.rawdata, end):
            text, end_tag, start_tag, attributes = tag_match.groups()
            if start_tag in _RAW_TEXT_TAGS:
                break
            if text:
                self.handle_data(unescape(text))
            if end_tag:
                self.handle_endtag(end_tag)
            else:
                self.handle_starttag(
                    start_tag,
                    _SIMPLE_ATTRIBUTE_PATTERN.findall(attributes) if attributes else [],
                )
            end = tag_match.end()
        return end if end > start else super().parse_starttag(start)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line and column tracking, since positions are never used."""
        return end

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment regardless of its keyword, as browsers do."""
        return self.parse_bogus_comment(start, report)

    def _note_landmarks(
        self, element: Element, role: str, item_property: str | None
    ) -> None:
        """Mark main content and articles, and clear the boilerplate flag on their wrappers regardless of name."""
        wrapper = None
        if element.tag == "main" or role == "main":
            element.in_main, wrapper = True, element
        elif element.tag == "article" and self._open_tags["article"]:
            element.furniture = True
        elif (
            element.tag == "article"
            or role == "article"
            or item_property == "articleBody"
        ):
            element.article = element.article or element
        elif element.tag == "h1" and element.article is not None:
            wrapper = element.article.parent
        while wrapper is not None:
            wrapper.furniture, wrapper = False, wrapper.parent

    def _settle_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants, except from elements with an h1 and most of the page text."""
        char_offsets = list(
            accumulate((len(block.text) for block in self.blocks), initial=0)
        )
        h1_cumsum = list(
            accumulate((block.element.tag == "h1" for block in self.blocks), initial=0)
        )
        char_threshold = max(char_offsets[-1] / 2, _MIN_ARTICLE_CHARS)
        for element in self._elements[1:]:
            start = element.first_block
            end = element.end_block
            wraps_article = (
                h1_cumsum[end] > h1_cumsum[start]
                and char_offsets[end] - char_offsets[start] > char_threshold
            )
            element.furniture = element.parent.furniture or (
                element.furniture and not wraps_article
            )

    def _end_implied(self, tag: str) -> None:
        if (
            tag != "br"
            and self._containers[-1].tag == "p"
            and self._current.silent == self._containers[-1].silent
        ):
            self.handle_endtag("p")
        while tag in _IMPLIED_END_TAGS.get(self._containers[-1].tag, ()):
            self.handle_endtag(self._containers[-1].tag)

    def _close_current(self) -> str:
        element = self._current
        if element is self._containers[-1]:
            self._add_tag(f"</{element.label}>")
            self._containers.pop()
        element.end_block = len(self.blocks)
        self._open_tags[element.tag] -= 1
        self._current = element.parent
        return element.tag

    def _add_tag(self, token: str) -> None:
        if not self._current.silent:
            self._end_block()
            self.items.append(token)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_density = self._link_characters / (len(text) - text.count(" "))
                self.blocks.append(
                    Block(
                        len(self.blocks),
                        len(self.items),
                        text,
                        self._containers[-1],
                        link_density,
                    )
                )
                self.items.append(text)
            self._pieces, self._link_characters = [], 0
