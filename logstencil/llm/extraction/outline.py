"""Parse an HTML page into text blocks and the scored containers that hold them."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh64_intdigest

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("article div main section td".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_NON_TEXT_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_PROSE_TAGS = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
_LIST_TAGS = set("dl ol ul".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | _PROSE_TAGS
    | _LIST_TAGS
    | set(
        "address br caption center details fieldset figure hr summary table tbody th thead tr".split()
    )
)
# Open elements that each start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar
    social sponsor sponsored subscribe""".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as has-sidebar, tag-social or comments-open describe state or topic, not boilerplate.
_MODIFIER_KEYWORDS = set("category closed enabled has no open tag with without".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Text exclusion levels, weakest first. Some pages wrap all their content in a form or in a layout
# with a boilerplate name, so <article> overrides the form exclusion and <main> overrides both.
_UNCOVERED, _IN_FORM, _IN_FURNITURE, _UNSEEN = range(4)
_EXCLUSION_BY_TAG = {
    **dict.fromkeys(_BOILERPLATE_TAGS, _IN_FURNITURE),
    **dict.fromkeys(_NON_TEXT_TAGS, _UNSEEN),
    "form": _IN_FORM,
}

_LOOSE_TEXT_WEIGHT = 0.5
_WRAPPER_PENALTY = 0.25
_ARTICLE_BONUS = 1.5
_MIN_MENU_LINKS = 3


class Container(NamedTuple):
    """An element's block range (``start`` to ``stop``), DOM path hash and content score."""

    start: int
    stop: int
    path: int
    score: float


def parse_outline(html: str) -> tuple[list[str], list[Container]]:
    """Return the page's non-boilerplate text blocks and its containers in document order.

    A container is scored by its amount of non-link text. A fraction of its largest child's weight
    is subtracted so that the tightest wrapper wins. The score is boosted if the container is marked
    up as an article or holds the main heading.
    """
    parser = _OutlineParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    parser.close()
    return parser.blocks, sorted(parser.containers)


@dataclass(slots=True)
class _Element:
    """An open element with running totals for the content parsed inside it."""

    tag: str
    path: int
    start: int
    cover: int
    is_article: bool = False
    weight: float = 0.0
    largest_child: float = 0.0
    links: int = 0
    unnamed_children: int = 0


class _OutlineParser(HTMLParser):
    """HTML parser that tracks open block elements and inline elements whose text is excluded."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[str] = []
        self.containers: list[Container] = []
        self._open = [_Element("body", path=0, start=0, cover=_UNCOVERED)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._plain_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        exclusion = _EXCLUSION_BY_TAG.get(tag, _UNCOVERED)
        # Inside <pre>, a class such as "comment" is only used for syntax highlighting.
        if attrs and not self._open_tags["pre"]:
            exclusion = max(exclusion, _get_attribute_exclusion(attributes))
        if tag == "a":
            self._in_link = "href" in attributes
            self._open[-1].links += 1
        if tag in _BLOCK_TAGS:
            self._end_element("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        elif not (exclusion or self._open_tags[tag]):
            return
        parent = self._open[-1]
        parent.is_article |= tag == "h1" and len(self._open) > 1
        is_main = tag == "main" or attributes.get("role") == "main"
        override_level = (
            _IN_FURNITURE if is_main else _IN_FORM if tag == "article" else _UNCOVERED
        )
        exclusion = max(exclusion, parent.cover)
        self._open.append(
            _Element(
                tag,
                path=(
                    _extend_path(parent, tag, attributes)
                    if tag in _CONTAINER_TAGS
                    else parent.path
                ),
                start=len(self.blocks),
                cover=exclusion if exclusion > override_level else _UNCOVERED,
                is_article=is_main or tag == "article",
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        self._end_element(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].cover:
            self._text.append(data)
            if not self._in_link:
                self._plain_chars += len(data.strip(" \t\r\n|·•/,-"))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._open:
            self._pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(text)
            element = self._open[-1]
            element.weight += self._plain_chars * (
                1 if element.tag in _PROSE_TAGS else _LOOSE_TEXT_WEIGHT
            )
        self._text, self._plain_chars = [], 0

    def _end_element(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its open descendants."""
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            self._pop()

    def _pop(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        is_container = element.tag in _CONTAINER_TAGS or not self._open
        if (is_container or element.tag in _LIST_TAGS) and _is_menu(element):
            del self.blocks[element.start :]
            while self.containers and self.containers[-1].stop > element.start:
                self.containers.pop()
        if is_container:
            score = element.weight - _WRAPPER_PENALTY * element.largest_child
            score *= _ARTICLE_BONUS if element.is_article else 1
            self.containers.append(
                Container(element.start, len(self.blocks), element.path, score)
            )
        if self._open:
            parent = self._open[-1]
            parent.weight += element.weight
            parent.links += 0 if element.cover else element.links
            child_weight = element.weight if is_container else element.largest_child
            parent.largest_child = max(parent.largest_child, child_weight)


def _is_menu(element: _Element) -> bool:
    return element.links >= _MIN_MENU_LINKS and not element.weight


def _get_attribute_exclusion(attributes: dict[str, str]) -> int:
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return _UNSEEN
    names = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    token_sets = (
        {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
        for name in names.split()
    )
    is_boilerplate = any(
        tokens & _BOILERPLATE_KEYWORDS and not tokens & _MODIFIER_KEYWORDS
        for tokens in token_sets
    )
    return _IN_FURNITURE if is_boilerplate else _UNCOVERED


def _extend_path(parent: _Element, tag: str, attributes: dict[str, str]) -> int:
    """Extend the parent's path hash with the tag and its first class or id.

    Digits are stripped so that pages with the same layout share a path. ``div`` and ``td`` elements
    with no class or id are distinguished by position instead.
    """
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    selector = f"{tag}.{re.sub('[0-9]+', '', names[0])}" if names else tag
    if selector in ("div", "td"):
        parent.unnamed_children += 1
        selector = f"{tag}[{parent.unnamed_children}]"
    return xxh64_intdigest(selector.encode(), parent.path) >> 1
