"""Parse malformed HTML into visible text blocks, each linked to its element in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object option select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_PROSE_TAGS = set(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_STRUCTURAL_TAGS = set(
    "caption header hgroup section table tbody td tfoot th thead tr".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies reply share sidebar"
    " social sponsor sponsored subscribe widget".split()
)
_HEADER_WORDS = {"header", "masthead"}
# Class name prefixes that describe a state or topic rather than the element's purpose.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
        |[!?][^>]*>?
        |(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """An HTML element whose ``path`` hashes the tags and class words from the root down to it.

    ``holder`` is the nearest ancestor or self that is not a prose tag (paragraph, list, etc.).
    ``frame`` also skips tables and sections. ``article`` is the nearest article or main element.
    ``header`` flags elements in a header outside those, where only a headline can be content.
    """

    def __init__(
        self, tag: str, parent: Element | None, words: frozenset = frozenset()
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.named = bool(words)
        self.path = hash((parent and parent.path, tag, words))
        self.holder = parent.holder if tag in _PROSE_TAGS else self
        self.frame = (
            parent.frame if tag in _PROSE_TAGS or tag in _STRUCTURAL_TAGS else self
        )
        self.article = self if tag in ("article", "main") else parent and parent.article
        self.header = not self.article and (
            tag == "header" or not words.isdisjoint(_HEADER_WORDS)
        )
        self.unseen = tag in _NON_TEXT_TAGS or bool(parent and parent.unseen)
        self.furniture = tag in _BOILERPLATE_TAGS or not words.isdisjoint(
            _BOILERPLATE_WORDS
        )
        self.landmarks = {tag} & {"article", "h1", "main"}
        self.plain = 0


class Block(NamedTuple):
    """A run of text between element boundaries. ``plain`` is its non-link text length."""

    text: str
    plain: int
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return the text blocks in document order, excluding hidden and boilerplate blocks.

    Decodes character references, collapses whitespace and tolerates missing or unmatched end tags.
    """
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.end(markup["tag"].lower())
        elif markup["tag"]:
            parser.start(markup["tag"].lower(), markup["rest"])
    parser.add_text(html[position:])
    parser.end_block()
    _propagate_boilerplate_flags(parser.elements)
    return [block for block in parser.blocks if not block.element.furniture]


class _BlockParser:
    def __init__(self) -> None:
        self.elements = [Element("body", None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._parts: list[str] = []
        self._in_link, self._linked = False, 0

    def add_text(self, text: str) -> None:
        if not self._current.unseen:
            self._parts.append(unescape(text))
            if self._in_link:
                self._linked += len(" ".join(self._parts[-1].split()))

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in ("html", "head", "body"):
            return
        words, hidden = (
            _parse_attributes(raw_attrs) if raw_attrs else (frozenset(), False)
        )
        if tag == "br":
            self._parts.append(" ")
        elif tag in _INLINE_TAGS or tag in _NON_TEXT_TAGS:
            self._in_link |= tag == "a" and "href" in raw_attrs.lower()
            hidden |= not self._open["pre"] and not words.isdisjoint(_BOILERPLATE_WORDS)
            if (
                hidden or tag in _NON_TEXT_TAGS or self._current.unseen
            ) and not raw_attrs.endswith("/"):
                self._push(tag, words, hidden)
        else:
            self.end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
            self._push(tag, words, hidden)

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open[tag]:
            if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
                self.end_block()
                self._in_link = False
            while self._pop() != tag:
                pass

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            non_link_length = max(0, len(text) - self._linked)
            self.blocks.append(Block(text, non_link_length, self._current))
            self._current.plain += non_link_length
        self._parts, self._linked = [], 0

    def _push(self, tag: str, words: frozenset, hidden: bool) -> None:
        if tag not in _VOID_TAGS:
            self._current = Element(tag, self._current, words)
            self._current.unseen |= hidden
            self.elements.append(self._current)
            self._open[tag] += 1

    def _pop(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open[tag] -= 1
        return tag


def _parse_attributes(raw_attrs: str) -> tuple[frozenset, bool]:
    """Return the words in an element's class, id and role, and whether it is hidden."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    semantic_names = " ".join(
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    )
    hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    css_hidden = bool(_HIDING_STYLE.search(attrs.get("style", "")))
    return (
        frozenset(map(str.lower, _NAME_PART.findall(semantic_names))),
        hidden or css_hidden,
    )


def _propagate_boilerplate_flags(elements: list[Element]) -> None:
    """Propagate boilerplate and header flags to descendants, exempting article wrappers."""
    root = elements[0]
    for element in reversed(elements[1:]):
        element.parent.plain += element.plain
        element.parent.landmarks |= element.landmarks
    for element in elements[1:]:
        landmarks = element.landmarks
        has_most_text = 2 * element.plain > root.plain
        is_wrapper = "main" in landmarks or (
            "h1" in landmarks and ("article" in landmarks or has_most_text)
        )
        is_wrapper |= element.tag == "form" and element.plain == root.plain
        is_wrapper &= element.tag != "header" or landmarks != {"h1"}
        is_boilerplate = element.furniture or (
            element.header and element.parent is root
        )
        element.furniture = element.parent.furniture or (
            is_boilerplate and not is_wrapper
        )
        element.header = element.parent.header or (element.header and not is_wrapper)
