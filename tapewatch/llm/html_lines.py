"""Parsing of HTML pages into lines: blocks of text annotated with their source markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# Block-level elements, which start a new line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Heading elements, a subset of the block-level elements.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can contain a whole article, rather than a single paragraph, list or section.
_CONTAINER_TAGS = frozenset("article body center div main td".split())
# Elements that may wrap an entire page.
_WRAPPER_TAGS = _CONTAINER_TAGS | {"form", "section", "table"}
# Void elements, and elements that are never rendered as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, and words in a class, id or role, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright footer header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "share sidebar social sponsor sponsored subscribe".split()
)
# Boilerplate that commonly contains a headline, and words that mark a header as part of an article.
_HEADER_WORDS = frozenset("banner header masthead".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Site navigation markers. A form that contains navigation is likely a page wrapper.
_MENU_WORDS = frozenset("menu nav navbar navigation".split())
# Prefixes of modifier names such as `has-sidebar`, which describe an element, not identify it.
_MODIFIERS = frozenset("category has no tag with without".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element with its inherited state, spanning lines `first` to `end` (exclusive).

    `block`, `container`, `article` and `form` are the nearest ancestor-or-self of each kind.
    `suspect` is the nearest one that is marked as boilerplate but might wrap the whole page, and
    `position` is the line and column of the start tag. `unshown` flags hidden content and
    `furniture` flags boilerplate.
    """

    tag: str
    classes: str | None = None
    parent: Element | None = None
    block: Element | None = None
    container: Element | None = None
    article: Element | None = None
    suspect: Element | None = None
    form: Element | None = None
    position: tuple[int, int] = (0, 0)
    unshown: bool = False
    furniture: bool = False
    menu: bool = False
    link: bool = False
    first: int = 0
    end: int = 0


class Line(NamedTuple):
    """A block's text, its link density, and counts of `tags` and `links` since the previous line."""

    text: str
    tags: int
    links: int
    link_share: float
    block: Element


def parse_html_lines(html: str) -> list[Line]:
    """Return a page's lines in order, decoding character references and collapsing whitespace."""
    lines = _read(html)
    wrappers = _wrappers(lines)
    return _read(html, wrappers) if wrappers else lines


def _read(html: str, wrappers: Collection[tuple[int, int]] = ()) -> list[Line]:
    parser = _LineParser(wrappers)
    parser.feed(html)
    parser.close()
    return parser.lines


def _count_prose_chars(line: Line) -> float:
    return (
        0.0
        if line.block.tag in HEADING_TAGS
        else len(line.text) * (1 - line.link_share)
    )


def _wrappers(lines: list[Line]) -> set[tuple[int, int]]:
    """Return the start positions of wrappers misclassified as boilerplate, e.g. a page-wide form.

    A wrapper contains a headline and more prose than the non-boilerplate content, which must have
    no headline or article. If no candidate has a headline, fall back to a form containing a menu.
    """
    content_lines = [line for line in lines if not line.block.furniture]
    if any(line.block.tag == "h1" or line.block.article for line in content_lines):
        return set()
    prefix_sums = list(accumulate(map(_count_prose_chars, lines), initial=0.0))

    def count_element_chars(element: Element) -> float:
        return prefix_sums[element.end] - prefix_sums[element.first]

    blocks = [line.block for line in lines if line.block.suspect]
    headline_candidates = [block.suspect for block in blocks if block.tag == "h1"]
    form_candidates = [
        block.form
        for block in blocks
        if block.form and block.menu and not block.form.menu
    ]
    wrapper = max(
        headline_candidates or form_candidates, key=count_element_chars, default=None
    )
    positions = set()
    if wrapper and count_element_chars(wrapper) > sum(
        map(_count_prose_chars, content_lines)
    ):
        while wrapper:
            positions.add(wrapper.position)
            wrapper = wrapper.parent.suspect
    return positions


def _extract_name_words(tag: str, attributes: dict[str, str | None]) -> set[str]:
    # Skip a heading's id, which is usually a slug of its text, such as `related-work`.
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    name_words: set[str] = set()
    for name in " ".join(attributes.get(key) or "" for key in keys).split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if words and words[0] not in _MODIFIERS:
            name_words.update(words)
    return name_words


class _LineParser(HTMLParser):
    """Converts parser events into lines, tracking open elements without building a DOM tree."""

    def __init__(self, wrappers: Collection[tuple[int, int]]):
        super().__init__(convert_charrefs=True)
        self._wrappers = wrappers
        self.lines: list[Line] = []
        self._root = self._current = Element("")
        self._root.block = self._root.container = self._root
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._after_break = False
        self._tags = self._links = self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and self._current.unshown == self._current.block.unshown:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
                self._close(self._current.block.tag)
        self._tags += 1
        self._links += tag == "a"
        if tag == "br":
            # A single <br> is whitespace within a block; two in a row separate paragraphs.
            if self._after_break:
                self._end_line()
            self._parts.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._current = self._child(tag, dict(attrs))
            self._open[tag] += 1

    def handle_endtag(self, tag):
        self._tags += 1
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data):
        element = self._current
        if not element.unshown and element.furniture == element.block.furniture:
            self._parts.append(data)
            self._after_break &= data.isspace()
            self._link_chars += len(data.strip()) if element.link else 0

    def parse_marked_section(self, i, report=1):
        """Parse `<![...>` as a comment, as browsers do, because the base class may raise on it."""
        return self.parse_bogus_comment(i)

    def close(self):
        super().close()
        while self._current is not self._root:
            self._close(self._current.tag)
        self._end_line()
        self._root.end = len(self.lines)

    def _furniture_marks(self, tag: str, attributes: dict[str, str | None]) -> set[str]:
        """Return the boilerplate markers of the element starting at the current position."""
        if tag in ("html", "body") or self.getpos() in self._wrappers:
            return set()
        if tag == "span" and (self._open["pre"] or self._open["code"]):
            # In a code block, a class such as `comment` is only syntax highlighting.
            return set()
        name_words = _extract_name_words(tag, attributes) if attributes else set()
        markers = name_words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
        if self._current.article or self._open["main"] or name_words & _ARTICLE_WORDS:
            # An article's header contains its headline, so it is not boilerplate.
            markers.discard("header")
        return markers

    def _child(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._current
        markers = self._furniture_marks(tag, attributes)
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        inherited = (
            parent,
            parent.block,
            parent.container,
            parent.article,
            parent.suspect,
        )
        child = Element(tag, attributes.get("class"), *inherited, first=len(self.lines))
        child.unshown = parent.unshown or tag in _IGNORED_TAGS or bool(hidden)
        child.furniture = tag != "main" and (parent.furniture or bool(markers))
        if markers and tag in _WRAPPER_TAGS and not markers & _HEADER_WORDS:
            child.suspect, child.position = child, self.getpos()
        child.form = child if tag == "form" and child.suspect is child else parent.form
        child.menu = parent.menu or bool(markers & _MENU_WORDS)
        child.link = parent.link or (tag == "a" and "href" in attributes)
        if tag in _BLOCK_TAGS and not parent.unshown:
            child.block = child
        if tag in _CONTAINER_TAGS:
            child.container = child
        if tag == "article":
            child.article = child
        return child

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        while True:
            element = self._current
            if element.block is element:
                self._end_line()
            element.end = len(self.lines)
            self._open[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if not self._parts:
            return
        text = " ".join("".join(self._parts).split())
        if text:
            link_share = min(self._link_chars / len(text), 1.0)
            self.lines.append(
                Line(text, self._tags, self._links, link_share, self._current.block)
            )
            self._tags = self._links = 0
        self._parts, self._link_chars = [], 0
