"""Parse a web page into lines of text annotated with their markup context."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Tags grouped by their role in the HTML standard.
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header "
    "hgroup html main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = ("iframe", "noscript", "script", "style", "textarea", "title")
SKIPPED_TAGS = frozenset("audio button canvas object select svg template video".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Keywords that sites commonly use in class names and ids.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright discussion footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe toolbar topbar".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
LAYOUT_WORDS = frozenset("category has no tag with without".split())

UNDECLARED, NAMED_ARTICLE, MAIN_ELEMENT, ARTICLE_ELEMENT = range(4)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?-->|.*)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Truncate numeric character references: int() rejects thousands of digits, and eight digits are
# already outside the Unicode range.
_LONG_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    text: str
    container: int  # Id of the nearest enclosing non-prose block.
    shape: int  # Hash of the DOM path (tags and classes) from the root to that block.
    prose: bool  # Inside a paragraph, heading, list item or similar.
    furniture: bool  # Marked as boilerplate, such as a menu, advert or comment.
    article: int  # Strength of the article markup; UNDECLARED is the lowest level.
    link: bool  # Consists mostly of link text.
    structured: bool  # Inside a section or table, at any depth.


class _Element(NamedTuple):
    tag: str = ""
    container: int = 0
    shape: int = 0
    prose: bool = False
    furniture: bool = False
    article: int = UNDECLARED
    link: bool = False
    unread: bool = False
    article_header: bool = False
    in_article_tag: bool = False
    structured: bool = False


def parse_page_lines(html: str) -> list[Line]:
    """Return the visible text blocks in order, with entities decoded and whitespace collapsed.

    Accepts any input and runs in linear time. An unterminated tag or comment extends to the end
    of the page.
    """
    reader, pos = _LineReader(), 0
    while markup := _MARKUP.search(html, pos):
        reader.add_text(html[pos : markup.start()])
        (closing, tag, attributes), pos = markup.groups(""), markup.end()
        if closing:
            reader.end_tag(tag.lower())
        elif end_pattern := _RAW_TEXT_ENDS.get(tag := tag.lower()):
            pos = end_pattern.search(html, pos).start()
        elif tag and not (tag == "svg" and attributes.endswith("/")):
            reader.start_tag(tag, attributes)
    reader.add_text(html[pos:])
    reader.end_line()
    return reader.lines


class _LineReader:
    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element()]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._pieces: list[str] = []
        self._linked = self._seen = 0
        self._place = self._open[0]

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self.end_line()
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._close("p")
        if tag in ("a", "li", "dt", "dd", "td", "th"):
            self._close(tag, through_blocks=False)
        if tag in BLOCK_TAGS:
            self._block_depths.append(len(self._open))
        self._depths[tag].append(len(self._open))
        self._seen += 1
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        self._open.append(_make_child_element(self._open[-1], tag, attrs, self._seen))

    def end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self.end_line()
        self._close(tag, through_blocks=tag in BLOCK_TAGS or tag in SKIPPED_TAGS)

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.unread or not text:
            return
        if not (text := unescape(_LONG_REFERENCE.sub(r"&#\1", text))).isspace():
            if element.furniture != self._place.furniture:
                self.end_line()
            self._place = element
            self._linked += len(text.strip()) * element.link
        self._pieces.append(text)

    def end_line(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._place
            is_link = 2 * self._linked > len(text)
            is_boilerplate = element.furniture or element.article_header
            annotations = (
                element.prose,
                is_boilerplate,
                element.article,
                is_link,
                element.structured,
            )
            self.lines.append(
                Line(text, element.container, element.shape, *annotations)
            )
        self._pieces, self._linked = [], 0

    def _close(self, tag: str, through_blocks: bool = True) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        depths = self._depths[tag]
        if depths and (through_blocks or depths[-1] >= self._block_depths[-1]):
            depth = depths[-1]
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()
            while self._block_depths[-1] >= depth:
                self._block_depths.pop()


def _make_child_element(
    parent: _Element, tag: str, attrs: dict, element_id: int
) -> _Element:
    """Build an element from its parent's state and its own tag and attributes.

    A nested article is treated as a comment. The main element never inherits the boilerplate flag.
    """
    words = _id_and_class_words(attrs)
    role = attrs.get("role")
    article_level = (
        NAMED_ARTICLE
        if words & ARTICLE_WORDS and tag in ("div", "section")
        else UNDECLARED
    )
    if "main" in (tag, role):
        article_level = MAIN_ELEMENT
    if "article" in (tag, role) or attrs.get("itemprop") == "articleBody":
        article_level = ARTICLE_ELEMENT

    boilerplate_hints = (
        set() if tag in ("html", "body", "main") else words & BOILERPLATE_WORDS
    )
    boilerplate_hints |= {tag} & BOILERPLATE_TAGS | {role} & BOILERPLATE_ROLES
    if tag == "article" and parent.in_article_tag:
        boilerplate_hints.add("comment")
    # In an article's own header, the headline is content but the byline is boilerplate.
    is_article_header = (
        boilerplate_hints == {"header"} and parent.article >= MAIN_ELEMENT
    )
    is_hidden = "hidden" in attrs or "display:none" in (
        attrs.get("style") or ""
    ).replace(" ", "")
    is_container = tag in BLOCK_TAGS and tag not in PROSE_TAGS
    return _Element(
        tag,
        element_id if is_container else parent.container,
        (
            crc32(f"<{tag} {attrs.get('class')}".encode(), parent.shape)
            if is_container
            else parent.shape
        ),
        tag in PROSE_TAGS or (parent.prose and not is_container),
        (parent.furniture and article_level != MAIN_ELEMENT)
        or (bool(boilerplate_hints) and not is_article_header),
        max(parent.article, article_level),
        parent.link or (tag == "a" and "href" in attrs),
        parent.unread or tag in SKIPPED_TAGS or is_hidden,
        is_article_header or (parent.article_header and tag not in ("h1", "h2")),
        parent.in_article_tag or tag == "article",
        parent.structured or tag in ("section", "table"),
    )


def _id_and_class_words(attrs: dict) -> set[str]:
    """Split an element's id and classes into words, skipping modifiers such as ``has-sidebar``."""
    words: set[str] = set()
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        parts = {part.lower() for part in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if not parts & LAYOUT_WORDS:
            words |= parts
    return words
