"""Parse an HTML page into a flat list of visible text blocks."""

import html
import itertools
import re
from collections import Counter
from typing import NamedTuple

# Page zones, inferred from a block's enclosing elements. FURNITURE marks boilerplate.
UNMARKED = "unmarked"
MAIN = "main"
FURNITURE = "furniture"

# HTML tags grouped by parsing behavior.
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Keywords in tag names, roles, classes and ids that indicate a zone.
_ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
_MAIN_WORDS = _ARTICLE_WORDS | {"content", "main"}
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sidebar social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Classes such as "has-sidebar" or "tag-menu" describe an element's contents, not its role.
_MODIFIER_PREFIX = re.compile(r"\b(?:has|with|no|and|tag|category)[-_]")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
# Prefixes and suffixes around the keyword in names such as "sitefooter" or "commentlist".
_AFFIXES = re.compile(
    "^(?:left|main|page|reader|right|site|sub|top|user)"
    "|(?:area|bar|block|box|container|links|list|section|wrap|wrapper)$"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    text: str
    zone: str
    heading: bool
    words: int
    link_words: int


class _Element(NamedTuple):
    name: str = ""
    zone: str = UNMARKED
    heading: bool = False
    linked: bool = False
    unseen: bool = False
    # 1-based index of the innermost enclosing article, in document order.
    article: int = 0
    in_form: bool = False


def split_blocks(page: str) -> list[Block]:
    """Return the page's blocks in order, with HTML entities decoded and whitespace collapsed.

    Every non-inline tag ends a block. Unclosed and unmatched tags are tolerated.

    A layout class such as "sidebar-right", or an unclosed ad element, causes a nested article to be
    classified as boilerplate. If the page has no other main zone, an article with a headline is
    reclassified as main content, provided that it has more prose than the rest of the page.
    """
    parsed = _flatten(page)
    if parsed.buried_article and all(block.zone != MAIN for block in parsed.blocks):
        reparsed_blocks = _flatten(page, parsed.buried_article).blocks
        if _count_prose_words(reparsed_blocks) > 2 * _count_prose_words(parsed.blocks):
            return reparsed_blocks
    return parsed.blocks


def _count_prose_words(blocks: list[Block]) -> int:
    return sum(
        block.words - block.link_words for block in blocks if block.zone != FURNITURE
    )


def _flatten(page: str, main_article: int = 0) -> "_Flattener":
    flattener, position = _Flattener(main_article), 0
    while markup := _MARKUP.search(page, position):
        flattener.text(page[position : markup.start()])
        position = markup.end()
        closing_slash, tag, raw_attrs = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            flattener.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            position = _RAW_TEXT_ENDS[tag].search(page, position).start()
        else:
            flattener.open(tag, raw_attrs)
    flattener.text(page[position:])
    flattener.end_block()
    return flattener


class _Flattener:
    def __init__(self, main_article: int):
        self.blocks = []
        self._stack = [_Element()]
        self._open = Counter()
        self.buried_article = 0
        self._main_article = main_article
        self._articles = 0
        self._parts = []
        self._link_words = 0
        self._holder = None

    def text(self, text: str) -> None:
        element = self._stack[-1]
        if not text or element.unseen:
            return
        if "&" in text:
            text = html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
        self._parts.append(text)
        if self._holder is None and text.strip():
            self._holder = element
        if element.linked:
            self._link_words += len(text.split())

    def open(self, tag: str, raw_attrs: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._stack[-1].unseen
        ):
            self.end_block()
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].name == tag:
            self.close(tag)
        if tag in _VOID_TAGS or tag in _NON_TEXT_TAGS and raw_attrs.endswith("/"):
            return
        if self._open["p"] and tag not in _INLINE_TAGS and not self._inside_unseen(tag):
            self.close("p")
        element = _create_child_element(self._stack[-1], tag, raw_attrs)
        if tag == "article":
            self._articles += 1
            zone = MAIN if self._articles == self._main_article else element.zone
            element = element._replace(article=self._articles, zone=zone)
        elif tag == "h1" and element.zone == FURNITURE and not self._open["aside"]:
            self.buried_article = self.buried_article or element.article
        self._stack.append(element)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _RAW_TEXT_TAGS
            and not self._stack[-1].unseen
        ):
            self.end_block()
        while self._open[tag]:
            closed_tag = self._stack.pop().name
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if container := self._holder:
            words = "".join(self._parts).split()
            counts = len(words), min(self._link_words, len(words))
            zone = FURNITURE if container.in_form else container.zone
            self.blocks.append(Block(" ".join(words), zone, container.heading, *counts))
        self._parts, self._link_words, self._holder = [], 0, None

    def _inside_unseen(self, tag: str) -> bool:
        in_non_text = self._stack[-1].unseen and any(
            self._open[outer] for outer in _NON_TEXT_TAGS
        )
        return in_non_text or tag in _NON_TEXT_TAGS


def _create_child_element(parent: _Element, tag: str, raw_attrs: str) -> _Element:
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(raw_attrs)
    }
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    return _Element(
        tag,
        _classify_zone(parent, tag, attrs),
        parent.heading or tag in _HEADING_TAGS,
        parent.linked or tag == "a" and "href" in attrs,
        parent.unseen or is_hidden or tag in _NON_TEXT_TAGS,
        parent.article,
        # Some sites wrap the whole page in one form.
        tag == "form" or parent.in_form and tag not in ("article", "main"),
    )


def _classify_zone(parent: _Element, tag: str, attrs: dict[str, str]) -> str:
    if tag in _INLINE_TAGS or tag in ("html", "body"):
        return parent.zone
    if tag == "main" or attrs.get("role", "").lower() == "main":
        return MAIN
    words = {tag}
    if attrs:
        # Ignore a heading's id, which is usually generated from its text.
        keys = (
            ("class", "role")
            if tag in _HEADING_TAGS
            else ("class", "role", "id", "itemprop")
        )
        for label in " ".join(attrs.get(key, "") for key in keys).split():
            words |= _tokenize_label(label)
    # An article's own header contains its headline, so it is not boilerplate.
    is_page_header = "header" in words and not (
        parent.article or words & _ARTICLE_WORDS
    )
    if parent.zone == FURNITURE or is_page_header or words & _BOILERPLATE_WORDS:
        return FURNITURE
    return MAIN if words & _MAIN_WORDS else parent.zone


def _tokenize_label(label: str) -> set[str]:
    """Extract keywords from a class, role or id such as "cookieBanner", "side_bar" or "topnav"."""
    label = _CAMEL_CASE_BOUNDARY.sub("-", label).lower()
    if _MODIFIER_PREFIX.search(label):
        return set()
    words = re.findall("[a-z]+", label)
    stems = (_AFFIXES.sub("", word) for word in words)
    return {*words, *stems, *map("".join, itertools.pairwise(words))}
