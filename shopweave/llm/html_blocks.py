"""Parse a web page into visible text blocks, annotated with metadata from the markup."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags by category.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_BLOCK_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Open elements that a start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disqus foot footer gdpr header login masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Modifier classes such as "has-sidebar" describe an element's content, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Everything between the tag name and the closing bracket. Only quoted values may contain ">".
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
# Unterminated markup matches to the end of the page, so no text is scanned twice.
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (?P<raw>script|style|textarea|title|iframe|noembed|noframes)(?=[\s/>]){_TAG_BODY_PATTERN}(?<!/)>
            .*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)      # an element that holds no tags
      | (?P<tag>/?[a-z][^\s/>]*+)(?P<attributes>{_TAG_BODY_PATTERN})>?
      | !--(?:-?>|.*?(?:--!?>|\Z))                      # a comment
      | [!?/][^>]*+>?                                   # a declaration
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Truncate to eight digits: that already exceeds the Unicode range, and Python refuses to
# parse integers with thousands of digits.
_DECIMAL_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Longer attributes, such as embedded images, are too rare and too large to cache.
_MAX_CACHED_TAG_CHARS = 256

PAGE, MAIN, ARTICLE = range(3)


class Block(NamedTuple):
    """A run of text between block-level tags.

    ``path`` is a hash of the tags and classes on its DOM path, and ``parent`` is the range of block
    indices within its element's parent. ``zone`` is ``PAGE``, ``MAIN`` or ``ARTICLE``.
    ``furniture`` flags structural boilerplate: blocks marked up as a menu, ad, comment or similar,
    and blocks with high link density outside an article.
    """

    number: int
    text: str
    path: int
    parent: range
    zone: int
    is_title: bool
    furniture: bool


class _StartTag(NamedTuple):
    """Element properties parsed from a start tag. ``hints`` are its boilerplate keywords."""

    hints: frozenset[str]
    unseen: bool
    is_link: bool
    is_main: bool
    is_article: bool
    path_step: bytes


@dataclass(slots=True)
class _BoilerplateCandidate:
    """Text statistics for a suspected boilerplate element, excluding nested candidates."""

    may_wrap_page: bool
    has_title: bool = False
    chars: int = 0


@dataclass(slots=True)
class _Element:
    tag: str
    path: int = 0
    zone: int = PAGE
    unseen: bool = False
    linked: bool = False
    mark: _BoilerplateCandidate | None = None
    # Stack index of the nearest block-level element, which may be this one.
    block: int = 0
    parent: _Element | None = None
    first_block: int = 0
    end_block: int | None = None


def parse_blocks(html: str | None) -> list[Block]:
    """Return a page's blocks in order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.read(html or "")
    page_chars = sum(len(text) for text, _, _ in parser.found)

    def is_confirmed_boilerplate(candidate: _BoilerplateCandidate | None) -> bool:
        # A form or "sidebar-layout" containing the title and most of the text is a page wrapper.
        return bool(candidate) and not (
            candidate.may_wrap_page
            and candidate.has_title
            and 2 * candidate.chars > page_chars
        )

    blocks = []
    for index, (text, linked_chars, element) in enumerate(parser.found):
        container = element.parent or element
        is_title = element.tag == "h1"
        parent = range(container.first_block, container.end_block or len(parser.found))
        is_menu = (
            element.zone != ARTICLE and not is_title and 2 * linked_chars > len(text)
        )
        is_boilerplate = is_menu or is_confirmed_boilerplate(element.mark)
        blocks.append(
            Block(
                index,
                text,
                element.path,
                parent,
                element.zone,
                is_title,
                is_boilerplate,
            )
        )
    return blocks


def _parse_start_tag(tag: str, attributes: str) -> _StartTag:
    attr_map = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    hints = {tag} & _BOILERPLATE_TAGS
    if tag not in ("html", "body", "main"):
        for key in attr_map.keys() & {"class", "id", "role"}:
            words = _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", attr_map[key])
            )
            hints |= _BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
    is_hidden = "hidden" in attr_map or bool(
        _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
    )
    return _StartTag(
        frozenset(hints),
        unseen=is_hidden or tag in _HIDDEN_TAGS,
        is_link=tag == "a" and "href" in attr_map,
        is_main=tag == "main" or attr_map.get("role") == "main",
        is_article=tag == "article" or attr_map.get("itemprop") == "articleBody",
        path_step=f"{tag}.{attr_map.get('class')}".encode(),
    )


_parse_start_tag_cached = lru_cache(maxsize=16384)(_parse_start_tag)


class _BlockParser:
    def __init__(self) -> None:
        self.found: list[tuple[str, int, _Element]] = []
        self.stack = [_Element("")]
        self.open_tags: defaultdict[str, int] = defaultdict(int)
        self.pieces: list[str] = []
        self.linked_chars = 0

    def read(self, html: str) -> None:
        """Parse a page's tags and text in document order."""
        parts = _MARKUP_PATTERN.split(
            _DECIMAL_CHARREF_PATTERN.sub(r"&#\1", html) if "#" in html else html
        )
        self.add_text(parts[0])
        for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
            if tag:
                tag = tag.lower()
                if tag[0] == "/":
                    self.close(tag[1:])
                else:
                    self.open(tag, attributes)
                    if attributes.endswith(('"/', "'/", " /")) or attributes == "/":
                        self.close(tag)
            if text:
                self.add_text(text)
        self.end_block()

    def open(self, tag: str, attributes: str) -> None:
        stack, is_block = self.stack, tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := stack[stack[-1].block].tag
            ) == "p" or open_tag in tags_to_close:
                self.close(open_tag)
        if tag in _VOID_TAGS:
            if tag == "br":
                self.add_text(" ")
            return

        parse_tag = (
            _parse_start_tag_cached
            if len(attributes) <= _MAX_CACHED_TAG_CHARS
            else _parse_start_tag
        )
        hints, is_hidden, is_link, is_main, is_article, path_step = parse_tag(
            tag, attributes
        )
        parent = stack[-1]
        if hints and parent.zone == ARTICLE:
            hints -= {"header"}
        # Exempt code blocks: syntax highlighters emit spans with the class "comment".
        if hints and not (is_block or self.open_tags["pre"] or self.open_tags["code"]):
            is_hidden = True
        is_hidden = parent.unseen or is_hidden
        in_link = parent.linked or is_link
        element = _Element(
            tag, parent.path, parent.zone, is_hidden, in_link, parent.mark, parent.block
        )
        if is_block:
            element.block, element.parent = len(stack), stack[parent.block]
            element.first_block = len(self.found)
            element.path = zlib.crc32(path_step, parent.path)
            if hints:
                element.mark = _BoilerplateCandidate(
                    may_wrap_page=tag == "form" or tag not in _BOILERPLATE_TAGS
                )
            elif is_main:
                element.zone, element.mark = max(parent.zone, MAIN), None
            if is_article:
                element.zone = ARTICLE
        stack.append(element)
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        stack, open_tags = self.stack, self.open_tags
        while open_tags[tag]:
            if self.pieces and stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed = stack.pop()
            closed.end_block = len(self.found)
            open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    def add_text(self, text: str) -> None:
        element = self.stack[-1]
        if not element.unseen:
            self.pieces.append(unescape(text) if "&" in text else text)
            if element.linked:
                self.linked_chars += len(self.pieces[-1].strip())

    def end_block(self) -> None:
        if not self.pieces:
            return
        text = "".join(self.pieces).strip()
        # Most text needs no normalization. The space is the only printable whitespace character.
        if not text.isprintable() or "  " in text:
            text = " ".join(text.split())
        if text:
            element = self.stack[self.stack[-1].block]
            self.found.append((text, self.linked_chars, element))
            if element.mark:
                element.mark.chars += len(text)
                element.mark.has_title |= element.tag == "h1"
        self.pieces, self.linked_chars = [], 0
