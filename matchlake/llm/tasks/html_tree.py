"""Parse an HTML page into text blocks, with a subtree hash for each element that contains any.

Real-world pages have unclosed elements, duplicate end tags and unbounded nesting, so tags are
matched leniently, without recursion and in linear time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Tags grouped by their effect on text extraction: block tags start a new text block, void tags have
# no end tag, raw text tags contain no markup, and non-content tags contain no readable text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and class or id tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Modifier classes such as "has-sidebar" describe an element's context or topic, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:(?:has|with|no|tag|category)[-_]\S*|comments-(?:open|closed))"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python refuses to parse integers with thousands of digits, so long character references are
# truncated to eight digits, which is still outside the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{8})\d*")


@dataclass
class Element:
    """An HTML element covering the text blocks in the half-open range ``[first, end)``."""

    tag: str
    first: int
    end: int = 0
    digest: int = 0
    # Boilerplate flags: ``is_furniture`` if declared by the tag or role, ``is_hinted`` if only
    # suggested, such as by the class or id.
    is_furniture: bool = False
    is_hinted: bool = False
    is_main: bool = False
    in_main: bool = False
    in_link: bool = False
    is_silent: bool = False
    # Stack depth of the nearest block-level element, which may be this one.
    block_depth: int = 0
    content: list[str] = field(default_factory=list)


class Page(NamedTuple):
    """Text blocks in document order, their link character counts, and elements in post-order."""

    blocks: list[str]
    link_chars: list[int]
    elements: list[Element]


def parse(html: str) -> Page:
    builder, pos = _PageBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        builder.add_text(html[pos : match.start()])
        pos, (slash, tag, raw_attrs) = match.end(), match.groups("")
        tag = tag.lower()
        if slash and tag != "br":
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS and not raw_attrs.endswith("/"):
            end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                html, pos
            )
            pos = end_match.start() if end_match else len(html)
        elif tag not in ("", "html", "head", "body"):
            builder.open(tag, raw_attrs)
    builder.add_text(html[pos:])
    return builder.finish()


def hash_parts(parts: list[str]) -> int:
    """Return a signed 64-bit hash of the newline-joined parts."""
    return xxh64_intdigest("\n".join(parts).encode()) - (1 << 63)


class _PageBuilder:
    def __init__(self) -> None:
        self._page = Page([], [], [])
        self._stack = [Element("", 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_silent:
            text = unescape(
                _LONG_CHAR_REF_PATTERN.sub(r"&#\1", text) if "&#" in text else text
            )
            self._text.append(text)
            self._link_chars += self._stack[-1].in_link * len(text.strip())

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                self._stack[depth := self._stack[-1].block_depth].tag in tags_to_close
            ):
                self._close_from(depth)
        elif tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not raw_attrs.endswith(('"/', " /"))
        ):
            self._depths[tag].append(len(self._stack))
            self._stack.append(self._element(tag, raw_attrs))

    def close(self, tag: str) -> None:
        """Handle an end tag. Formatting tags such as ``</b>`` do not close nested blocks."""
        if depths := self._depths.get(tag):
            is_outside_block = depths[-1] < self._stack[-1].block_depth
            element = self._stack[depths[-1]]
            if (
                tag in _BLOCK_TAGS
                or element.is_silent
                or element.in_link
                or not is_outside_block
            ):
                self._close_from(depths[-1])

    def finish(self) -> Page:
        self._close_from(1)
        self._end_block()
        return self._page

    def _element(self, tag: str, raw_attrs: str) -> Element:
        parent = self._stack[-1]
        is_block = tag in _BLOCK_TAGS
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        tokens = _tokenize_class_and_id(tag, attrs)
        role = attrs.get("role")
        is_main = tag in ("article", "main") or role in ("article", "main")
        # Only site-level headers are boilerplate; an article's own header contains its title.
        is_site_level = not parent.in_main and tokens.isdisjoint(_ARTICLE_WORDS)
        is_boilerplate = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        is_boilerplate |= tag == "header" and is_site_level
        has_boilerplate_hint = tag == "form" or not tokens.isdisjoint(
            _BOILERPLATE_WORDS
        )
        has_boilerplate_hint |= "header" in tokens and is_site_level
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        # Syntax highlighters use classes such as "comment", which are not boilerplate in code.
        is_code = bool(self._depths["pre"] or self._depths["code"])
        is_inline_boilerplate = (
            (is_boilerplate or has_boilerplate_hint) and not is_block and not is_code
        )
        return Element(
            tag,
            len(self._page.blocks),
            is_furniture=is_boilerplate,
            is_hinted=has_boilerplate_hint,
            is_main=is_main,
            in_main=is_main or parent.in_main,
            in_link=tag == "a" and "href" in attrs or parent.in_link,
            is_silent=parent.is_silent
            or tag in _NON_CONTENT_TAGS
            or is_hidden
            or is_inline_boilerplate,
            block_depth=len(self._stack) if is_block else parent.block_depth,
        )

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            element = self._stack.pop()
            self._depths[element.tag].pop()
            if element.content or element.is_main and not element.is_silent:
                element.end = len(self._page.blocks)
                element.digest = hash_parts([element.tag, *element.content])
                self._page.elements.append(element)
                self._nearest_block().content.append(str(element.digest))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self._page.blocks.append(text)
            self._page.link_chars.append(min(self._link_chars, len(text)))
            self._nearest_block().content.append(text)
        self._text, self._link_chars = [], 0

    def _nearest_block(self) -> Element:
        return self._stack[self._stack[-1].block_depth]


def _tokenize_class_and_id(tag: str, attrs: dict[str, str]) -> set[str]:
    """Return lowercase class and id tokens, skipping heading ids, which only repeat the text."""
    element_id = (
        "" if tag in ("h1", "h2", "h3", "h4", "h5", "h6") else attrs.get("id", "")
    )
    names = _MODIFIER_CLASS_PATTERN.sub("", f"{attrs.get('class', '')} {element_id}")
    return {token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}
