"""Splits HTML into text blocks and annotates each with context from its enclosing elements.

Like a browser, the parser tolerates malformed HTML: unclosed elements, unmatched end tags and pages
truncated in the middle of a tag. It runs in linear time in the page size.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import count
from typing import NamedTuple

# How strongly the markup signals that an element contains main content, from weakest to strongest.
UNMARKED, NAMED_AS_CONTENT, IN_MAIN, IN_ARTICLE = range(4)

_MARKUP_PATTERN = re.compile(
    r"""
    <!(?=--).*?(?:--!?>|\Z)
    | <(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)
      (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[!?/][^>]*>?
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML element categories.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer header label menu nav object select svg template
    video""".split()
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

# Keywords in class, id and role attributes that indicate boilerplate or main content.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's purpose.
_MODIFIER_NAMES = frozenset("category has no tag with without".split())


class ElementContext(NamedTuple):
    """Context that text inherits from its enclosing elements.

    An article under a boilerplate-like name such as "content-sidebar-wrap" may be a teaser or the
    main content. ``doubtful_article`` is the element id of such an article, or 0 for any other text.
    """

    mark: int = UNMARKED
    doubtful_article: int = 0
    in_furniture: bool = False
    in_named_furniture: bool = False
    in_form: bool = False
    is_heading: bool = False
    is_link: bool = False

    @property
    def is_furniture(self) -> bool:
        """Whether the text is inside boilerplate such as a menu, ad or form."""
        return self.in_furniture or self.in_named_furniture or self.in_form


class SiblingGroup(NamedTuple):
    """Grouping key for sibling blocks: their parent's element id, and their own tag and classes."""

    parent: int = 0
    tag: str = ""
    classes: str = ""


class Block(NamedTuple):
    """A paragraph-level text block with normalized whitespace and its link character count."""

    text: str
    link_chars: int
    setting: ElementContext
    series: SiblingGroup


def split_blocks(page: str) -> list[Block]:
    """Return a page's non-empty blocks in order, stripped of scripts, styles, comments and tags."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > position:
            parser.text(page[position : markup.start()])
        position = markup.end()
        if markup["slash"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.text(page[position:])
    parser.end_block()
    return parser.blocks


def _derive_context(
    tag: str, attributes: dict[str, str], element_id: int, parent: ElementContext
) -> ElementContext:
    names = set()
    if attributes and tag not in ("html", "body", "main"):
        for token in " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        ).split():
            parts = {part.lower() for part in _NAME_PART_PATTERN.findall(token)}
            if parts.isdisjoint(_MODIFIER_NAMES):
                names |= parts

    is_main = tag == "main" or attributes.get("role") == "main"
    named_mark = (
        NAMED_AS_CONTENT if tag in _BLOCK_TAGS and names & _CONTENT_NAMES else UNMARKED
    )
    mark = IN_ARTICLE if tag == "article" else IN_MAIN if is_main else named_mark
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    # Skip headings: their ids are usually slugs of the heading text and can contain any word.
    has_boilerplate_name = tag not in _HEADING_TAGS and names & _BOILERPLATE_NAMES
    in_named_boilerplate = bool(has_boilerplate_name) or (
        parent.in_named_furniture and not is_main
    )
    return ElementContext(
        max(mark, parent.mark),
        (
            element_id
            if in_named_boilerplate and tag == "article"
            else 0 if is_main else parent.doubtful_article
        ),
        bool(tag in _BOILERPLATE_TAGS or is_hidden)
        or (parent.in_furniture and not is_main),
        in_named_boilerplate and tag != "article",
        # Some sites wrap the whole page in a form.
        tag == "form" or (parent.in_form and mark < IN_MAIN),
        parent.is_heading or tag in _HEADING_TAGS,
        parent.is_link or (tag == "a" and "href" in attributes),
    )


class _Element(NamedTuple):
    """An open element. ``number`` and ``series`` come from the nearest block-level element."""

    tag: str = ""
    setting: ElementContext = ElementContext()
    number: int = 0
    series: SiblingGroup = SiblingGroup()


class _BlockParser:
    """Tracks the stack of open elements and collects the text between block boundaries."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._numbers = count(1)
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def text(self, raw_text: str) -> None:
        text = html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", raw_text))
        self._parts.append(text)
        if self._open[-1].setting.is_link:
            self._link_chars += len(" ".join(text.split()))

    def open(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while self._open[-1].series.tag in tags_to_close:
                self.close(self._open[-1].series.tag)
        elif tag == "a":
            self.close("a")
        elif tag == "br":
            self._parts.append(" ")
        if (
            tag in _VOID_TAGS
            or raw_attrs == "/"
            or raw_attrs.endswith((" /", '"/', "'/"))
        ):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        _, parent_context, element_id, group = self._open[-1]
        if is_block:
            element_id, group = next(self._numbers), SiblingGroup(
                element_id, tag, attributes.get("class", "")
            )
        context = _derive_context(tag, attributes, element_id, parent_context)
        if context.is_furniture != parent_context.is_furniture:
            self.end_block()
        self._open.append(_Element(tag, context, element_id, group))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, context, *_ = self._open[-1]
            if (
                closed_tag in _BLOCK_TAGS
                or context.is_furniture != self._open[-2].setting.is_furniture
            ):
                self.end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            _, context, _, group = self._open[-1]
            self.blocks.append(Block(text, self._link_chars, context, group))
        self._parts, self._link_chars = [], 0
