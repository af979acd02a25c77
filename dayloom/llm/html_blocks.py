"""Lenient HTML parser that splits a page into text blocks annotated with their DOM context."""

import re
from html import unescape
from typing import NamedTuple

# Tag names grouped by their effect on text extraction, and attribute keywords that identify an
# element as boilerplate or content.
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = "script|style|title|noscript|template|textarea|iframe"
_CONTROL_TAGS = set("audio button canvas datalist object select svg video".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion disqus foot footer gdpr legal login masthead "
    "menu menubar modal nav navbar navigation newsletter notice pager pagination paywall popup "
    "promo recommended related replies reply respond search share sharing side sidebar signup "
    "social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())
_INSET_TAGS = set("blockquote dl figure ol ul".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"th": ("td", "th"), "tr": ("td", "th", "tr")}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))|({_INVISIBLE_TAGS})(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)|[!?][^>]*+>?"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL,
)
_SEMANTIC_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_LAYOUT_NAME = re.compile(r"\b(?:has|with|no|category|tag)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])|display\s*:\s*none""",
    re.IGNORECASE,
)
# Python rejects int conversion of thousands of digits, so numeric references are truncated first.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A run of text between block-level tags."""

    text: str
    link_chars: int
    tag: str
    parent: int
    grandparent: int
    is_inset: bool
    chrome: int
    in_content: int
    article: int


class _Element(NamedTuple):
    name: str
    # The innermost block-level tag, and the IDs of that element, its parent and its grandparent.
    block: str = "body"
    lineage: tuple[int, int, int] = (0, 0, 0)
    is_inset: bool = False
    chrome: int = 0
    in_content: int = 0
    article: int = 0
    in_link: bool = False
    hidden: bool = False


def extract_text_blocks(html: str) -> list[Block]:
    """Return visible text blocks in document order, with entities decoded and whitespace collapsed.

    `chrome` is the number of enclosing elements marked as boilerplate (menus, ads, comments,
    etc.). `in_content` is 1 inside an element marked as content and 2 inside an article element,
    in which case `article` holds that element's ID.
    """
    parser = _ParserState()
    parts = _MARKUP.split(html)
    parser.add_text(parts[0])
    for element_id, (closing_slash, tag, attributes, text) in enumerate(
        zip(parts[2::5], parts[3::5], parts[4::5], parts[5::5]), 1
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes, element_id)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _ParserState:
    """Tracks the stack of open elements and buffers the current block's text."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack, self._open = [_Element("")], {}
        self._texts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str, element_id: int) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self.close("p")
            while self._stack[-1].block in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._stack[-1].block)
        elif tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS and not (
            tag in _CONTROL_TAGS and attributes.endswith("/")
        ):
            self._stack.append(
                _create_child_element(self._stack[-1], tag, attributes, element_id)
            )
            self._open[tag] = self._open.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        open_count = self._open.get(tag)
        while open_count and self._open[tag] == open_count:
            if self._stack[-1].name in _BLOCK_TAGS:
                self.end_block()
            self._open[self._stack.pop().name] -= 1

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.hidden:
            text = (
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            self._texts.append(text)
            self._link_chars += len(text.strip()) if element.in_link else 0

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            _, tag, lineage, *markup_fields, _, _ = self._stack[-1]
            self.blocks.append(
                Block(text, self._link_chars, tag, *lineage[1:], *markup_fields)
            )
        self._texts, self._link_chars = [], 0


def _create_child_element(
    parent: _Element, tag: str, attributes: str, element_id: int
) -> _Element:
    (
        _,
        block_tag,
        lineage,
        is_inset,
        boilerplate_depth,
        content_level,
        article_id,
        in_link,
        hidden,
    ) = parent
    if tag in ("html", "body"):
        attributes = ""
    hidden = (
        hidden
        or tag in _CONTROL_TAGS
        or bool(attributes and _HIDDEN.search(attributes))
    )
    if tag in _BLOCK_TAGS:
        words = _extract_attribute_words(attributes) if attributes else set()
        if tag == "header" or "header" in words:
            is_boilerplate = not content_level and not words & _CONTENT_WORDS
        else:
            is_boilerplate = tag in _BOILERPLATE_TAGS
        boilerplate_depth += is_boilerplate or not words.isdisjoint(_BOILERPLATE_WORDS)
        is_content = tag == "main" or not words.isdisjoint(_CONTENT_WORDS)
        content_level = max(content_level, 2 if tag == "article" else int(is_content))
        article_id = element_id if tag == "article" else article_id
        block_tag, lineage, is_inset = (
            tag,
            (element_id, *lineage[:2]),
            block_tag in _INSET_TAGS,
        )
    in_link = in_link or (tag == "a" and "href" in attributes.lower())
    return _Element(
        tag,
        block_tag,
        lineage,
        is_inset,
        boilerplate_depth,
        content_level,
        article_id,
        in_link,
        hidden,
    )


def _extract_attribute_words(attributes: str) -> set[str]:
    """Return the words in an element's class, id and role, ignoring names like `has-sidebar`."""
    names = _LAYOUT_NAME.sub("", " ".join(_SEMANTIC_ATTRIBUTE.findall(attributes)))
    return {word.lower() for word in _NAME_WORD.findall(names)}
