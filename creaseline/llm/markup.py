"""Parse HTML into text blocks, each annotated with its role and container."""

import html
import re
import zlib
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple

# Inline elements do not end a text block; void elements have no end tag.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements implicitly closed by a sibling with the same tag, and elements that only wrap the page.
OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
WRAPPER_TAGS = frozenset("body head html".split())
# Prose elements, which inherit their parent's container.
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td "
    "th thead tr ul".split()
)
# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sharing sidebar "
    "social sponsor sponsored subscribe widget".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\1\b[^>]*+>?|\Z)
    |(/?[a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
HINT_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*|'[^']*|\S+)""", re.IGNORECASE
)
# Class names such as "has-sidebar" or "tag-cookies" describe the page and not the element.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:has|with|without|no|tag|category)-\S+"
)
HIDDEN_PATTERN = re.compile(r"\shidden(?:[\s=]|$)|display\s*:\s*none", re.IGNORECASE)
WORD_START_PATTERN = re.compile(r"(?<![&#\w])\w")
NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class BlockRole(IntEnum):
    """The role of a text block, inferred from markup. ``FURNITURE`` denotes boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Element(NamedTuple):
    """An open HTML element. ``place`` is a hash of the DOM path to the nearest container."""

    tag: str
    role: BlockRole
    place: int


def extract_text_blocks(page_html: str) -> list[tuple[str, BlockRole, int]]:
    """Return the text, role and container hash of each non-empty block, in document order.

    Scripts, styles and comments are removed, character references are decoded, and whitespace is
    collapsed. An unmarked block containing only links is treated as navigation boilerplate.
    Missing and unmatched end tags are tolerated.
    """
    parts = [*MARKUP_PATTERN.split(page_html), None, None, None]
    stack = [Element("", BlockRole.UNMARKED, 0)]
    open_counts = Counter()
    blocks = []
    text_buffer = []
    non_link_text = []
    in_link = False

    def flush_block() -> None:
        tag, role, container = stack[-1]
        is_link_only = len(non_link_text) < len(
            text_buffer
        ) and not WORD_START_PATTERN.search("".join(non_link_text))
        if is_link_only and role == BlockRole.UNMARKED and tag != "h1":
            role = BlockRole.FURNITURE
        if words := _unescape_html("".join(text_buffer)).split():
            blocks.append((" ".join(words), role, container))
        text_buffer.clear()
        non_link_text.clear()

    def close_element(tag: str) -> None:
        target_count = open_counts[tag] - 1
        while open_counts[tag] > target_count >= 0:
            open_counts[stack.pop().tag] -= 1

    for text, tag, attributes in zip(parts[::4], parts[2::4], parts[3::4]):
        if text:
            text_buffer.append(text)
            if not in_link:
                non_link_text.append(text)
        if tag is None:
            continue
        is_end_tag, tag = tag[0] == "/", tag.lstrip("/").lower()
        if tag in INLINE_TAGS:
            in_link = "href" in attributes if tag == "a" else in_link
            continue
        in_link = False
        if text_buffer:
            flush_block()
        if is_end_tag:
            close_element(tag)
        elif tag not in VOID_TAGS and tag not in WRAPPER_TAGS:
            if stack[-1].tag == "p":
                close_element("p")
            if stack[-1].tag == tag and tag in OPTIONAL_END_TAGS:
                close_element(tag)
            open_counts[tag] += 1
            stack.append(
                _create_element(stack[-1], tag, *_parse_attribute_hints(attributes))
            )
    flush_block()
    return blocks


def _unescape_html(text: str) -> str:
    # Truncate numeric references: thousands of digits are invalid and exceed int()'s digit limit.
    return html.unescape(
        NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )


def _parse_attribute_hints(attributes: str) -> tuple[str, bool]:
    """Return an element's combined class, id and role values, and whether it is hidden."""
    if not attributes:
        return "", False
    return " ".join(HINT_ATTRIBUTE_PATTERN.findall(attributes)).lower(), bool(
        HIDDEN_PATTERN.search(attributes)
    )


@lru_cache(maxsize=4096)
def _create_element(parent: Element, tag: str, names: str, is_hidden: bool) -> Element:
    keywords = re.findall("[a-z]+", MODIFIER_CLASS_PATTERN.sub("", names))
    # A header inside an article contains its title; any other header is site boilerplate.
    is_site_header = "header" in (tag, *keywords) and parent.role < BlockRole.MAIN
    is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(
        keywords
    )
    if tag == "main" and not is_hidden:
        role = BlockRole.MAIN
    elif (
        parent.role == BlockRole.FURNITURE
        or is_hidden
        or is_site_header
        or is_boilerplate
    ):
        role = BlockRole.FURNITURE
    elif tag == "article":
        role = BlockRole.ARTICLE
    else:
        role = max(
            parent.role, BlockRole.MAIN if "main" in keywords else BlockRole.UNMARKED
        )
    path_segment = " ".join([tag, *keywords]).encode()
    return Element(
        tag,
        role,
        parent.place if tag in PROSE_TAGS else zlib.crc32(path_segment, parent.place),
    )
