"""HTML tokenization, and classification of elements by their tags and attributes."""

import re
from collections.abc import Iterator
from enum import Enum, auto
from functools import lru_cache

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div footer form header main nav".split()
)
LAYOUT_TAGS = CONTAINER_TAGS | frozenset("table tbody td tfoot th thead tr".split())
_OTHER_BLOCK_TAGS = (
    "address blockquote caption dd dl dt fieldset figcaption figure hgroup hr legend li menu ol p "
    "pre section summary ul"
)
BLOCK_TAGS = HEADING_TAGS | LAYOUT_TAGS | frozenset(_OTHER_BLOCK_TAGS.split())

# Raw text elements, whose content is neither markup nor readable page text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}

# Tags, ARIA roles and class name keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies disclaimer foot footer login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Classes with these prefixes describe an element's state or topic rather than its type.
_MODIFIER_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class MarkupHint(Enum):
    """The type of content that an element's markup indicates."""

    NONE = auto()
    MAIN = auto()
    ARTICLE = auto()
    HEADER = auto()
    SURROUNDING = auto()
    LIKELY_SURROUNDING = auto()


def tokenize_html(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(preceding_text, tag, is_end_tag, attributes)`` for each tag.

    Comments, declarations, scripts, styles and the end of the input have an empty tag name.
    """
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        text = html[position : match.start()]
        position = match.end()
        if tag in _RAW_TEXT_END_PATTERNS:
            if not slash and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            tag = ""
        yield text, tag, bool(slash), attributes
    yield html[position:], "", False, ""


@lru_cache(maxsize=4096)
def describe(tag: str, attributes: str) -> tuple[str, MarkupHint]:
    """Return an element's signature (its tag plus the words in its class and id) and markup hint."""
    attr_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = f"{attr_values.get('class', '')} {attr_values.get('id', '')}".split()
    type_names = (
        name for name in names if not name.startswith(_MODIFIER_CLASS_PREFIXES)
    )
    words = {
        word.lower() for name in type_names for word in _NAME_WORD_PATTERN.findall(name)
    }
    return ".".join([tag, *sorted(words)]), _classify_element(tag, attr_values, words)


def _classify_element(
    tag: str, attr_values: dict[str, str], words: set[str]
) -> MarkupHint:
    aria_role = attr_values.get("role", "").lower()
    is_hidden = "hidden" in attr_values or _HIDDEN_STYLE_PATTERN.search(
        attr_values.get("style", "")
    )
    if is_hidden or tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_ROLES:
        return MarkupHint.SURROUNDING
    if "main" in (tag, aria_role):
        return MarkupHint.MAIN
    if tag == "form" or (words & _BOILERPLATE_KEYWORDS and tag not in HEADING_TAGS):
        return MarkupHint.LIKELY_SURROUNDING
    if "article" in (tag, aria_role):
        return MarkupHint.ARTICLE
    if (tag == "header" or "header" in words) and not words & _ARTICLE_KEYWORDS:
        return MarkupHint.HEADER
    return MarkupHint.NONE
