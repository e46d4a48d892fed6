"""Heuristics for classifying HTML elements by tag name and attributes."""

import re
from enum import IntEnum


class NodeKind(IntEnum):
    """DOM node types: text, and categories of block element. ``FURNITURE`` denotes boilerplate."""

    TEXT = 0
    GENERIC = 1
    ARTICLE = 2
    FURNITURE = 3
    HEADER = 4
    TITLE = 5
    HEADING = 6
    PARAGRAPH = 7
    LIST = 8
    CELL = 9


class AttributeHint(IntEnum):
    """A hint derived from ``class``, ``id`` and ``role`` tokens. Higher values take precedence."""

    NONE = 0
    CONTENT = 1
    HEADER = 2
    FURNITURE = 3
    HIDDEN = 4


_BLOCK_TAGS_BY_KIND = {
    NodeKind.GENERIC: "div section center details fieldset hr",
    NodeKind.ARTICLE: "article main",
    NodeKind.FURNITURE: "nav footer aside form menu dialog",
    NodeKind.HEADER: "header",
    NodeKind.TITLE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6 hgroup summary legend",
    NodeKind.PARAGRAPH: "p pre blockquote figure figcaption caption address",
    NodeKind.LIST: "ul ol dl li dt dd table tr",
    NodeKind.CELL: "td th",
}
BLOCK_KIND_BY_TAG = {
    tag: kind for kind, tags in _BLOCK_TAGS_BY_KIND.items() for tag in tags.split()
}

# Elements that have no content, and elements whose content is not rendered as readable text.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)

# Open elements that each start tag implicitly closes. <p> is omitted because any block closes it.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tokens that sites commonly use in class, id and role values.
HINT_TOKENS = {
    AttributeHint.CONTENT: "article blog body content entry main post prose story text".split(),
    AttributeHint.HEADER: "head header masthead".split(),
    AttributeHint.FURNITURE: (
        "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs "
        "comment comments complementary consent contentinfo cookie cookies copyright disclaimer "
        "discussion foot footer gdpr legal login menu modal nav navbar navigation newsletter "
        "notice pager pagination popup promo recommended related replies reply respond responses "
        "search share sharing side sidebar signup social sponsor sponsored subscribe tags teaser "
        "toolbar topbar trending widget"
    ).split(),
}
_HINT_BY_TOKEN = {
    token: hint for hint, tokens in HINT_TOKENS.items() for token in tokens
}

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def hint_of(attributes: str) -> AttributeHint:
    """Return the highest-precedence hint in a start tag's attribute string."""
    hints = [AttributeHint.NONE]
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            hints += (
                _HINT_BY_TOKEN.get(token.lower(), AttributeHint.NONE)
                for token in _TOKEN_PATTERN.findall(value)
            )
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            return AttributeHint.HIDDEN
    return max(hints)
