"""Infer an element's role in a page from its tag name and keywords in its attributes."""

import re

# Tag names and attribute keywords that commonly indicate each role.
ROLE_KEYWORDS = {
    "content": "article main content post entry story body text",
    "header": "header masthead topbar top head brand logo",
    "navigation": "nav navigation navbar menu breadcrumb breadcrumbs crumbs pagination pager skip",
    "sidebar": "aside sidebar side rail widget complementary",
    "related": "related recommended popular trending more share sharing social tags",
    "advert": "ad ads advert advertisement adv sponsor sponsored promo banner",
    "notice": "dialog notice cookie cookies consent gdpr alert popup modal overlay",
    "form": "form search newsletter subscribe signup login",
    "comments": "comments comment reply replies respond responses discussion thread",
    "footer": "footer foot bottom copyright legal contentinfo colophon",
}
ROLE_BITS = {role: 1 << index for index, role in enumerate(ROLE_KEYWORDS)}
CONTENT = ROLE_BITS["content"]
HEADER = ROLE_BITS["header"]
# A header may belong to the site or to the article, so it is neither content nor boilerplate.
BOILERPLATE_MASK = sum(ROLE_BITS.values()) - CONTENT - HEADER

_KEYWORD_BITS = {
    word: ROLE_BITS[role]
    for role in ROLE_KEYWORDS
    for word in ROLE_KEYWORDS[role].split()
}
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def infer_roles(tag: str, attributes: dict[str, str]) -> int:
    """Return a bitmask of the ``ROLE_BITS`` matching an element's tag and attribute tokens."""
    roles = _KEYWORD_BITS.get(tag, 0)
    for name in attributes.keys() & _HINT_ATTRIBUTES:
        for word in _WORD.findall(attributes[name]):
            roles |= _KEYWORD_BITS.get(word.lower(), 0)
    return roles


def is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
