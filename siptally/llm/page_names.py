"""Keywords from an element's class, id and role that indicate its purpose on the page."""

import re
from collections.abc import Mapping

# Keywords that mark reader comments, and those that mark any boilerplate around an article.
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
BOILERPLATE_NAMES = COMMENT_NAMES | frozenset("""
    ad ads adsbygoogle adsense advert advertisement advertising alert banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot
    footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget
    """.split())

_NAME_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Ignore classes like ``has-sidebar`` or ``tag-social``: they describe a state or topic, not a role.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?:(?<![A-Za-z])(?:has|with|without|no)(?:[-_]|(?=[A-Z]))|(?<!\S)(?:tag|category)-)\S*"
)


def name_words(text: str) -> frozenset[str]:
    """Split kebab-case, snake_case or camelCase names into lowercase words."""
    return frozenset(part.lower() for part in _NAME_PART_PATTERN.findall(text))


def element_names(tag: str, attributes: Mapping[str, str]) -> frozenset[str]:
    """Return the words describing an element's role, including those in a custom element's tag."""
    raw_names = " ".join(attributes.get(name, "") for name in _NAME_ATTRIBUTES)
    return name_words(
        _IGNORED_NAME_PATTERN.sub("", f"{tag} {raw_names}" if "-" in tag else raw_names)
    )
