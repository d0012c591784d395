"""Classify HTML elements as content or boilerplate from their tag, classes and id.

A name is conclusive only if all its words agree: "cookie-banner" is boilerplate, but "cookie-recipe" is only suspect.
"""

from __future__ import annotations

import enum
import functools
import re


class Role(enum.IntEnum):
    """Element roles, ordered from no signal to the strongest boilerplate signal."""

    PLAIN = enum.auto()
    ARTICLE = enum.auto()
    SUSPECT = enum.auto()
    FORM = enum.auto()
    HEADER = enum.auto()
    LAYOUT = enum.auto()
    FURNITURE = enum.auto()
    COMMENTS = enum.auto()
    ADVERT = enum.auto()


TAG_ROLES = {"form": Role.FORM, "header": Role.HEADER}
TAG_ROLES |= dict.fromkeys(("article", "main", "section"), Role.ARTICLE)
TAG_ROLES |= dict.fromkeys(("aside", "dialog", "footer", "menu", "nav"), Role.FURNITURE)

# Keywords in classes, ids and ARIA roles, grouped by the role they indicate.
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
LAYOUT_WORDS = frozenset(
    """alert alertdialog aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright
    dialog foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager
    pagination popup recommended related search share sharing side sidebar signup social subscribe toolbar topbar
    widget""".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
NEUTRAL_WORDS = frozenset(
    """area articles bar block body bottom box buttons col column container form global inline inner item items js left
    links list mobile outer page panel posts primary reader right secondary section site slot stories text thread title
    top unit user wrap wrapper""".split()
)
# Ambiguous keywords: in an id, they are just as likely to name the section's topic.
SUBJECT_WORDS = frozenset(
    "consent copyright discussion recommended related search sharing side social".split()
)

_BOILERPLATE_WORDS = ADVERT_WORDS | COMMENT_WORDS | LAYOUT_WORDS


def split_identifier(name: str) -> set[str]:
    """Split a name such as 'top-menu' or 'cookieBanner' into lowercase words, dropping single letters."""
    return {
        word.lower()
        for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
        if len(word) > 1
    }


def name_role(name: str) -> Role:
    """Classify one name. Modifiers like 'has-sidebar' and 'tag-cookies' don't identify the element and are ignored."""
    words = (
        set()
        if re.match(r"(has|with|no|tag|category)[-_]", name)
        else split_identifier(name)
    )
    keywords = words - NEUTRAL_WORDS - ARTICLE_WORDS
    if not keywords & (_BOILERPLATE_WORDS | SUBJECT_WORDS):
        return Role.ARTICLE if words & ARTICLE_WORDS else Role.PLAIN
    if not keywords <= _BOILERPLATE_WORDS:
        return Role.SUSPECT
    if keywords & (ADVERT_WORDS | COMMENT_WORDS):
        return Role.ADVERT if keywords & ADVERT_WORDS else Role.COMMENTS
    return Role.HEADER if keywords == {"header"} else Role.LAYOUT


@functools.lru_cache(maxsize=1024)
def element_role(tag: str, classes: str, anchor: str, heading: str = "") -> Role:
    """Return the highest-ranked role indicated by an element's tag, classes, id and leading ``heading``.

    An id that repeats the heading is a table-of-contents anchor and carries no signal.
    """
    roles = [TAG_ROLES.get(tag, Role.PLAIN), *map(name_role, classes.split())]
    if not split_identifier(anchor) <= split_identifier(heading):
        roles.append(
            Role.SUSPECT
            if split_identifier(anchor) <= SUBJECT_WORDS
            else name_role(anchor)
        )
    if "comments" in split_identifier(heading) and Role.COMMENTS in (
        name_role(heading),
        name_role(anchor),
    ):
        roles.append(Role.COMMENTS)
    return max(roles)
