"""Markup-based detection of page boilerplate: menus, adverts, notices, forms and reader comments."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import pairwise

from feedmirror.llm.html_blocks import (
    HEADING_TAGS,
    Attributes,
    Block,
    Element,
    with_descendants,
)

# Tags and role, class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    byline comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Some themes also use these markers on a container that wraps the article.
_LAYOUT_MARKERS = frozenset("nested side sidebar widget".split())
# Classes such as "tag-ads", "has-sidebar" and "comments-open" describe an element's topic or state, not its purpose.
_DESCRIPTIVE_CLASS = re.compile(
    r"""(?<!\S) (?: (?:category|tag|(?:\S*[-_])?(?:has|no|with)) [-_] \S*
                  | (?:comments|menu|nav|sidebar) [-_] (?:closed|disabled|enabled|open)
                  | (?:article|entry|post|story) [-_]+ header ) (?!\S)""",
    re.VERBOSE,
)
_WORD_SEPARATOR = re.compile(r"\d?(?:[\W_]+|$)|(?<=[a-z])(?=[A-Z])")
_COMMENTS_HEADING = re.compile(
    r"(?i)(?:\d+ |reader )?(?:comments|replies|responses)[\W\d]*"
)

# Minimum length of a marked element's own text, in characters, for it to count as an article wrapper.
_MIN_ARTICLE_LENGTH = 300


def is_marked(attributes: Attributes) -> bool:
    """Return whether the attributes hide an element or mark it as boilerplate."""
    return bool(_extract_markers(attributes))


def find_boilerplate(
    elements: list[Element], blocks: list[Block], lengths: dict[Element, int]
) -> set[Element]:
    """Return boilerplate elements and their descendants. ``lengths`` holds each subtree's non-link text length.

    If this would cover all of the page's text, markers that may only describe layout are ignored.
    """
    marked = _find_marked_elements(elements) | dict.fromkeys(
        _find_comment_sections(elements, blocks), {"comments"}
    )
    candidates = marked.keys() - _find_article_wrappers(elements, lengths)
    boilerplate = with_descendants(elements, candidates)
    if any(
        len(block.text) > block.linked and block.element not in boilerplate
        for block in blocks
    ):
        return boilerplate
    return with_descendants(
        elements, candidates - _find_layout_containers(elements, marked, lengths)
    )


def _extract_markers(attributes: Attributes) -> set[str]:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    if (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    ):
        return {"hidden"}
    names = " ".join(filter(None, map(attributes.get, ("role", "class", "id"))))
    tokens = _WORD_SEPARATOR.split(_DESCRIPTIVE_CLASS.sub("", names)) if names else []
    # aria-label is free text, so match the whole value rather than individual tokens.
    return (
        set(map(str.lower, [*tokens, attributes.get("aria-label") or ""]))
        & _BOILERPLATE_KEYWORDS
    )


def _find_marked_elements(elements: list[Element]) -> dict[Element, set[str]]:
    """Map each marked element to its markers. An article inside another, usually a comment, is marked ``nested``."""
    marked, in_article, in_main = {}, set(), set()
    for element in elements[1:]:
        markers = _extract_markers(element.attributes) | (
            {element.tag} & _BOILERPLATE_TAGS
        )
        for subtree, tag in ((in_article, "article"), (in_main, "main")):
            if element.tag == tag or element.parent in subtree:
                subtree.add(element)
                # An article's header contains its headline, so it is not boilerplate.
                markers.discard("header")
        if element.tag == "article" and element.parent in in_article:
            markers.add("nested")
        if markers:
            marked[element] = markers
    return marked


def _find_comment_sections(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Find comment sections from headings such as "3 comments".

    A section is the container that starts with the heading, or else the heading and its following siblings
    up to the next heading of the same or a higher level.
    """
    headings = (block for block in blocks if block.element.tag in HEADING_TAGS)
    comment_headings = {
        block.element for block in headings if _COMMENTS_HEADING.fullmatch(block.text)
    }
    comments, heading_levels = set(), {}
    for element in elements[1:] if comment_headings else ():
        if element in comment_headings and element.tag != "h1":
            heading_levels[element.parent] = element.tag
        elif element.tag in HEADING_TAGS and element.tag <= heading_levels.get(
            element.parent, ""
        ):
            del heading_levels[element.parent]
        if element.parent in heading_levels:
            comments.add(element)
    containers = (
        prev
        for prev, element in pairwise(elements)
        if element in comment_headings and element.parent is prev
    )
    return comments.union(containers) - {elements[0]}


def _find_article_wrappers(
    elements: list[Element], lengths: dict[Element, int]
) -> set[Element]:
    """Elements that hold the article whatever their marks say, like a box that is named after its sidebar."""
    with_main = {
        element
        for element in elements
        if element.tag == "main" or element.attributes.get("role") == "main"
    }
    with_headline = {element for element in elements if element.tag == "h1"}
    for element in reversed(elements[1:]):
        for wrappers in (with_main, with_headline):
            if element in wrappers:
                wrappers.add(element.parent)
    long_forms = {
        element
        for element in elements
        if element.tag == "form" and lengths[element] >= _MIN_ARTICLE_LENGTH
    }
    return with_main | {
        element
        for element in with_headline | long_forms
        if 2 * lengths[element] > lengths[elements[0]]
    }


def _find_layout_containers(
    elements: list[Element],
    marked: dict[Element, set[str]],
    lengths: dict[Element, int],
) -> set[Element]:
    """Find containers with only layout markers that wrap the longest article candidate.

    A candidate must have a heading and either contain an ``<article>`` or share a marker with a descendant.
    """
    # An element's own length and tags exclude marked descendants, which propagate only their markers.
    own_lengths = dict(lengths)
    own_tags = defaultdict(set)
    descendant_markers = defaultdict(set)
    for element in reversed(elements[1:]):
        own_tags[element].add(element.tag)
        own_lengths[element.parent] -= lengths[element]
        if element in marked:
            descendant_markers[element.parent] |= marked[element]
        else:
            own_lengths[element.parent] += own_lengths[element]
            own_tags[element.parent] |= own_tags[element]
            descendant_markers[element.parent] |= descendant_markers[element]

    def is_article_candidate(element: Element) -> bool:
        markers, tags = marked[element], own_tags[element]
        is_layout = markers <= _LAYOUT_MARKERS and bool(
            "article" in tags or markers & descendant_markers[element]
        )
        return (
            is_layout
            and own_lengths[element] >= _MIN_ARTICLE_LENGTH
            and not tags.isdisjoint({"h1", "h2"})
        )

    node, ancestors = (
        max(filter(is_article_candidate, marked), key=own_lengths.get, default=None),
        set(),
    )
    while node:
        ancestors.add(node)
        node = node.parent
    return {
        node for node in ancestors & marked.keys() if marked[node] <= _LAYOUT_MARKERS
    }
