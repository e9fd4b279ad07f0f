"""Main text extraction from web pages using tag-path ratios, based on Wu, Li, Hu and Wu (2013).

Article paragraphs share the same tag path from the root and tend to be long and punctuated.

1. *Aggregate* the character and punctuation counts of each path, per block and per container.
2. *Combine* the four features into one score. Link density and distance from the headline lower the score,
   and a boilerplate element anywhere on the path sets it to zero.
3. *Smooth* the scores over the DOM tree, so that headings, lists and quotes inherit part of the score of
   neighbouring paragraphs.
4. *Threshold* relative to the page's highest-scoring path, and concatenate the blocks that pass.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmirror.llm.batches import map_texts
from feedmirror.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    parse_blocks,
    with_descendants,
)
from feedmirror.llm.page_furniture import find_boilerplate, is_marked

_TITLE_SEPARATOR = re.compile(" [-|–—·»:]+ ")
_NUMERIC_SUFFIX = re.compile(r"[-_]\d+\b")
_PUNCTUATION = regex.compile(r"\p{Terminal_Punctuation}")

# Containers can hold arbitrary content. All other elements structure text and count as part of their parent's content.
_CONTAINER_TAGS = frozenset("article body center div main td".split())
_LANDMARK_TAGS = ("article", "main")
_KINSHIP_OF_STRUCTURE = 0.97
_KINSHIP_OF_PART = 0.6
_KINSHIP_OF_BOX = 0.3
_WEIGHT_PER_BOX, _LEAST_WEIGHT = 0.3, 0.1
_BYLINE_LENGTH = 50


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace ``html`` with the article ``text`` and its length in code points, ``n_chars``, without a shuffle.

    A block is kept if its smoothed score is at least ``threshold`` times the page's highest score. Character
    references are decoded, whitespace is collapsed, and blocks are joined with single spaces in document order.

    Pages are not truncated. Null, empty or boilerplate-only pages produce empty text, and malformed HTML is parsed
    on a best-effort basis. Tied paths are all kept. Every row is processed regardless of its other columns, and
    existing ``text`` and ``n_chars`` columns are overwritten. Empty input returns no rows.
    """

    def extract_batch(htmls: pa.StringArray) -> list[pa.Array]:
        return [
            pa.array(
                [extract_page_text(html, threshold) for html in htmls.to_pylist()],
                pa.string(),
            )
        ]

    extracted_df = map_texts(pages, extract_batch, "text string", "html")
    return extracted_df.drop("n_chars").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text from a single page."""
    elements, blocks, title = parse_blocks(html, is_marked)
    path_ids = _index_tag_paths(elements)
    lengths = _non_link_text_lengths(elements, blocks)
    boilerplate = find_boilerplate(elements, blocks, lengths)
    blocks = [block for block in blocks if block.element not in boilerplate]
    headline = _find_headline(
        _find_lead_article(elements, blocks, lengths) or blocks, title
    )
    proximity = _proximity_weights(elements, lengths, path_ids, headline)
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[path_ids[block.element], proximity[block.element]].append(block)

    # Apply each path's score to its elements and to their lowest common ancestor.
    scores, link_densities = dict.fromkeys(elements, 0.0), {}
    for (_, weight), path_blocks in blocks_by_path.items():
        score = weight * _score_tag_path(path_blocks)
        path_elements = [block.element for block in path_blocks]
        link_densities |= dict.fromkeys(path_elements, _link_density(path_blocks))
        for element in (
            *path_elements,
            _find_common_ancestor(path_elements[0], path_elements[-1]),
        ):
            scores[element] = max(scores[element], score)
    min_score = threshold * max(scores.values())
    smoothed = _smooth_scores(elements, scores, lengths)

    def is_content(block: Block) -> bool:
        return (
            0
            < min_score
            <= smoothed[block.element] * (1 - link_densities[block.element]) ** 0.5
        )

    # Always keep the headline: it often has its own container, with no paragraphs to inherit a score from.
    return " ".join(
        block.text for block in blocks if is_content(block) or block is headline
    )


def _index_tag_paths(elements: list[Element]) -> dict[Element, int]:
    """Map elements to path IDs. A segment is a tag plus its classes; containers fall back to id, then ``opening``."""
    ids_by_path, path_ids = {}, {None: -1}
    for element in elements:
        name = (
            element.attributes.get("class")
            or (element.tag in _CONTAINER_TAGS and element.attributes.get("id"))
            or ""
        )
        segment = (
            element.tag,
            _NUMERIC_SUFFIX.sub("", name)
            or (element.opening if element.tag in _CONTAINER_TAGS else ""),
        )
        path_ids[element] = ids_by_path.setdefault(
            (path_ids[element.parent], segment), len(ids_by_path)
        )
    return path_ids


def _score_tag_path(blocks: list[Block]) -> float:
    """Score a path by a weighted geometric mean of its character and punctuation counts, discounted by link density.

    Per-container counts get three times the weight of per-block counts, because teasers and comments each have
    their own container while an article has many blocks in one.
    """
    n_chars = sum(len(block.text) - block.linked for block in blocks)
    n_punctuation = sum(1 + len(_PUNCTUATION.findall(block.text)) for block in blocks)
    n_containers = len({block.element.parent for block in blocks})
    return (
        (n_chars * n_punctuation) ** 0.5
        / (n_containers**0.75 * len(blocks) ** 0.25)
        * (1 - _link_density(blocks))
    )


def _link_density(blocks: list[Block]) -> float:
    return sum(block.linked for block in blocks) / sum(
        len(block.text) for block in blocks
    )


def _smooth_scores(
    elements: list[Element], scores: dict[Element, float], lengths: dict[Element, int]
) -> dict[Element, float]:
    """Propagate scores up to the enclosing container or article, then raise each score towards its parent's."""
    smoothed = dict(scores)
    for element in reversed(elements[1:]):
        parent = element.parent
        is_article_section = parent.tag in _LANDMARK_TAGS and element.tag != "article"
        if is_article_section or (
            element.tag not in _CONTAINER_TAGS and parent.tag != "body"
        ):
            smoothed[parent] = max(smoothed[parent], smoothed[element])
    for element in elements[1:]:
        smoothed[element] += _parent_score_weight(element, lengths) * max(
            smoothed[element.parent] - smoothed[element], 0
        )
    return smoothed


def _parent_score_weight(element: Element, lengths: dict[Element, int]) -> float:
    """Return the weight of the parent's score when smoothing an element.

    A container directly under ``<article>`` or ``<main>`` gets extra weight, as it is likely part of the article.
    """
    fills_parent = 0 < lengths[element] == lengths[element.parent]
    if (
        element.tag not in _CONTAINER_TAGS
        or fills_parent
        or (element.tag == "td" and not element.opening)
    ):
        return _KINSHIP_OF_STRUCTURE
    return _KINSHIP_OF_PART if element.parent.tag in _LANDMARK_TAGS else _KINSHIP_OF_BOX


def _find_common_ancestor(first: Element, last: Element) -> Element:
    while first is not last:
        first, last = (
            (first.parent, last) if first.depth >= last.depth else (first, last.parent)
        )
    return first


def _non_link_text_lengths(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, int]:
    lengths = dict.fromkeys(elements, 0)
    for block in blocks:
        lengths[block.element] += len(block.text) - block.linked
    for element in reversed(elements[1:]):
        lengths[element.parent] += lengths[element]
    return lengths


def _find_lead_article(
    elements: list[Element], blocks: list[Block], lengths: dict[Element, int]
) -> list[Block]:
    """Return the longest ``<article>``'s blocks if it starts with a heading and has most of the text, else ``[]``."""
    articles = [element for element in elements if element.tag == "article"]
    subtree = with_descendants(elements, sorted(articles, key=lengths.get)[-1:])
    lead_blocks = [block for block in blocks if block.element in subtree]
    has_most_text = 2 * sum(len(block.text) for block in lead_blocks) > sum(
        len(block.text) - block.linked for block in blocks
    )
    return (
        lead_blocks
        if has_most_text and lead_blocks[0].element.tag in HEADING_TAGS
        else []
    )


def _find_headline(blocks: list[Block], title: str) -> Block | None:
    """Find the block starting with the longest title segment, preferring headings. Fall back to the longest ``h1``."""
    main_title = max(_TITLE_SEPARATOR.split(title), key=len)
    title_matches = [
        block for block in blocks if main_title and block.text.startswith(main_title)
    ]
    h1_blocks = [
        block for block in blocks if block.element.tag == "h1" and not block.linked
    ]
    if (
        headings := [
            block for block in title_matches if block.element.tag in HEADING_TAGS
        ]
        + h1_blocks
    ):
        longest = max(headings, key=lambda block: len(block.text))
        if len(longest.text) >= len(main_title) or not title_matches:
            return longest
    return next((block for block in title_matches if not block.linked), None)


def _proximity_weights(
    elements: list[Element],
    lengths: dict[Element, int],
    path_ids: dict[Element, int],
    headline: Block | None,
) -> dict[Element, float]:
    """Compute weights that decay with each ancestor container of the headline (or, without one, the longest article).

    Weights do not decay inside an ``<article>``, or past a container that adds at most a byline to a heading.
    Outside the article containing the headline, they drop to the minimum.
    """
    landmarks = [element for element in elements if element.tag == "article"]
    landmarks = landmarks or [element for element in elements if element.tag == "main"]
    origin = (
        headline.element
        if headline
        else max(landmarks, key=lengths.get, default=elements[0])
    )
    weights = {
        element: 1.0
        for element in elements
        if path_ids[element] == path_ids[origin] and not origin.opening
    }
    ancestors = [origin]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    article = next((node for node in ancestors if node.tag == "article"), origin)
    weight = 1.0
    length_cutoff = (
        lengths[origin] + _BYLINE_LENGTH if origin.tag in HEADING_TAGS else 0
    )
    for node in ancestors:
        weights[node] = weight
        if (
            0 < node.depth <= article.depth
            and node.tag in _CONTAINER_TAGS
            and length_cutoff < lengths[node] < lengths[node.parent]
        ):
            is_main_article = headline and node.tag == "article"
            weight = (
                _LEAST_WEIGHT
                if is_main_article
                else max(weight * _WEIGHT_PER_BOX, _LEAST_WEIGHT)
            )
    for element in elements[1:]:
        weights.setdefault(element, weights[element.parent])
    return weights
