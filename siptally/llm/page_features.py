"""Textual and structural features that distinguish article content from boilerplate."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import compress

from siptally.llm.page_blocks import HEADINGS, Block, Element
from siptally.llm.page_names import COMMENT_NAMES, BOILERPLATE_NAMES, name_words

# Tags that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_TABLE_HEADER_TAGS = frozenset("th thead tr".split())
_ARTICLE_NAMES = frozenset("article entry post story".split())
_BODY_NAMES = frozenset("body content text".split())
_PROSE_TAGS = HEADINGS | {"p", "blockquote", "pre"}
_CONTAINER_TAGS = frozenset("article div li section".split())
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)|newsletter"
    r"|^(?:advertisement|sponsored|share this|read more|sign up|log in|skip to)\b",
    re.IGNORECASE,
)
_SENTENCE_END = tuple('.!?…。！？"”»')


def _subtree_sums(elements: Sequence[Element], values: list[float]) -> list[float]:
    """Sum ``values`` over each element's subtree."""
    totals = list(values)
    for index in range(len(elements) - 1, 0, -1):
        totals[elements[index].parent] += totals[index]
    return totals


def _propagate_to_descendants(
    elements: Sequence[Element], flags: list[bool]
) -> list[bool]:
    """Return whether each element or any of its ancestors is flagged."""
    propagated = list(flags)
    for index in range(1, len(elements)):
        propagated[index] |= propagated[elements[index].parent]
    return propagated


def _prose_lengths(elements: Sequence[Element], blocks: Sequence[Block]) -> list[float]:
    """Count the non-link characters directly inside each element."""
    lengths = [0.0] * len(elements)
    for block in blocks:
        lengths[block.element] += len(block.text) * (1 - block.link_share)
    return lengths


def _heading_anchor_words(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> dict[int, frozenset]:
    """Map each heading or section whose names just repeat the heading text to those words."""
    anchor_words = {}
    for block in blocks:
        heading = elements[block.element]
        words = name_words(block.text) if heading.tag in HEADINGS else frozenset()
        if len(words) < 2 or words <= BOILERPLATE_NAMES or words & COMMENT_NAMES:
            continue
        if words <= heading.names:
            anchor_words[block.element] = words
        if (
            elements[heading.parent].tag == "section"
            and words <= elements[heading.parent].names
        ):
            anchor_words[heading.parent] = words
    return anchor_words


def _flag_article_ancestors(elements: Sequence[Element]) -> list[float]:
    """Flag the page's only ``article`` with a headline, along with its ancestors."""
    h1_counts = _subtree_sums(elements, [element.tag == "h1" for element in elements])
    article_flags = [
        element.tag == "article" and h1 > 0 for element, h1 in zip(elements, h1_counts)
    ]
    is_unique = (
        sum(article_flags) == 1 and h1_counts[article_flags.index(True)] == h1_counts[0]
    )
    return (
        _subtree_sums(elements, article_flags) if is_unique else [False] * len(elements)
    )


def _flag_boilerplate(
    elements: Sequence[Element], blocks: Sequence[Block], prose_lengths: list[float]
) -> list[bool]:
    """Flag elements that are part of a menu, footer, advert, comment or similar boilerplate.

    A wrapper containing the article, or the headline and most of the text, is exempt regardless of
    its names. So are headings in the article's own header and the header rows of its tables.
    """
    subtree_lengths = _subtree_sums(elements, prose_lengths)
    landmark_counts = _subtree_sums(
        elements, [element.tag in ("h1", "main") for element in elements]
    )
    in_article = _propagate_to_descendants(
        elements, [_is_article(element) for element in elements]
    )
    contains_article = _flag_article_ancestors(elements)
    anchor_words = _heading_anchor_words(elements, blocks)
    boilerplate_flags, header_flags = [], []
    for index, element in enumerate(elements):
        names = element.names.difference(anchor_words.get(index, ()))
        signals = (names & BOILERPLATE_NAMES) | ({element.tag} & _BOILERPLATE_TAGS)
        is_wrapper = (
            landmark_counts[index]
            and 2 * subtree_lengths[index] > subtree_lengths[0]
            and element.tag != "header"
        )
        is_wrapper = is_wrapper and (
            element.tag != "aside" or landmark_counts[index] == landmark_counts[0]
        )
        if (
            is_wrapper
            or contains_article[index]
            or element.tag in ("html", "body", "main")
        ):
            signals = set()
        if element.tag in _TABLE_HEADER_TAGS and in_article[index]:
            signals -= {"header"}
        is_article_header = signals == {"header"} and in_article[index]
        header_flags.append(is_article_header)
        boilerplate_flags.append(bool(signals) and not is_article_header)
    flags = zip(
        elements,
        _propagate_to_descendants(elements, boilerplate_flags),
        _propagate_to_descendants(elements, header_flags),
    )
    return [
        in_boilerplate or in_header and element.tag not in HEADINGS
        for element, in_boilerplate, in_header in flags
    ]


def _is_article(element: Element) -> bool:
    names = element.names
    has_article_name = names & _ARTICLE_NAMES and (
        len(names) == 1 or names & (_BODY_NAMES | {"header"})
    )
    return (
        element.tag == "article"
        or bool(has_article_name)
        and element.tag not in ("html", "body")
    )


def _flag_content_landmarks(
    elements: Sequence[Element], prose_lengths: list[float]
) -> list[bool]:
    """Flag elements marked up as the article, falling back to ``main``. Teasers are excluded."""
    subtree_lengths = _subtree_sums(elements, prose_lengths)
    h1_counts = _subtree_sums(
        elements,
        [e.tag == "h1" and length > 0 for e, length in zip(elements, prose_lengths)],
    )
    for is_landmark in (
        _is_article,
        lambda element: element.tag == "main" or "main" in element.names,
    ):
        sizes = [
            size if is_landmark(element) else 0
            for element, size in zip(elements, subtree_lengths)
        ]
        threshold = max(*sizes, subtree_lengths[0] / 2) / 3
        flags = [
            size > 0 and (size >= threshold or h1 > 0)
            for size, h1 in zip(sizes, h1_counts)
        ]
        if any(flags):
            break
    return flags


def _flag_densest_elements(
    elements: Sequence[Element], prose_lengths: list[float]
) -> list[bool]:
    """Flag elements with a near-maximum prose score, and siblings with the same tag and names.

    Prose is weighted by half for each extra level of depth, and a headline's parent scores double.
    """
    scores = [length / 2 for length in prose_lengths]
    descendant_scores = [0.0] * len(elements)
    for index in range(len(elements) - 1, 0, -1):
        contribution = prose_lengths[index] + descendant_scores[index]
        scores[elements[index].parent] += contribution
        descendant_scores[elements[index].parent] += contribution / 2
    for parent in {element.parent for element in elements if element.tag == "h1"}:
        scores[parent] *= 1 if elements[parent].tag in ("html", "body") else 2
    threshold = 0.9 * max(scores)
    densest_named = {
        e for e, score in zip(elements, scores) if score > threshold and e.names
    }
    return [
        score > threshold or element in densest_named
        for element, score in zip(elements, scores)
    ]


def _flag_listings(elements: Sequence[Element], blocks: Sequence[Block]) -> list[bool]:
    """Flag repeated siblings that each pair text with a byline or link, e.g. comments or teasers."""
    block_counts = [0.0] * len(elements)
    byline_counts = [0.0] * len(elements)
    for block in blocks:
        block_counts[block.element] += 1
        is_byline = (
            elements[block.element].tag in _CONTAINER_TAGS and len(block.text) < 60
        )
        byline_counts[block.element] += is_byline or block.link_share > 0.6
    totals = zip(
        elements,
        _subtree_sums(elements, block_counts),
        _subtree_sums(elements, byline_counts),
    )
    entry_flags = [
        e.tag in _CONTAINER_TAGS and 0 < n_bylines < n_blocks <= 5
        for e, n_blocks, n_bylines in totals
    ]
    sibling_counts = Counter(elements)
    entry_counts = Counter(compress(elements, entry_flags))
    return [
        entry_counts[element] == sibling_counts[element] > 1 for element in elements
    ]


def block_features(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> Iterator[dict[str, float]]:
    """Yield a mapping of feature names to values for each block."""
    prose_lengths = _prose_lengths(elements, blocks)
    in_boilerplate = _flag_boilerplate(elements, blocks, prose_lengths)
    prose_lengths = [
        0.0 if excluded else length
        for length, excluded in zip(prose_lengths, in_boilerplate)
    ]
    in_article = _propagate_to_descendants(
        elements, _flag_content_landmarks(elements, prose_lengths)
    )
    in_listing = _propagate_to_descendants(elements, _flag_listings(elements, blocks))
    prose_lengths = [
        length / 4 if listed else length
        for length, listed in zip(prose_lengths, in_listing)
    ]
    in_densest = _propagate_to_descendants(
        elements, _flag_densest_elements(elements, prose_lengths)
    )
    has_article = any(in_article)
    for block in blocks:
        index, text = block.element, block.text
        tag = elements[index].tag
        yield {
            "constant": 1,
            "length": min(max(math.log(len(text) / 40), -1), 2),
            "sentence": text.endswith(_SENTENCE_END),
            "prose_tag": tag in _PROSE_TAGS,
            "headline": tag == "h1",
            "links": block.link_share,
            "bare_links": block.link_share > 0.6 and tag not in _PROSE_TAGS,
            "notice": len(text) < 250 and _NOTICE_PATTERN.search(text) is not None,
            "in_article": in_article[index],
            "beside_article": has_article and not in_article[index] and tag != "h1",
            "in_densest": in_densest[index],
            "beside_densest": not in_densest[index] and not in_article[index],
            "in_listing": in_listing[index],
            "in_furniture": in_boilerplate[index],
        }
