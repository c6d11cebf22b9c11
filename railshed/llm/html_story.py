"""Extract the main content of an HTML page based on the distribution of its prose.

Class names, tags and repetition across pages are boilerplate signals, but they never override evidence that
an element contains the main content. *Prose* is non-link text, measured in characters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterator

from railshed.llm.html_outline import PROSE_TAGS, Element, Outline, BoilerplateLevel

# Weight of prose in suspected boilerplate, and the minimum prose length for a NAMED element to qualify as content.
_BOILERPLATE_WEIGHT = 0.2
_MIN_ARTICLE_CHARS = 300
# Bonus prose length for a page's first <h1> when computing the share that <article> or <main> must contain.
_HEADLINE_CHARS = 200
_MIN_LANDMARK_SHARE = 1 / 3
_MAX_LINK_SHARE = 0.8
_SENTENCE_ENDS = tuple(".!?…。！？")


def _direct_prose_lengths(
    outline: Outline, predicate: Callable[[Element], bool]
) -> Counter[Element]:
    prose_lengths: Counter[Element] = Counter()
    for block in outline.blocks:
        for element, text in block:
            if not element.in_link and predicate(element):
                prose_lengths[element] += len(text.strip())
    return prose_lengths


def _subtree_totals(
    outline: Outline,
    direct_lengths: Counter,
    weight: Callable[[Element], float] = lambda element: 1,
) -> Counter:
    totals = Counter(direct_lengths)
    for element in outline.elements[:0:-1]:
        totals[element.parent] += totals[element] * weight(element)
    return totals


def _with_descendants(
    outline: Outline, predicate: Callable[[Element], bool]
) -> set[Element]:
    selected: set[Element] = set()
    for element in outline.elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _majority_path(
    outline: Outline, totals: Counter, weight: Callable[[Element], float]
) -> Iterator[Element]:
    """Yield the path from the root, descending while a child's weighted total exceeds half of its parent's total."""
    current = outline.elements[0]
    yield current
    for element in outline.elements:
        if (
            element.parent is current
            and 2 * totals[element] * weight(element) > totals[current]
        ):
            yield (current := element)


def _find_boilerplate(outline: Outline) -> set[Element]:
    """Return the subtrees whose markup indicates boilerplate, exempting containers of most of the page's prose."""
    prose_lengths = _direct_prose_lengths(
        outline, lambda element: not element.in_headline
    )
    totals = _subtree_totals(outline, prose_lengths)

    def get_weight(element: Element) -> float:
        if element.suspicion == BoilerplateLevel.NONE:
            return 1
        too_short = (
            element.suspicion == BoilerplateLevel.NAMED
            and totals[element] < _MIN_ARTICLE_CHARS
        )
        return (
            0
            if too_short or element.suspicion == BoilerplateLevel.CERTAIN
            else _BOILERPLATE_WEIGHT
        )

    # If a page uses <article> or <main>, also trust its markup for comment sections, however long they are.
    # Explicitly named ones are always excluded; all others are if the article has both a headline and some prose.
    likely_boilerplate = _with_descendants(
        outline, lambda element: element.suspicion >= BoilerplateLevel.NAMED
    )
    candidates = [
        element for element in outline.elements if element not in likely_boilerplate
    ]
    article_elements = [element for element in candidates if element.in_article]
    if any(element.in_headline for element in article_elements) and any(
        prose_lengths[element] for element in article_elements
    ):
        candidates = article_elements
    if article_elements or any(element.in_main for element in candidates):
        prose_lengths = Counter(
            {element: prose_lengths[element] for element in candidates}
        )
    content_path = set(
        _majority_path(
            outline, _subtree_totals(outline, prose_lengths, get_weight), get_weight
        )
    )
    return _with_descendants(
        outline,
        lambda element: element.suspicion > BoilerplateLevel.NONE
        and element not in content_path,
    )


def _find_outside_landmark(outline: Outline, removed: set[Element]) -> set[Element]:
    """Return the elements outside ``<article>``, falling back to ``<main>``, if that landmark has enough prose."""
    remaining = [element for element in outline.elements if element not in removed]
    prose_lengths = _direct_prose_lengths(
        outline, lambda element: element not in removed
    )
    prose_lengths.update(
        dict.fromkeys(
            [element for element in remaining if element.tag == "h1"][:1],
            _HEADLINE_CHARS,
        )
    )

    def sum_prose(is_inside: Callable[[Element], bool]) -> int:
        return sum(
            length for element, length in prose_lengths.items() if is_inside(element)
        )

    landmark_predicates = [
        lambda element: element.in_article,
        lambda element: element.in_main,
    ]
    if sum_prose(
        lambda element: element.in_main and not element.in_article
    ) > sum_prose(landmark_predicates[0]):
        del landmark_predicates[0]
    for is_inside in landmark_predicates:
        if (
            any(map(is_inside, remaining))
            and sum_prose(is_inside) >= _MIN_LANDMARK_SHARE * prose_lengths.total()
        ):
            return {element for element in remaining if not is_inside(element)}
    return set()


def extract_content_blocks(
    outline: Outline, template_hashes: Collection[int], use_markup: bool
) -> list[str]:
    """Return the text of each block, excluding boilerplate and subtrees whose hashes are in ``template_hashes``.

    The *main container* is the innermost element that contains most of the prose. If most of its prose matches
    ``template_hashes``, the page is a duplicate or near-duplicate of another, so template removal is skipped.
    """
    boilerplate = _find_boilerplate(outline) if use_markup else set()
    outside_landmark = (
        _find_outside_landmark(outline, boilerplate) if use_markup else set()
    )
    removed = boilerplate | outside_landmark

    prose_lengths = _direct_prose_lengths(
        outline, lambda element: element not in removed
    )
    totals = _subtree_totals(outline, prose_lengths)
    *_, main_container = _majority_path(
        outline, totals, lambda element: element.tag not in PROSE_TAGS
    )
    main_elements = _with_descendants(
        outline, lambda element: element is main_container
    )
    template_elements = _with_descendants(
        outline, lambda element: element.key in template_hashes
    )
    if (
        2 * sum(prose_lengths[element] for element in main_elements & template_elements)
        <= totals[main_container]
    ):
        removed |= template_elements

    texts = []
    for block in outline.blocks:
        runs = [(element, text) for element, text in block if element not in removed]
        text = " ".join("".join(text for _, text in runs).split())
        if not text:
            continue
        skip_link_density_check = (
            not use_markup
            or outside_landmark
            or (main_container.parent and runs[0][0] in main_elements)
        )
        link_chars = sum(
            len(text.strip())
            for element, text in runs
            if element.in_link and not element.in_headline
        )
        if (
            skip_link_density_check
            or text.endswith(_SENTENCE_ENDS)
            or link_chars <= _MAX_LINK_SHARE * len(text)
        ):
            texts.append(text)
    return texts
