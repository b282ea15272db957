"""Extract the main text of web pages by scoring the DOM tree.

Boilerplate is removed first. Each remaining paragraph is scored by length and comma count, and the
score is propagated to its ancestors. A container's total is then discounted by its link density.
The article is the top-scoring container plus any siblings that appear to continue it.
"""

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from matchform.llm.arrays import map_chunks
from matchform.llm.columns import text_or_empty
from matchform.llm.html_tree import HEADING_TAGS, Element, Page

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sidebar social sponsor sponsored
    subscribe widget""".split()
)
# Tags, roles and words that indicate article content.
CONTENT_WORDS = frozenset("article content entry main post story".split())
CONTENT_BONUS = 25
# Weights for propagating a paragraph's score to its container, that container's parent, and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Fraction of the top container's score that a sibling needs to be included on score alone.
SIBLING_SCORE_RATIO = 0.2

_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption li ol p pre ul".split()
)
_LINK_CONTAINER_TAGS = frozenset("div dl ol section table ul".split())
# Class names like "has-sidebar" or "tag-cookies" are modifiers and don't identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class _Paragraph(NamedTuple):
    element: int
    text: str
    linked: int


def _attribute_words(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    values = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "role")
    )
    return set(re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", values)))


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
        )
    )


def _subtree_totals(elements: list[Element], values) -> list[float]:
    """Sum the (element index, value) pairs over each element's subtree."""
    totals = [0] * len(elements)
    for index, value in values:
        totals[index] += value
    for index in range(len(elements) - 1, 0, -1):
        totals[elements[index].parent] += totals[index]
    return totals


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag boilerplate elements and their descendants.

    Forms and elements with boilerplate-like names are exempt if they wrap the page, i.e. contain
    the main heading or region and most of the text. A header inside an article is also exempt
    because it contains the headline.
    """
    elements = page.elements
    runs = (run for block in page.blocks for run in block)
    text_lengths = _subtree_totals(
        elements, ((run.element, len(run.text.strip())) for run in runs)
    )
    landmarks = (
        (index, 1) for index, elem in enumerate(elements) if elem.tag in ("h1", "main")
    )
    landmarks = _subtree_totals(elements, landmarks)
    in_boilerplate, in_article = [False], [False]
    for index, element in enumerate(elements[1:], 1):
        words = _attribute_words(element) | {element.tag}
        in_article.append(
            in_article[element.parent] or element.tag in ("article", "main")
        )
        is_page_header = "header" in words and not in_article[index]
        is_suspect = element.tag == "form" or bool(words & BOILERPLATE_WORDS)
        is_wrapper = landmarks[index] > 0 and 2 * text_lengths[index] > text_lengths[0]
        should_drop = (
            _is_boilerplate(element)
            or is_page_header
            or (is_suspect and not is_wrapper)
        )
        in_boilerplate.append(in_boilerplate[element.parent] or should_drop)
    return in_boilerplate


def _extract_paragraphs(page: Page) -> list[_Paragraph]:
    in_boilerplate = _flag_boilerplate(page)
    paragraphs = []
    for block in page.blocks:
        runs = [run for run in block if not in_boilerplate[run.element]]
        if text := " ".join("".join(run.text for run in runs).split()):
            link_length = sum(
                len(" ".join(run.text.split())) for run in runs if run.linked
            )
            paragraphs.append(
                _Paragraph(page.elements[runs[0].element].block, text, link_length)
            )
    return paragraphs


def _score_containers(
    elements: list[Element], paragraphs: list[_Paragraph]
) -> list[float]:
    """Score each container as a weighted sum of its descendant paragraphs' scores."""
    nearest_container = [0]
    for index, element in enumerate(elements[1:], 1):
        is_container = element.block == index and element.tag not in _PARAGRAPH_TAGS
        nearest_container.append(
            index if is_container else nearest_container[element.parent]
        )
    scores = [0.0] * len(elements)
    for index, text, _ in paragraphs:
        score = (
            min(len(text) / 25, 1)
            + min(len(text) / 100, 3)
            + sum(map(text.count, ",，、،"))
        )
        for weight in ANCESTOR_WEIGHTS:
            index = nearest_container[index]
            scores[index] += weight * score
            if not index:
                break
            index = elements[index].parent
    return scores


def _find_article_root(
    elements: list[Element], index: int, text_lengths: list[float]
) -> int:
    """Walk up to the enclosing ``<article>``, if any, or else through wrappers that add no text."""
    ancestor = index
    while ancestor and elements[ancestor].tag != "article":
        ancestor = elements[ancestor].parent
    index = ancestor or index
    while (
        index
        and text_lengths[elements[index].parent] == text_lengths[index]
        and elements[index].tag != "article"
    ):
        index = elements[index].parent
    return index


def _flag_article_elements(
    elements: list[Element], paragraphs: list[_Paragraph]
) -> list[bool]:
    """Flag the elements that belong to the article."""
    text_lengths = _subtree_totals(
        elements, ((p.element, len(p.text)) for p in paragraphs)
    )
    link_lengths = _subtree_totals(
        elements, ((p.element, p.linked) for p in paragraphs)
    )
    link_density = [
        linked / max(total, 1) for linked, total in zip(link_lengths, text_lengths)
    ]
    scores = _score_containers(elements, paragraphs)

    def score_candidate(index: int) -> float:
        has_content_word = bool(
            (_attribute_words(elements[index]) | {elements[index].tag}) & CONTENT_WORDS
        )
        return (scores[index] + CONTENT_BONUS * has_content_word) * (
            1 - link_density[index]
        )

    top_candidate = max(
        (index for index, score in enumerate(scores) if score), key=score_candidate
    )
    min_sibling_score = max(SIBLING_SCORE_RATIO * scores[top_candidate], 5)
    article_root = _find_article_root(elements, top_candidate, text_lengths)

    def continues_article(index: int) -> bool:
        element = elements[index]
        article = elements[article_root]
        if (
            element.parent != article.parent
            or article.tag == "article"
            or link_density[index] > 0.25
        ):
            return False
        signature, article_signature = (
            (elem.tag, elem.attributes.get("class")) for elem in (element, article)
        )
        is_similar = signature == article_signature and signature != ("div", None)
        meets_threshold = scores[index] * (1 - link_density[index]) >= min_sibling_score
        return element.tag in _PARAGRAPH_TAGS or is_similar or meets_threshold

    in_article = [article_root == 0 and link_density[0] <= 0.5]
    for index, element in enumerate(elements[1:], 1):
        is_selected = (
            in_article[element.parent]
            or index == article_root
            or continues_article(index)
        )
        in_article.append(
            is_selected
            and not (element.tag in _LINK_CONTAINER_TAGS and link_density[index] > 0.5)
        )
    return in_article


def article_text(html: str) -> str:
    """Extract the main text of a single page. See ``main_text`` for details."""
    page = Page(html.removeprefix("\N{BYTE ORDER MARK}"))
    paragraphs = _extract_paragraphs(page)
    in_article = _flag_article_elements(page.elements, paragraphs) if paragraphs else []
    return "\n".join(
        paragraph.text for paragraph in paragraphs if in_article[paragraph.element]
    )


def main_text(html: Column | str) -> Column:
    """Extract each page's article text, without markup, menus, ads, comments or other boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order; ``<br>`` also ends a block. Ties between containers go to the
    first. Malformed HTML never raises, and a null page or one without an article yields an empty
    string. There is no limit on page length or nesting depth. Pages are processed independently, so
    duplicate rows get identical results, other columns are ignored, and empty input stays empty.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(map(article_text, pages.to_pylist()), pa.string())

    return map_chunks(text_or_empty(html), extract, "string")
