"""Extract the main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

Each element's density is its characters per tag, penalized for links. The element with the highest
sum of child densities locates the main content. The minimum density on the path from the body to
that element is the threshold other parts of the page must meet to also count as content.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.html_furniture import find_boilerplate, get_title_path
from kinfold.llm.html_tree import (
    ARTICLE_TAGS,
    BLOCK_TAGS,
    CONTAINER_TAGS,
    PARAGRAPH_TAGS,
    Element,
    parse_page,
    get_ancestor_path,
)
from kinfold.llm.runtime import with_arrow_columns

# A list or container inside the article is a menu if its fraction of link text exceeds this.
MENU_LINK_RATIO = 0.8

# Paragraphs next to the title count as the article if they exceed this fraction of the page's text.
MIN_ARTICLE_RATIO = 1 / 3

_MENU_TAGS = frozenset({"div", "ol", "section", "td", "ul"})
_TABLE_PARTS = frozenset({"table", "tbody", "tfoot", "thead", "tr"})
_LINE_BREAK = "\N{LINE SEPARATOR}"
_BLANK_LINE = re.compile(rf"{_LINE_BREAK}\s*{_LINE_BREAK}")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from ``html`` into a ``text`` column, with blank lines between blocks.

    Each page is parsed whole and independently, so there is no shuffle and duplicate rows are
    preserved. Null pages, empty pages and pages with no article produce an empty string. Ties
    between subtrees go to the first in document order. Other columns pass through, but an existing
    ``text`` column is overwritten.
    """
    return with_arrow_columns(
        pages, [F.col("html").cast("string")], _extract_text_batch, "text string"
    )


def _extract_text_batch(pages: pa.Array) -> list[list[str]]:
    return [[extract_page_text(html or "") for html in pages.to_pylist()]]


def extract_page_text(html: str) -> str:
    """Extract the main text from a single page."""
    elements = parse_page(html)
    boilerplate_ids = find_boilerplate(elements)
    stats = compute_element_stats(elements, boilerplate_ids)
    root_ids = _find_content_roots(elements, stats)
    menu_ids = {
        element.number
        for element in elements
        if _is_menu(element, stats[element.number])
    }
    return _render_text(elements[0], root_ids, boilerplate_ids | menu_ids)


@dataclass(slots=True)
class ElementStats:
    """Character counts, tag counts and text density for an element, including its descendants."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def compute_element_stats(
    elements: list[Element], excluded_ids: set[int]
) -> list[ElementStats]:
    """Compute each element's character and tag counts, density and sum of child densities."""
    stats = [ElementStats() for _ in elements]
    included = [element for element in elements if element.number not in excluded_ids]
    for element in reversed(included):
        element_stats = stats[element.number]
        element_stats.chars += element.own_chars()
        is_link = element.tag == "a" and "href" in element.attributes
        if is_link:
            element_stats.link_chars = element_stats.chars
        if element.number:
            parent_stats = stats[element.parent]
            parent_stats.chars += element_stats.chars
            parent_stats.link_chars += element_stats.link_chars
            parent_stats.tags += element_stats.tags + 1
            parent_stats.link_tags += element_stats.link_tags + is_link
    page_link_ratio = max(stats[0].link_chars, 1) / max(stats[0].chars, 1)
    for element in included:
        element_stats = stats[element.number]
        element_stats.density = composite_density(element_stats, page_link_ratio)
        if element.number:
            stats[element.parent].density_sum += element_stats.density
    return stats


def composite_density(stats: ElementStats, page_link_ratio: float) -> float:
    """Return characters per tag, penalized by the proportion of link characters and link tags."""
    if not stats.chars:
        return 0.0
    tag_count = max(stats.tags, 1)
    inverse_link_ratio = (
        stats.chars / max(stats.link_chars, 1) * tag_count / max(stats.link_tags, 1)
    )
    link_weight = (
        stats.chars / max(stats.chars - stats.link_chars, 1) * stats.link_chars
    )
    log_base = math.log(link_weight + page_link_ratio * stats.chars + math.e)
    return stats.chars / tag_count * math.log(inverse_link_ratio, log_base)


def _is_menu(element: Element, stats: ElementStats) -> bool:
    is_link_heavy = (
        stats.link_tags > 1 and stats.link_chars > MENU_LINK_RATIO * stats.chars
    )
    return is_link_heavy and element.tag in _MENU_TAGS


def _find_content_roots(elements: list[Element], stats: list[ElementStats]) -> set[int]:
    """Return the root ids of the subtrees that make up the article."""
    densest_ids = _find_densest_descendants(elements, stats)
    title_path = get_title_path(elements)
    path = get_ancestor_path(
        elements, elements[densest_ids[_find_search_root(title_path, stats)]]
    )
    threshold = min(stats[element.number].density for element in path)
    article = _find_article_container(path, stats)
    has_title = article in title_path
    paragraph_counts = Counter(
        element.parent for element in elements if element.tag in PARAGRAPH_TAGS
    )

    def is_continuation(element: Element, root: Element) -> bool:
        if article.tag in ARTICLE_TAGS:
            return element.tag == "article"
        # Treat content before the title, or an isolated block after its container, as a notice.
        return not has_title or (
            root.number > article.number
            and not _is_isolated_block(root, paragraph_counts)
        )

    ancestor_ids = {
        element.number for element in get_ancestor_path(elements, article)[1:]
    }
    root_ids = {article.number}
    visited_ids = set(ancestor_ids)
    for element in elements:
        is_candidate = (
            element.parent in visited_ids and element.number not in ancestor_ids
        )
        if (
            is_candidate
            and element is not article
            and stats[element.number].density >= threshold
        ):
            visited_ids.add(element.number)
            densest = elements[densest_ids[element.number]]
            is_prose = (
                element.tag in PARAGRAPH_TAGS
                or stats[densest.number].density_sum > threshold
            )
            root = densest if densest.tag in CONTAINER_TAGS else element
            if is_prose and is_continuation(element, root):
                root_ids.add(root.number)
    return root_ids


def _find_search_root(title_path: list[Element], stats: list[ElementStats]) -> int:
    """Return the id of the element to search for the main content.

    Prefer a container with the title and its paragraphs, falling back to the body. Unless it is an
    ``article`` element, its paragraphs must exceed ``MIN_ARTICLE_RATIO`` of the page's non-link text.
    """

    def count_paragraph_chars(container: Element) -> int:
        return sum(
            stats[child.number].chars
            for child in container.children()
            if child.tag == "p"
        )

    candidate = max(title_path, key=count_paragraph_chars, default=None)
    if candidate is None:
        return 0
    page_stats = stats[0]
    min_chars = (
        0
        if candidate.tag == "article"
        else MIN_ARTICLE_RATIO * (page_stats.chars - page_stats.link_chars)
    )
    return candidate.number if count_paragraph_chars(candidate) > min_chars else 0


def _is_isolated_block(root: Element, paragraph_counts: Counter) -> bool:
    """Return whether a subtree is a single block with no sibling paragraphs."""
    if root.tag in PARAGRAPH_TAGS:
        return paragraph_counts[root.parent] == 1
    return sum(child.tag in BLOCK_TAGS for child in root.children()) < 2


def _find_article_container(path: list[Element], stats: list[ElementStats]) -> Element:
    """Return the densest element's container, since one long paragraph can outscore its article.

    Prefer an ``article`` or ``main`` element, then a nearby container that also includes the title,
    then the nearest container.
    """
    containers = [
        element for element in path if element.tag in CONTAINER_TAGS - _TABLE_PARTS
    ]
    articles = [container for container in containers if container.tag in ARTICLE_TAGS]
    title_containers = [
        container
        for container in containers[:-1][:2]
        if any(_is_title(child, stats[child.number]) for child in container.children())
    ]
    return [*articles, *title_containers, *containers][0]


def _is_title(element: Element, stats: ElementStats) -> bool:
    """Return whether an element is an ``h1``, or wraps a single ``h1`` and is not a linked logo."""
    block_tags = [child.tag for child in element.children() if child.tag in BLOCK_TAGS]
    return element.tag == "h1" or (
        block_tags == ["h1"] and stats.chars > stats.link_chars
    )


def _find_densest_descendants(
    elements: list[Element], stats: list[ElementStats]
) -> list[int]:
    """For each subtree, return the id of the first element with the highest ``density_sum``."""
    best = [
        (-element_stats.density_sum, element_id)
        for element_id, element_stats in enumerate(stats)
    ]
    for element in reversed(elements[1:]):
        best[element.parent] = min(best[element.parent], best[element.number])
    return [element_id for _, element_id in best]


def _render_text(body: Element, root_ids: set[int], excluded_ids: set[int]) -> str:
    """Render the text of the selected subtrees. Traversal is iterative, so any depth is safe."""
    blocks: list[list[str]] = [[]]
    stack: list[tuple[Element | str | None, bool]] = [(body, False)]
    while stack:
        node, is_selected = stack.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            if is_selected:
                blocks[-1].append(node)
        else:
            if node.tag in BLOCK_TAGS:
                blocks.append([])
                stack.append((None, False))
            elif node.tag == "br":
                blocks[-1].append(_LINE_BREAK)
            if node.number not in excluded_ids:
                is_selected = is_selected or node.number in root_ids
                stack.extend((child, is_selected) for child in reversed(node.content))
    paragraphs = (
        text for block in blocks for text in _BLANK_LINE.split("".join(block))
    )
    return "\n\n".join(filter(None, (" ".join(text.split()) for text in paragraphs)))
