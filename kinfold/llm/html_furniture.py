"""Detect page boilerplate from markup, headings and DOM structure.

Text density cannot distinguish a long reader comment or cookie notice from an article paragraph, so
these are excluded before density is computed.
"""

import re

from kinfold.llm.html_tree import (
    ARTICLE_TAGS,
    BLOCK_TAGS,
    HEADING_TAGS,
    NON_TEXT_TAGS,
    Element,
    get_ancestor_path,
)

# Markup that identifies boilerplate: tags, ARIA roles, and keywords in a class or id.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright
    disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply respond share sharing sidebar signup subscribe toolbar
    topbar""".split()
)

# Headings that introduce boilerplate, with digits and punctuation removed.
BOILERPLATE_HEADINGS = frozenset(
    "advertisement|comentarios|comment|commentaires|comments|kommentare|leave a comment|"
    "leave a reply|reader comments|related articles|related posts|related stories|replies|"
    "share this".split("|")
)

# These keywords in a header's class or id mark it as an article header, not a site header.
ARTICLE_WORDS = frozenset("article entry post story".split())

# Maximum length, in characters, of a comment byline or a thread heading.
BYLINE_CHARS = 80

_CONTAINER_TAGS = frozenset({"article", "div", "li", "section"})
_BYLINE_TAGS = frozenset({"a", "cite", "time"})
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LETTERS = re.compile(r"[^\W\d_]+")
# Names such as "has-sidebar" or "tag-menu" are modifiers and do not identify the element's role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:\S*[-_])?(?:category|has|no|tag|with)[-_]\S*"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def find_boilerplate(elements: list[Element]) -> set[int]:
    """Return the ids (``Element.number``) of boilerplate elements and all their descendants."""
    wrapper_ids = _find_article_wrappers(elements)
    comment_ids = _find_unlabelled_comments(elements)
    boilerplate_ids, in_article_ids = set(), set()
    for element in elements[1:]:
        element_id = element.number
        if element.tag in ARTICLE_TAGS or element.parent in in_article_ids:
            in_article_ids.add(element_id)
        if element.parent in boilerplate_ids:
            boilerplate_ids.add(element_id)
        elif element_id not in wrapper_ids and (
            element_id in comment_ids
            or _has_boilerplate_markup(element, element_id in in_article_ids)
            or _has_boilerplate_heading(element)
        ):
            boilerplate_ids.add(element_id)
    return boilerplate_ids


def get_title_path(elements: list[Element]) -> list[Element]:
    """Return the first ``h1`` and its ancestors, innermost first, or an empty list if absent."""
    title = next((element for element in elements if element.tag == "h1"), None)
    return get_ancestor_path(elements, title) if title else []


def _find_article_wrappers(elements: list[Element]) -> set[int]:
    """Return the ids of layout wrappers, which are not boilerplate regardless of their markup.

    These are the ``main`` element, the ``article`` containing the title, their ancestors, and any
    other element that contains both the title and most of the page's paragraphs.
    """
    title_path = get_title_path(elements)
    content_roots = [element for element in title_path if element.tag == "article"][:1]
    content_roots += [element for element in elements if element.tag == "main"][:1]
    paragraph_counts = _subtree_sums(
        elements, [element.tag == "p" for element in elements]
    )
    wrappers = [
        ancestor
        for ancestor in title_path
        if 2 * paragraph_counts[ancestor.number] > paragraph_counts[0]
    ]
    wrappers += [
        ancestor
        for root in content_roots
        for ancestor in get_ancestor_path(elements, root)
    ]
    return {element.number for element in wrappers}


def _subtree_sums(elements: list[Element], values: list[int]) -> list[int]:
    sums = values.copy()
    for element in reversed(elements[1:]):
        sums[element.parent] += sums[element.number]
    return sums


def _has_boilerplate_markup(element: Element, in_article: bool) -> bool:
    tag, attributes = element.tag, element.attributes
    if tag in NON_TEXT_TAGS or tag in BOILERPLATE_TAGS:
        return True
    if not attributes:
        return tag == "header" and not in_article
    # Ignore a heading's id attribute, since it is an anchor generated from the heading text.
    attribute_keys = ["class"] if tag in HEADING_TAGS else ["class", "id"]
    names = " ".join(attributes.get(key) or "" for key in attribute_keys)
    words = {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))
    }
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in BOILERPLATE_ROLES
        or _HIDING_STYLE.search(attributes.get("style") or "") is not None
        or not words.isdisjoint(
            BOILERPLATE_WORDS if tag in BLOCK_TAGS else ADVERT_WORDS
        )
        or (
            "header" in {tag, *words}
            and not in_article
            and words.isdisjoint(ARTICLE_WORDS)
        )
    )


def _has_boilerplate_heading(element: Element) -> bool:
    """Return whether a container starts with a boilerplate subheading such as "12 comments"."""
    children = element.children() if element.tag in _CONTAINER_TAGS else []
    if not children or children[0].tag not in HEADING_TAGS - {"h1"}:
        return False
    heading_text = "".join(
        node for node in children[0].content if isinstance(node, str)
    )
    return " ".join(_LETTERS.findall(heading_text.lower())) in BOILERPLATE_HEADINGS


def _find_unlabelled_comments(elements: list[Element]) -> set[int]:
    """Return the ids of comment threads and nested articles after the article's lead paragraph.

    A post is a container with a short byline followed by a text block. Inside the lead paragraph's
    parent, where Q&A content has the same structure, the byline must also contain an ``a``,
    ``cite`` or ``time`` element.
    """
    title_path = get_title_path(elements)
    candidates = elements[title_path[0].number :] if title_path else elements
    lead = next((element for element in candidates if element.tag == "p"), elements[-1])
    containers = [
        element
        for element in elements[lead.number + 1 :]
        if element.tag in _CONTAINER_TAGS
    ]
    if not containers:
        return set()
    char_counts = _subtree_sums(elements, [element.own_chars() for element in elements])
    byline_tag_counts = _subtree_sums(
        elements, [element.tag in _BYLINE_TAGS for element in elements]
    )
    subtree_sizes = _subtree_sums(elements, [1] * len(elements))
    lead_parent_end = lead.parent + subtree_sizes[lead.parent]
    lead_path = get_ancestor_path(elements, lead)
    article_ids = [
        ancestor.number for ancestor in lead_path if ancestor.tag == "article"
    ]
    article_end = article_ids[0] + subtree_sizes[article_ids[0]] if article_ids else 0

    def is_post(container: Element) -> bool:
        children = [
            child for child in container.children() if char_counts[child.number]
        ]
        if (
            not any(child.tag in {"div", "p"} for child in children[1:])
            or children[0].tag in HEADING_TAGS
        ):
            return False
        may_have_byline = (
            byline_tag_counts[children[0].number] > 0
            or container.number >= lead_parent_end
        )
        return (
            may_have_byline
            and char_counts[children[0].number] <= BYLINE_CHARS
            and not _is_sentence(children[0])
        )

    comment_ids = {
        node.number
        for node in containers
        if node.tag == "article" and node.number < article_end
    }
    threads: dict[int, list[int]] = {}
    for post in filter(is_post, containers):
        threads.setdefault(post.parent, []).append(post.number)
    # On a forum page, the thread containing the lead paragraph is the main content.
    forum_thread_ids = {ancestor.parent for ancestor in lead_path if is_post(ancestor)}
    for thread_id, post_ids in threads.items():
        if len(post_ids) > 1 and thread_id not in forum_thread_ids:
            non_post_chars = char_counts[thread_id] - sum(
                char_counts[post_id] for post_id in post_ids
            )
            has_only_posts = thread_id > lead.number and non_post_chars <= BYLINE_CHARS
            comment_ids.update([thread_id] if has_only_posts else post_ids)
    return comment_ids


def _is_sentence(element: Element) -> bool:
    """Return whether a non-empty element ends with sentence punctuation, unlike a byline."""
    last_node = element.content[-1]
    return isinstance(last_node, str) and last_node.rstrip().endswith((".", "!", "?"))
