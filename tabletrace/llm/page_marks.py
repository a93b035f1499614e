"""Detect page boilerplate from HTML tags, attributes and headings."""

from __future__ import annotations

import re

from tabletrace.llm.html_blocks import HEADING_TAGS, Element, Page

# Tags and class, id and role keywords that identify page sections.
CONTENT_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Sections containing user comments or teasers for other pages, often as `article` elements.
_COLLECTION_WORDS = frozenset(
    """aside comment commentlist comments complementary discussion disqus recommended related
    replies reply respond side sidebar""".split()
)
_BOILERPLATE_WORDS = _COLLECTION_WORDS | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr
    login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup
    promo search share sharing signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Headings that introduce a boilerplate section.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"""(?:\d+\ |no\ |readers?'?\ )?(?:comments?|comentarios|commentaires|kommentare)(?:\ \(\d+\))?
      | \d+\ (?:replies|responses) | leave\ a\ (?:comment|reply)
      | related\ (?:articles|posts|stories) | advertisement""",
    re.IGNORECASE | re.VERBOSE,
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names like `has-sidebar` or `tag-social` describe an element's features or topic, not its role.
_DESCRIPTIVE_NAME_PATTERN = re.compile(
    r"(?<![^\s_-])(?:(?:has|no|with|without|tag|category)[-_]\S*|comments[-_](?:open|closed))"
)


def extract_name_words(element: Element) -> frozenset[str]:
    """Return the element's tag and the lowercased words in its class, role, itemprop and id."""
    if not element.attributes:
        return frozenset([element.tag])
    # Skip heading ids, which just repeat the heading text.
    keys = ("class", "role", "itemprop") + (
        () if element.tag in HEADING_TAGS else ("id",)
    )
    names = _DESCRIPTIVE_NAME_PATTERN.sub(
        "", " ".join(element.attributes.get(key, "") for key in keys)
    )
    return frozenset([element.tag, *map(str.lower, _NAME_WORD_PATTERN.findall(names))])


def flag_boilerplate(page: Page, name_words: list[frozenset[str]]) -> list[bool]:
    """Flag each element inside a boilerplate container, ignoring markers on article wrappers."""
    n_titles = page.totals([page.owner(block).tag == "h1" for block in page.blocks])
    wrappers = _find_article_wrappers(page, name_words, n_titles)
    heading_matches = _find_boilerplate_by_heading(page)
    in_code = page.within([element.tag in ("code", "pre") for element in page.elements])
    in_content = page.within(
        [not words.isdisjoint(CONTENT_WORDS) for words in name_words]
    )
    in_titled_article = page.within(
        [
            element.tag == "article" and n_titles[i] > 0
            for i, element in enumerate(page.elements)
        ]
    )

    def is_boilerplate(index: int, element: Element) -> bool:
        if index in wrappers or in_code[element.parent]:
            return False
        return (
            element.tag in _BOILERPLATE_TAGS
            or not name_words[index].isdisjoint(_BOILERPLATE_WORDS)
            or index in heading_matches
            or element.attributes.get("aria-hidden") == "true"
            or ("header" in name_words[index] and not in_content[index])
            # Treat a nested article as a comment unless it contains the title.
            or (
                element.tag == "article"
                and in_titled_article[index]
                and not n_titles[index]
            )
        )

    return page.within([is_boilerplate(*item) for item in enumerate(page.elements)])


def _find_article_wrappers(
    page: Page, name_words: list[frozenset[str]], n_titles: list[int]
) -> set[int]:
    """Find elements that wrap the article regardless of their names, including unclosed tags.

    A wrapper contains the title and most of the text, the page's primary `main` or `article`, both
    a content column and a sidebar, or (for a form) the entire page including its links.
    """
    chars, link_chars = page.chars, page.link_chars
    in_collection = page.within(
        [not words.isdisjoint(_COLLECTION_WORDS) for words in name_words]
    )
    wrappers = {0}
    content_parents = set()
    sidebar_parents = set()
    article_containers: set[int] = set()
    for index in range(len(page.elements) - 1, 0, -1):
        element = page.elements[index]
        has_most_text = 2 * chars[index] > chars[0]
        has_all_titles = n_titles[index] == n_titles[0] and (
            n_titles[0] > 0 or has_most_text
        )
        content_tags = ("main",) if in_collection[index] else ("main", "article")
        if (
            element.tag in content_tags and has_all_titles
        ) or index in article_containers:
            article_containers |= {index, element.parent}
        has_columns = index in content_parents and index in sidebar_parents
        is_page_form = (
            element.tag == "form" and chars[index] == chars[0] and link_chars[index]
        )
        if has_most_text and (n_titles[index] or has_columns or is_page_form):
            wrappers.add(index)
        if "sidebar" in name_words[index]:
            sidebar_parents.add(element.parent)
        elif (
            has_most_text
            and name_words[index] & CONTENT_WORDS
            and not name_words[index] & _BOILERPLATE_WORDS
        ):
            content_parents.add(element.parent)
    return wrappers | article_containers


def _find_boilerplate_by_heading(page: Page) -> set[int]:
    """Find elements whose first block is a boilerplate heading such as "3 comments"."""
    return {
        page.owner(block).parent
        for index, block in enumerate(page.blocks)
        if page.owner(block).tag in HEADING_TAGS - {"h1"}
        and page.first_blocks[page.owner(block).parent] == index
        and _BOILERPLATE_HEADING_PATTERN.fullmatch(block.text.rstrip(":"))
    }
