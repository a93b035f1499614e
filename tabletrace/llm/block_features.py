"""Features for classifying the text blocks of a page as article content or boilerplate."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from enum import IntEnum

import numpy as np

from tabletrace.llm.html_blocks import HEADING_TAGS, Page
from tabletrace.llm.page_marks import (
    CONTENT_WORDS,
    flag_boilerplate,
    extract_name_words,
)

# Block features and their prior weights: the log-odds each one contributes before fitting.
PRIOR_WEIGHTS = {
    "constant": -2.5,
    "log_length": 0.6,
    "link_share": -5.0,
    "link_share_around": -4.0,
    "ends_sentence": 0.4,
    "is_paragraph": 0.4,
    "is_heading": 0.5,
    "is_title": 4.0,
    "precedes_title": -3.0,
    "in_body": 4.0,
    "in_signed_post": -5.0,
    "claims_copyright": -5.0,
}

_PARAGRAPH_TAGS = frozenset("blockquote p pre".split())
_SENTENCE_ENDS = tuple('.!?…。！？"”»')
# Scoring parameters for finding the densest element: the fraction of a group of similar children's
# score that propagates to their parent, the multipliers for a title, an article tag and a user
# post, and the text length after which further text has half the weight, since comments follow
# the article.
_PARENT_SHARE = 0.6
_TITLE_FACTOR = 4.0
_ARTICLE_FACTOR = 4.0
_POST_FACTOR = 0.1
_DECAY_CHARS = 1500
_SHORT_LINE_CHARS = 60


class MarkupLabel(IntEnum):
    """A block's label, derived from its surrounding markup."""

    BOILERPLATE = 0
    OUTSIDE_ARTICLE = 1
    NONE = 2
    ARTICLE = 3


def extract_block_features(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's features, in `PRIOR_WEIGHTS` order, and its `MarkupLabel`."""
    layout = _PageLayout(page)
    in_body = layout.body_blocks()
    in_article = layout.beneath(layout.article)
    in_post = layout.in_signed_posts()
    features, labels = [], []
    for block_idx, block in enumerate(page.blocks):
        owner = page.owner(block)
        features.append(
            (
                1.0,
                min(max(math.log(len(block.text) / _SHORT_LINE_CHARS), -1.5), 1.5),
                block.link_chars / len(block.text),
                page.link_chars[owner.parent] / page.chars[owner.parent],
                block.text.endswith(_SENTENCE_ENDS),
                owner.tag in _PARAGRAPH_TAGS,
                owner.tag in HEADING_TAGS,
                block_idx == layout.title,
                block_idx < layout.title,
                in_body[block_idx],
                in_post[block.element],
                "©" in block.text and len(block.text) < 300,
            )
        )
        if layout.is_boilerplate[block.element]:
            labels.append(MarkupLabel.BOILERPLATE)
        elif layout.article and in_article[block.element]:
            labels.append(MarkupLabel.ARTICLE)
        elif not layout.article or block_idx == layout.title or in_body[block_idx]:
            labels.append(MarkupLabel.NONE)
        else:
            labels.append(MarkupLabel.OUTSIDE_ARTICLE)
    return np.array(features, float).reshape(-1, len(PRIOR_WEIGHTS)), np.array(
        labels, int
    )


class _PageLayout:
    """The location of a page's main content.

    `densest` is the element that directly contains the most non-link text, `article` its enclosing
    content container (0 if there is none), and `title` its title block (-1 if there is none).
    """

    def __init__(self, page: Page) -> None:
        self._page = page
        self._elements = page.elements
        self._blocks = page.blocks
        self._names = [extract_name_words(element) for element in page.elements]
        self._tags = [page.owner(block).tag for block in page.blocks]
        self._n_blocks = page.totals([1] * len(page.blocks))
        self._is_sentence = [
            block.text.endswith(_SENTENCE_ENDS) for block in page.blocks
        ]
        self._n_sentences = page.totals(self._is_sentence)
        self.is_boilerplate = flag_boilerplate(page, self._names)
        is_title = [
            tag == "h1" and not self.is_boilerplate[block.element]
            for tag, block in zip(self._tags, page.blocks, strict=True)
        ]
        self._is_post = self._signed_posts()
        self.densest = self._densest(page.totals(is_title))
        self.article = self._article()
        self.title = self._title(is_title)

    def beneath(self, *roots: int) -> list[bool]:
        """Flag each element that is one of `roots` or a descendant of one."""
        root_set = set(roots)
        return self._page.within(
            [elem_idx in root_set for elem_idx in range(len(self._elements))]
        )

    def body_blocks(self) -> list[bool]:
        """Flag each block that is inside the densest element or continues its text.

        If that element's parent starts with the title, the headings and sentences in between are
        the lead, and siblings with the same tag, class and opening heading are further sections.
        """
        parent = self._elements[self.densest].parent
        start = self._page.first_blocks[self.densest]
        sections, lead_blocks = [self.densest], set()
        is_section = parent and self._page.first_blocks[parent] == self.title != start
        if is_section and self._elements[self.densest].tag != "article":
            lead_range = range(self.title + 1, start)
            if not any(
                2 * self._blocks[i].link_chars > len(self._blocks[i].text)
                for i in lead_range
            ):
                lead_blocks = {
                    i
                    for i in lead_range
                    if self._is_sentence[i] or self._tags[i] in HEADING_TAGS
                }
                sections += self._sections_like(self.densest)
        in_section = self.beneath(*sections)
        return [
            in_section[block.element] or i in lead_blocks
            for i, block in enumerate(self._blocks)
        ]

    def in_signed_posts(self) -> list[bool]:
        """Flag each element inside a user post, such as a comment, other than the main article."""
        is_post = list(self._is_post)
        elem_idx = self.densest
        while elem_idx:
            is_post[elem_idx], elem_idx = False, self._elements[elem_idx].parent
        return self._page.within(is_post)

    def _look(self, elem_idx: int) -> tuple[str, str | None]:
        return self._elements[elem_idx].tag, self._elements[elem_idx].attributes.get(
            "class"
        )

    def _sections_like(self, reference_idx: int) -> list[int]:
        """Return sections with the reference's parent, tag, class and opening heading level."""
        opening_tag = self._tags[self._page.first_blocks[reference_idx]]
        return [
            elem_idx
            for elem_idx, block_idx in enumerate(self._page.first_blocks)
            if block_idx is not None
            and self._tags[block_idx] == opening_tag in HEADING_TAGS
            and self._elements[elem_idx].parent == self._elements[reference_idx].parent
            and self._look(elem_idx) == self._look(reference_idx)
        ]

    def _signed_posts(self) -> list[bool]:
        """Flag user posts: a few blocks, no heading, and prose after a linked name or a date."""
        n_headings = self._page.totals([tag in HEADING_TAGS for tag in self._tags])
        n_long_blocks = self._page.totals(
            [len(block.text) >= _SHORT_LINE_CHARS for block in self._blocks]
        )
        is_byline = [
            len(block.text) < _SHORT_LINE_CHARS
            and bool(block.link_chars or re.search(r"\d", block.text))
            for block in self._blocks
        ]
        return [
            elem_idx > 0
            and 1 < self._n_blocks[elem_idx] < 7
            and is_byline[block_idx]
            and not n_headings[elem_idx]
            and self._n_sentences[elem_idx] + n_long_blocks[elem_idx] > 0
            for elem_idx, block_idx in enumerate(self._page.first_blocks)
        ]

    def _densest(self, n_titles: list[int]) -> int:
        scores = self._credits()
        # A title boosts the innermost element that contains both it and a sentence.
        is_titled = [
            bool(n_titles[elem_idx] and self._n_sentences[elem_idx])
            and "header" not in names
            for elem_idx, names in enumerate(self._names)
        ]
        parents_of_titled = {
            e.parent for i, e in enumerate(self._elements) if is_titled[i]
        }
        in_titled = self._page.within(
            [
                titled and elem_idx not in parents_of_titled
                for elem_idx, titled in enumerate(is_titled)
            ]
        )
        articles = [
            i for i, element in enumerate(self._elements) if element.tag == "article"
        ]
        in_article = self.beneath(*articles)
        # An `article` with the page's only title and some text takes priority regardless of length.
        in_main_article = self.beneath(
            *(i for i in articles if 0 < n_titles[0] == n_titles[i] < self._n_blocks[i])
        )

        def rank_key(elem_idx: int) -> tuple[bool, float]:
            factor = (
                _TITLE_FACTOR ** in_titled[elem_idx]
                * _ARTICLE_FACTOR ** in_article[elem_idx]
            )
            return (
                in_main_article[elem_idx] and scores[elem_idx] > 0,
                scores[elem_idx] * factor,
            )

        return max(range(len(scores)), key=rank_key)

    def _credits(self) -> list[float]:
        """Score each element by its own non-link text and that of its similar children."""
        scores = [0.0] * len(self._elements)
        cumulative_chars = _DECAY_CHARS
        for block in self._blocks:
            if not self.is_boilerplate[block.element]:
                owner = self._elements[block.element].owner
                non_link_chars = len(block.text) - block.link_chars
                container = (
                    owner if self._n_blocks[owner] > 1 else self._elements[owner].parent
                )
                scores[container] += math.log1p(non_link_chars / cumulative_chars)
                cumulative_chars += non_link_chars
        child_group_scores: dict[int, Counter] = defaultdict(Counter)
        for elem_idx, element in reversed(list(enumerate(self._elements))):
            scores[elem_idx] += _PARENT_SHARE * max(
                child_group_scores.pop(elem_idx, {}).values(), default=0
            )
            if scores[elem_idx]:
                scores[elem_idx] *= _POST_FACTOR ** self._is_post[elem_idx]
                scores[elem_idx] *= (
                    1 - self._page.link_chars[elem_idx] / self._page.chars[elem_idx]
                )
                # Down-weight labelled posts so that a thread does not score as one long text.
                weight = _POST_FACTOR ** self._opens_with_label(elem_idx)
                child_group_scores[element.parent][self._look(elem_idx)] += (
                    weight * scores[elem_idx]
                )
        return scores

    def _opens_with_label(self, elem_idx: int) -> bool:
        block_idx = self._page.first_blocks[elem_idx]
        is_short = len(self._blocks[block_idx].text) < _SHORT_LINE_CHARS
        return (
            is_short
            and not self._is_sentence[block_idx]
            and self._tags[block_idx] not in HEADING_TAGS
        )

    def _article(self) -> int:
        """Return the nearest `article` around `densest`, else the nearest `CONTENT_WORDS` match."""
        candidates, elem_idx = [], self.densest
        while elem_idx:
            if self._elements[elem_idx].tag == "article":
                return elem_idx
            if not self._names[elem_idx].isdisjoint(CONTENT_WORDS):
                candidates.append(elem_idx)
            elem_idx = self._elements[elem_idx].parent
        return candidates[0] if candidates else 0

    def _title(self, is_title: list[bool]) -> int:
        """Return the first `h1` block in the first half of the article, or the last one before it.

        If none is nearby and the article does not start with a heading, fall back to a lower-level
        heading immediately before it.
        """
        root = self.article or self.densest
        in_article = self.beneath(root)
        start = self._page.first_blocks[root]
        title_idx, chars_seen = -1, 0
        for block_idx, block in enumerate(self._blocks):
            is_fallback_title = (
                block_idx + 1 == start
                and self._tags[block_idx] in HEADING_TAGS
                and self._tags[start] not in HEADING_TAGS
                and not self.is_boilerplate[block.element]
                and title_idx < self._page.first_blocks[self._elements[root].parent]
            )
            if is_title[block_idx] or is_fallback_title:
                title_idx = block_idx
            if in_article[block.element]:
                chars_seen += len(block.text)
                if title_idx == block_idx or 2 * chars_seen > self._page.chars[root]:
                    break
        return title_idx
