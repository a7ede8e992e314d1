"""Main text extraction from web pages by scoring the HTML tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. An element's score is discounted by its link density. The article consists of the
highest-scoring container plus any siblings that score well or look like prose.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column

from isohyet.llm.html_tree import Element, PageTree
from isohyet.llm.text import map_texts

# Class and id keywords that indicate content, likely boilerplate, and unconditional boilerplate (of any length).
_CONTENT_NAMES = frozenset("article body content entry main post story text".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert aside banner breadcrumb breadcrumbs copyright crumbs foot "
    "footer header legal login masthead menu modal nav navbar navigation notice overlay pager pagination popup promo "
    "recommended related share sharing side sidebar signup social sponsor sponsored tags toolbar topbar widget".split()
)
_ALWAYS_BOILERPLATE_NAMES = frozenset(
    "comment consent cookie discussion gdpr newsletter replies reply respond responses subscribe".split()
)
_CONTENT_TAGS = frozenset({"article", "main"})
_PAGE_TAGS = frozenset({"", "html", "body"})
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Body text elements. They contribute to their container's score and are not candidates themselves.
_TEXT_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 3, 1 / 6, 1 / 9)
_CONTENT_TAG_BONUS = 25
_CONTENT_NAME_BONUS = 10
_CHARS_PER_POINT = 100

# A sibling is included if it reaches this fraction of the best score, or is a long paragraph with few links.
_SIBLING_SCORE_RATIO = 0.2
_PROSE_CHARS = 80
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.5


def main_text(html: Column | str) -> Column:
    """Extract a page's article, one block per line in page order, with entities decoded and whitespace collapsed.

    Menus, page headers and footers, sidebars, notices, adverts, forms, scripts, styles and comments are
    removed; a ``<br>`` ends a block. Null, empty or boilerplate-only HTML returns an empty string.
    Pages are parsed in full regardless of malformed markup, length or depth. Ties go to the first container.
    """
    return map_texts(html, _extract_articles, pa.string())


def extract_article(html: str) -> str:
    """Extract the article text from a single page. See :func:`main_text`."""
    page = _ScoredPage(PageTree(html))
    blocks = (
        block
        for part in page.article_parts()
        for block in page.blocks[part.first_block : part.end_block]
    )
    return "\n".join(
        block.text for block in blocks if block.element not in page.dropped
    )


def _extract_articles(pages: list[bytes]) -> list[str]:
    return [extract_article(page.decode(errors="replace")) for page in pages]


class _ScoredPage:
    """A page's container scores, plus the ``dropped`` elements that are excluded wherever they appear."""

    def __init__(self, tree: PageTree):
        self.blocks = tree.blocks
        self._elements = tree.elements
        self.dropped = _find_boilerplate(tree)
        flagged_blocks = [
            (block, block.element not in self.dropped) for block in self.blocks
        ]
        self._chars_before = [
            0,
            *accumulate(len(block.text) * is_kept for block, is_kept in flagged_blocks),
        ]
        self._links_before = [
            0,
            *accumulate(
                block.link_chars * is_kept for block, is_kept in flagged_blocks
            ),
        ]
        self._container_of = {}
        for element in self._elements:
            self._container_of[element] = (
                self._container_of[element.parent]
                if self._is_text(element)
                else element
            )

        raw_scores = defaultdict(float)
        for block in (block for block, is_kept in flagged_blocks if is_kept):
            score = (
                1
                + block.text.count(",")
                + block.text.count("，")
                + len(block.text) / _CHARS_PER_POINT
            )
            for container, weight in zip(
                self._containers(block.element), _ANCESTOR_WEIGHTS
            ):
                raw_scores[container] += score * weight
        self._scores = {
            element: (raw_scores[element] + _content_bonus(element))
            * (1 - self._link_density(element))
            for element in self._elements
            if element in raw_scores
        }

    def article_parts(self) -> list[Element]:
        """Return the highest-scoring container and its related siblings, in page order."""
        best = max(self._scores, key=self._scores.get, default=None)
        if best is None or not self._scores[best]:
            return []
        self._drop_menus_in(best)
        # If a wrapper holds no text besides the container, use the wrapper's siblings instead.
        outer = best
        while (
            outer.parent
            and self._chars(outer.parent) == self._chars(best)
            and outer.tag not in _CONTENT_TAGS
        ):
            outer = outer.parent
        if article := next(
            (
                element
                for element in self._containers(outer)
                if element.tag == "article"
            ),
            None,
        ):
            outer = article
        siblings = (
            element for element in self._elements if element.parent is outer.parent
        )
        return [
            element
            for element in siblings
            if element is outer or self._belongs(element, outer, best)
        ]

    def _belongs(self, sibling: Element, outer: Element, best: Element) -> bool:
        if (
            not self._chars(sibling)
            or self._link_density(sibling) > _PROSE_LINK_DENSITY
        ):
            return False
        has_same_markup = (sibling.tag, sibling.names) == (outer.tag, outer.names)
        has_high_score = (
            self._scores.get(sibling, 0) >= _SIBLING_SCORE_RATIO * self._scores[best]
        )
        if outer.tag in _CONTENT_TAGS:
            return has_same_markup and has_high_score
        if self._is_text(sibling):
            is_headline = (
                sibling.tag in _HEADING_TAGS and sibling.first_block < outer.first_block
            )
            # Short text at the top level, or next to a container marked as content, is treated as boilerplate.
            is_enclosed = (
                sibling.tag != "div"
                and outer.parent.tag not in _PAGE_TAGS
                and not _content_bonus(outer)
            )
            return (
                is_headline
                or is_enclosed
                or (sibling.tag == "p" and self._chars(sibling) >= _PROSE_CHARS)
            )
        return has_high_score or (
            has_same_markup and (bool(outer.names) or outer.tag == "section")
        )

    def _is_text(self, element: Element) -> bool:
        """Return whether an element is body text, including a plain ``div`` used as a paragraph."""
        if (
            element.tag == "div"
            and element.end_block - element.first_block == 1
            and not _content_bonus(element)
        ):
            return self.blocks[element.first_block].element is element
        return element.tag in _TEXT_TAGS

    def _drop_menus_in(self, best: Element) -> None:
        """Drop lists and containers that are mostly links, but not linked headings, sentences or list items."""
        best_ancestors = set(self._containers(best))
        for element in self._elements:
            can_drop = (
                element.tag in ("ul", "ol", "dl", "div", "section", "table")
                and element not in best_ancestors
            )
            if element.parent in self.dropped or (
                can_drop and self._link_density(element) > _MENU_LINK_DENSITY
            ):
                self.dropped.add(element)

    def _chars(self, element: Element) -> int:
        return (
            self._chars_before[element.end_block]
            - self._chars_before[element.first_block]
        )

    def _link_density(self, element: Element) -> float:
        link_chars = (
            self._links_before[element.end_block]
            - self._links_before[element.first_block]
        )
        return link_chars / max(self._chars(element), 1)

    def _containers(self, element: Element | None) -> Iterator[Element]:
        """Yield the element and its ancestors, innermost first, skipping body text elements."""
        while element:
            yield (container := self._container_of[element])
            element = container.parent


def _content_bonus(element: Element) -> int:
    if element.tag in _CONTENT_TAGS:
        return _CONTENT_TAG_BONUS
    return _CONTENT_NAME_BONUS if element.names & _CONTENT_NAMES else 0


def _find_boilerplate(tree: PageTree) -> set[Element]:
    """Return the elements whose tag, class or id marks them as boilerplate, and their descendants.

    Page-level wrappers, such as a ``with-sidebar`` layout or a form around the whole page, are exempt.
    A wrapper contains an element that is marked as content and holds much of the page's text.
    """
    chars_before = [0, *accumulate(len(block.text) for block in tree.blocks)]
    wrappers = set()
    for element in reversed(tree.elements):
        is_large = (
            3 * (chars_before[element.end_block] - chars_before[element.first_block])
            > chars_before[-1]
        )
        if (
            element in wrappers
            or element.tag == "main"
            or (is_large and _content_bonus(element))
        ):
            wrappers.add(element.parent)

    dropped, in_article = set(), set()
    for element in tree.elements:
        if element.tag in _CONTENT_TAGS or element.parent in in_article:
            in_article.add(element)
        markers = element.names & _BOILERPLATE_NAMES | {element.tag} & {
            "form",
            "header",
        }
        # Keep an article's own header, since it contains the headline.
        if element in in_article or element.names & {
            "article",
            "entry",
            "post",
            "story",
        }:
            markers -= {"header"}
        is_exempt = element in wrappers or element.tag in _CONTENT_TAGS
        is_boilerplate = element.names & _ALWAYS_BOILERPLATE_NAMES or (
            markers and not is_exempt
        )
        if element.parent in dropped or (
            is_boilerplate and element.tag not in _PAGE_TAGS
        ):
            dropped.add(element)
    return dropped
