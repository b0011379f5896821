"""Classify a page's HTML elements as boilerplate, links or article content based on their markup."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

from parcelmart.llm.markup import Element, Page

# Tags, ARIA roles, and class or id keywords that indicate non-article content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright disclaimer footer gdpr header masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related replies reply respond share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class such as `has-sidebar` or `tag-cookies` describes the page rather than the element itself.
MODIFIER_WORDS = frozenset("category has no tag with without".split())
# A class such as `entry-header` marks the article header, not the site header.
ARTICLE_WORDS = frozenset("article entry post story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class PageRegion(NamedTuple):
    is_furniture: bool = False
    article: Element | None = None
    in_main: bool = False
    in_link: bool = False
    in_header: bool = False
    heading: str = ""

    @property
    def is_title(self) -> bool:
        return bool(self.heading and (self.article or self.in_main))

    @property
    def is_text(self) -> bool:
        """Whether the region is content. Inside a header, only the article title qualifies."""
        return not self.is_furniture and (not self.in_header or self.is_title)


def classify_elements(page: Page) -> dict[Element, PageRegion]:
    """Map each element to its page region, inheriting properties from its ancestors."""
    signals = {element: _get_boilerplate_signals(element) for element in page.elements}
    for wrapper in _find_page_wrappers(page):
        signals[wrapper] = set()
    regions = {None: PageRegion()}
    for element in page.elements:
        parent_region = regions[element.parent]
        attributes = element.attributes
        regions[element] = PageRegion(
            is_furniture=parent_region.is_furniture
            or bool(signals[element] - {"header"}),
            article=parent_region.article
            or (
                element
                if _is_article(element) and not parent_region.in_header
                else None
            ),
            in_main=parent_region.in_main or _is_main(element),
            in_link=parent_region.in_link
            or element.tag == "a"
            and "href" in attributes,
            in_header=parent_region.in_header or "header" in signals[element],
            heading=element.tag if element.tag in HEADINGS else parent_region.heading,
        )
    return regions


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _get_boilerplate_signals(element: Element) -> set[str]:
    """Return the tag, role, visibility and keyword signals that mark an element as boilerplate."""
    signals = {element.tag} & BOILERPLATE_TAGS
    attributes = element.attributes
    if not attributes or element.tag in ("html", "body"):
        return signals
    signals |= {attributes.get("role")} & BOILERPLATE_ROLES
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        signals.add("hidden")
    # Ignore heading ids: they are usually slugs of the heading text and can contain any keyword.
    element_id = "" if element.tag in HEADINGS else attributes.get("id", "")
    for name in [*attributes.get("class", "").split(), element_id]:
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if not words & MODIFIER_WORDS:
            signals |= words & BOILERPLATE_WORDS
        if words & ARTICLE_WORDS:
            signals.discard("header")
    return signals


def _find_page_wrappers(page: Page) -> list[Element]:
    """Find elements that wrap the whole page, such as a page-level form, and so are never boilerplate.

    A wrapper contains either the main element, or an h1, paragraphs and more than half of the text.
    """
    char_counts = Counter()
    subtree_tags = {element: set() for element in page.elements}
    for run in page.runs:
        char_counts[run.element] += len(run.text.strip())
    for element in reversed(page.elements[1:]):
        subtree_tags[element] |= (
            {"main"} if _is_main(element) else {element.tag} & {"h1", "p"}
        )
        subtree_tags[element.parent] |= subtree_tags[element]
        char_counts[element.parent] += char_counts[element]
    threshold = char_counts[page.elements[0]] / 2
    candidates = (
        element
        for element in page.elements
        if element.tag == "form" or element.tag not in BOILERPLATE_TAGS
    )
    return [
        node
        for node in candidates
        if "main" in subtree_tags[node]
        or len(subtree_tags[node]) == 2
        and char_counts[node] > threshold
    ]
