"""Extract the main text of web pages using the line-block distribution (text density) method.

With the markup stripped, a page is a sequence of lines. The sliding-window sum of their lengths rises sharply
where the article starts and drops to zero where it ends; menus and link lists stay low. Minified pages
have no line breaks, so lines are derived from the block structure: each block is one line, and
boilerplate and block group boundaries become blank lines.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame

from parcelmart.llm.markup import Element, Page
from parcelmart.llm.page_parts import PageRegion, classify_elements
from parcelmart.llm.workers import row_udf, text_or_empty

_GROUPING_TAGS = frozenset({"div", "section", "td"})
_MIN_NON_LINK_RATIO = 0.2


@dataclass(frozen=True)
class LineBlockConfig:
    """Thresholds for detecting dense ranges of text.

    A range is dense if a window of `window_lines` lines reaches `surge_characters`, or the page maximum if that
    is lower. Ranges with less than `least_share` of the largest range's text are dropped as boilerplate,
    unless semantic markup identifies them as the article.
    """

    window_lines: int = 3
    surge_characters: int = 80
    least_share: float = 0.4


class Line(NamedTuple):
    """The text of one block. `length` counts non-link characters, and is zero if the line is nearly all link text."""

    text: str = ""
    length: int = 0
    element: Element | None = None
    part: PageRegion = PageRegion()


def extract_main_text(
    pages: DataFrame,
    config: LineBlockConfig = LineBlockConfig(),
    html_column: str = "html",
) -> DataFrame:
    """Replace the HTML column with `text`: the article's blocks in page order, one per line, with whitespace collapsed.

    All rows and other columns are preserved; an existing `text` column is overwritten. Null or empty HTML and
    boilerplate-only pages yield an empty string. Malformed markup is parsed on a best-effort basis.
    """
    extract_udf = row_udf(
        pages.sparkSession, lambda source: extract_page_text(source, config), "string"
    )
    extracted = pages.withColumn("text", extract_udf(text_or_empty(html_column)))
    return extracted if html_column == "text" else extracted.drop(html_column)


def extract_page_text(source: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    page = Page(source)
    lines = list(_iter_lines(page))
    if semantic_lines := _select_semantic_content(lines, config.least_share):
        lines, config = semantic_lines, LineBlockConfig(
            config.window_lines, surge_characters=1, least_share=0
        )
    else:
        lines = list(_insert_group_gaps(page, lines, config.window_lines))
    segments = [
        lines[start:end]
        for start, end in find_dense_ranges([line.length for line in lines], config)
    ]
    min_length = config.least_share * max(map(_total_length, segments), default=0)
    return "\n".join(
        line.text
        for segment in segments
        if _total_length(segment) >= min_length
        for line in segment
        if line.text
    )


def find_dense_ranges(
    lengths: list[int], config: LineBlockConfig
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) line range of each run of non-zero window sums that reaches the density threshold."""
    window_size = config.window_lines
    prefix_sums = list(accumulate([0] * window_size + lengths + [0] * window_size))
    window_sums = [
        end_sum - start_sum
        for start_sum, end_sum in zip(prefix_sums, prefix_sums[window_size:])
    ]
    threshold = min(config.surge_characters, max(window_sums))
    start, reached_threshold = 0, False
    for line_index, window_sum in enumerate(window_sums):
        if window_sum:
            reached_threshold = reached_threshold or window_sum >= threshold
            continue
        if reached_threshold:
            yield start, line_index - window_size + 1
        start, reached_threshold = line_index + 1, False


def _iter_lines(page: Page) -> Iterator[Line]:
    """Yield one line per block that has text, or a blank line if that text is all boilerplate."""
    regions = classify_elements(page)
    for _, block in groupby(page.runs, attrgetter("line")):
        runs = list(block)
        if all(run.text.isspace() for run in runs):
            continue
        runs = [run for run in runs if regions[run.element].is_text]
        if not (text := " ".join("".join(run.text for run in runs).split())):
            yield Line()
            continue
        element = next(run.element for run in runs if run.text.strip())
        region = regions[element]
        non_link_chars = sum(
            len(run.text.strip()) for run in runs if not regions[run.element].in_link
        )
        length = len(text) if region.is_title else min(non_link_chars, len(text))
        yield Line(
            text,
            length if length > _MIN_NON_LINK_RATIO * len(text) else 0,
            element,
            region,
        )


def _total_length(lines: list[Line]) -> int:
    return sum(line.length for line in lines)


def _select_semantic_content(lines: list[Line], min_length_ratio: float) -> list[Line]:
    """Return the lines of the qualifying articles in the markup, falling back to the page's main region.

    Teasers are also marked up as articles, so an article must either meet `min_length_ratio` or be the only
    one with an h1 inside or immediately before it.
    """
    articles = defaultdict(list)
    for line, next_line in pairwise([*lines, Line()]):
        articles[
            line.part.article
            or (next_line.part.article if line.part.heading == "h1" else None)
        ].append(line)
    min_length = min_length_ratio * max(
        map(_total_length, articles.values()), default=0
    )
    articles.pop(None, None)
    titled = [
        article
        for article in articles.values()
        if any(line.part.heading == "h1" for line in article)
    ]
    selected = (
        titled
        if len(titled) == 1
        else [
            article
            for article in articles.values()
            if _total_length(article) >= min_length
        ]
    )
    return [line for article in selected for line in article] or [
        line for line in lines if line.part.in_main
    ]


def _insert_group_gaps(
    page: Page, lines: list[Line], window_size: int
) -> Iterator[Line]:
    """Insert `window_size` blank lines at each block group boundary, except between a heading and its text.

    Consecutive boilerplate lines collapse to a single blank line, so an ad does not split an article.
    """
    groups = _assign_block_groups(page, lines)
    last_text_line = Line()
    for prev_line, line in pairwise([last_text_line, *lines]):
        if line.text:
            if (
                groups[line.element] != groups[last_text_line.element]
                and not last_text_line.part.heading
            ):
                yield from [Line()] * window_size
            last_text_line = line
        if line.text or prev_line.text:
            yield line


def _assign_block_groups(
    page: Page, lines: list[Line]
) -> dict[Element | None, Hashable]:
    """Map each element to the block group of its innermost container with more than one line.

    Sibling sections, and siblings with the same class, share a group. A group that interrupts a longer
    one is merged into that surrounding group.
    """
    line_counts = Counter(line.element for line in lines if line.text)
    for element in reversed(page.elements):
        line_counts[element.parent] += line_counts[element]
    groups = {None: None}
    for element in page.elements:
        sibling_key = element.attributes.get("class") or element.tag == "section"
        group_key = (element.parent, sibling_key) if sibling_key else element
        groups[element] = (
            group_key
            if element.tag in _GROUPING_TAGS and line_counts[element] > 1
            else groups[element.parent]
        )

    lines_by_group = groupby(
        (line for line in lines if line.text), lambda line: groups[line.element]
    )
    runs = [(key, _total_length(list(run))) for key, run in lines_by_group]
    enclosing_groups = {
        inner_key: prev_key
        for (prev_key, prev_length), (inner_key, inner_length), (
            next_key,
            next_length,
        ) in zip(runs, runs[1:], runs[2:])
        if prev_key == next_key and inner_length < prev_length + next_length
    }
    return {element: enclosing_groups.get(key, key) for element, key in groups.items()}
