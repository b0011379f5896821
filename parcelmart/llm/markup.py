"""Parse HTML into text runs, each tagged with its line number and containing element."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Block elements start a new line; void elements have no content and no end tag.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Unterminated constructs extend to the end of the page, so even malformed markup is parsed in one pass.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<code>script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>])
        (?: [^<>]*+(?<=/)> | .*?(?:</(?P=code)(?=[\s/>])[^>]*+>?|\Z) )
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: Element | None


class TextRun(NamedTuple):
    """Text between two tags. Runs with the same `line` number belong to one block."""

    line: int
    text: str
    element: Element


class Page:
    """A parsed page: its `elements` (parents before children) and text `runs` with character references decoded."""

    def __init__(self, source: str) -> None:
        self._current = Element("", {}, None)
        self.elements, self.runs = [self._current], []
        self._blocks = [""]
        self._open_tags = Counter()
        self._line = 0
        offset = 1 if source.startswith("\N{BYTE ORDER MARK}") else 0
        for match in _MARKUP_PATTERN.finditer(source):
            self._add_text(source[offset : match.start()])
            offset = match.end()
            if match["end"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._add_text(source[offset:])

    def _add_text(self, text: str) -> None:
        if text:
            self.runs.append(
                TextRun(self._line, _decode_char_refs(text), self._current)
            )

    def _start(self, tag: str, raw_attributes: str) -> None:
        while tag in IMPLICITLY_CLOSED_BY.get(self._blocks[-1], ()):
            self._end(self._blocks[-1])
        self._line += tag in BLOCK_TAGS
        if (
            tag in VOID_TAGS
            or raw_attributes == "/"
            or raw_attributes.endswith((" /", '"/', "'/"))
        ):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        self._current = Element(tag, attributes, self._current)
        self.elements.append(self._current)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._blocks.append(tag)

    def _end(self, tag: str) -> None:
        """Close the innermost open `tag` element and its open descendants. An unmatched end tag closes nothing."""
        self._line += tag in BLOCK_TAGS
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            self._open_tags[self._current.tag] -= 1
            if self._current.tag in BLOCK_TAGS:
                self._blocks.pop()
            self._current = self._current.parent


def _decode_char_refs(text: str) -> str:
    """Decode HTML character references, truncating decimal references to nine significant digits.

    Python rejects integer strings with thousands of digits, and nine digits is already outside the Unicode range.
    """
    return html.unescape(
        re.sub(r"&#0*([0-9]{1,9})[0-9]*", r"&#\1", text) if "&#" in text else text
    )
