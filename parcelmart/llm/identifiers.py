"""Detect PII in a text: confirmed identifiers, candidate identifiers, and the context around both."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


class IdentifierRule(NamedTuple):
    kind: str
    form: str
    pattern: regex.Pattern
    accepts: Callable[[str], bool]


# (*SKIP) does not affect the matches. It prevents a long failed match from being retried at every character.
RULES = (
    IdentifierRule(
        "email",
        "address",
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    IdentifierRule(
        "ip", "number", regex.compile(r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ip
    ),
    IdentifierRule("card", "number", regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    IdentifierRule(
        "phone",
        "number",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
)
KINDS = tuple(rule.kind for rule in RULES)

# Loosely matches anything shaped like an identifier. Candidates must be confirmed from their context.
_CANDIDATE_PATTERN = regex.compile(
    r"""(?<![\w.+-]) (?:
        (?P<address> [\w.+-]++ \ ? (?:@|[\[(]at[\])]) \ ? [\w-]++ (?: (?:\.|\ ?[\[(]dot[\])]\ ?) [\w-]++ )* )
      | (?P<number> [0-9a-f]{1,4} (?: ::?[0-9a-f]{1,4} ){3,7} | [+(]? [0-9] (?: [\ ()./-]{0,2} [0-9] ){5,30} )
      | (?P<code> (?=[a-z-]*+[0-9]) [a-z0-9] [a-z0-9-]{4,62} [a-z0-9] )
    ) (?![\w-])""",
    regex.VERBOSE | regex.IGNORECASE,
)
# A line without any of these characters cannot contain a confirmed or candidate identifier.
_PREFILTER_PATTERN = re.compile(r"[0-9@:\[(]")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS = 48


def find_mentions(text: str) -> Iterator[dict]:
    """Yield confirmed identifiers with their `kind`, and candidates that do not overlap them with a null `kind`."""
    line_start = 0
    for line in text.split("\n"):
        if _PREFILTER_PATTERN.search(line):
            for kind, form, match in _find_matches(line):
                start = line_start + match.start()
                end = line_start + match.end()
                patterns = _extract_context_patterns(text, start, end, form)
                yield {
                    "kind": kind,
                    "start": start,
                    "end": end,
                    "value": match[0],
                    "patterns": patterns,
                }
        line_start += len(line) + 1


def _find_matches(line: str) -> Iterator[tuple[str | None, str, regex.Match]]:
    matched_mask = bytearray(len(line))
    for rule in RULES:
        for match in rule.pattern.finditer(line):
            if rule.accepts(match[0]):
                matched_mask[match.start() : match.end()] = b"\1" * len(match[0])
                yield rule.kind, rule.form, match
    for match in _CANDIDATE_PATTERN.finditer(line):
        if not any(matched_mask[match.start() : match.end()]):
            yield None, match.lastgroup, match


def _extract_context_patterns(text: str, start: int, end: int, form: str) -> list[str]:
    """Return a mention's lexical context patterns, such as `call <number>`, `at <address> or` and `card <0000 0000>`."""
    left_context = [
        "^",
        "^",
        *_WORD_PATTERN.findall(
            text[max(0, start - _CONTEXT_CHARACTERS) : start].lower()
        ),
    ]
    right_context = [
        *_WORD_PATTERN.findall(text[end : end + _CONTEXT_CHARACTERS].lower()),
        "$",
        "$",
    ]
    shape = re.sub("[0-9]", "0", _WORD_PATTERN.sub("a", text[start:end]))
    return [
        f"{left_context[-1]} <{form}>",
        f"{left_context[-1]} <{shape}>",
        f"{left_context[-2]} {left_context[-1]} <{form}>",
        f"{left_context[-1]} <{form}> {right_context[0]}",
        f"<{form}> {right_context[0]} {right_context[1]}",
    ]
