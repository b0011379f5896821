"""Regex rules for secret detection."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A regex that is valid in both Python and RE2. Character classes and case folding are ASCII-only.

    Matches are leftmost and non-overlapping. A match is dropped if its last group is shorter than `least_value`.
    """

    kind: str
    pattern: str
    least_value: int = 0

    @property
    def version(self) -> str:
        """Fingerprint of the rule. Editing the rule changes it, which makes the ledger rescan existing blobs."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[match.lastindex or 0]) >= self.least_value:
                yield match.span()


GENERAL_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented formats of private keys, web credentials and common service tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:(?:-?[A-Za-z0-9+/=:,\\\s])*-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{40,})+)",
    ),
    SecretRule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,1000}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*"
    ),
    SecretRule(
        "authorization",
        r"(?i)\bauthorization: *(?:bearer|basic) +[A-Za-z0-9._~+/=-]{12,}",
    ),
    SecretRule("url_password", r"://[^\s:/@]{0,256}:[^\s/@]{3,256}@"),
    SecretRule(
        "service_token",
        r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{40,}|glpat-[\w-]{20,}|xox[abprs]-[A-Za-z0-9-]{10,}"
        r"|[rs]k_live_[A-Za-z0-9]{16,}|AIza[\w-]{35}|ASIA[A-Z0-9]{16}\b)",
    ),
)

DEFAULT_RULES = GENERAL_RULES + FORMAT_RULES
