"""Strict conversions from source values to staging types. Invalid values become null instead of raising.

Spark's casts are lenient: they accept `2024-7`, `1e2` or a trailing tab. Strings are therefore validated
against the exact expected format before casting.
"""

from __future__ import annotations

from parcelmart.model.spec import Field

# Accepted formats for source strings. Year 0000 is rejected because it is not a valid calendar year.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
TIME_PATTERN = DATE_PATTERN + r" \d\d:\d\d:\d\d"
INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)"
NON_PHONE_CHAR_PATTERN = r"[^0-9+\-()\s]"
TRUE_STRINGS = ("true", "t", "yes", "y", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "0")

_PATTERNS = {
    "date": DATE_PATTERN,
    "timestamp_ntz": TIME_PATTERN,
    "int": INTEGER_PATTERN,
    "decimal": DECIMAL_PATTERN,
}


def trimmed(value: str) -> str:
    """Trim leading and trailing spaces and convert empty strings to null. Other whitespace is preserved."""
    return f"nullif(trim({value}), '')"


def match_or_null(value: str, pattern: str) -> str:
    """Return the trimmed string if it fully matches the pattern, otherwise null."""
    return rf"CASE WHEN {value} RLIKE r'\A *{pattern} *\z' THEN trim({value}) END"


def phone(value: str) -> str:
    """Trim a phone number and remove invalid characters. The result may be an empty string."""
    return f"regexp_replace({trimmed(value)}, r'{NON_PHONE_CHAR_PATTERN}', '')"


def parse_boolean(value: str) -> str:
    """Parse a string as a boolean, ignoring case. Unrecognized values become null."""
    normalized = f"lower(trim({value}))"
    return f"CASE WHEN {normalized} IN {TRUE_STRINGS} THEN true WHEN {normalized} IN {FALSE_STRINGS} THEN false END"


_TEXT_RULES = {
    "email": lambda value: match_or_null(value, EMAIL_PATTERN),
    "phone": phone,
}


def cast_field(field: Field) -> str:
    """Cast a field's source value to its declared type.

    Numbers are rounded half up from their shortest decimal representation, and any non-zero number casts to true.
    """
    if field.source_type != "string":
        return f"try_cast({field.name} AS {field.type})"
    if field.type == "string":
        return _TEXT_RULES.get(field.name, trimmed)(field.name)
    if field.type == "boolean":
        return parse_boolean(field.name)
    base_type = field.type.partition("(")[0]
    return (
        f"try_cast({match_or_null(field.name, _PATTERNS[base_type])} AS {field.type})"
    )


def constraint_violation_expr(field: Field) -> str | None:
    """Build an expression that names the violated constraint, if any. Return None if the field has no constraints."""
    cases = []
    if field.required:
        cases.append(f"WHEN {field.name} IS NULL THEN 'NOT_NULL'")
    if field.max_length:
        cases.append(f"WHEN length({field.name}) > {field.max_length} THEN 'TOO_LONG'")
    return f"CASE {' '.join(cases)} END" if cases else None
