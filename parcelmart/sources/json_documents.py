"""Flatten fleet API responses and package documents into one record per array element."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelmart.model.entities import PACKAGES, VEHICLES

# Elements are read as strings and parsed individually, so a malformed one does not invalidate the rest.
RESPONSE_SCHEMA = "total_records bigint, data array<string>"
PACKAGE_DOCUMENT_SCHEMA = (
    f"packages array<struct<{PACKAGES.source_schema}>>, total bigint"
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_END_SENTINEL = "_end_of_document"


def parse_strict_json(json_expr: str, schema: str) -> str:
    """Build a `from_json` expression with Spark's non-standard JSON syntax disabled."""
    return f"from_json({json_expr}, '{schema}', {_STRICT_JSON_OPTIONS})"


def is_complete_object(json_expr: str) -> str:
    """Build a SQL predicate that checks whether the input is exactly one JSON object.

    `from_json` ignores anything after the first value and returns partial results for truncated input.
    To detect both, parse the input as the first element of an array whose second must be a sentinel.
    """
    wrapped_expr = f"""concat('[', {json_expr}, ',{{"{_END_SENTINEL}":true}}]')"""
    sentinels_expr = f"{parse_strict_json(wrapped_expr, f'array<struct<{_END_SENTINEL}:string>>')}.{_END_SENTINEL}"
    return rf"coalesce({json_expr} RLIKE r'\A\s*\{{' AND slice({sentinels_expr}, 2, 2) <=> array('true'), false)"


def parse_document(json_expr: str, schema: str) -> str:
    """Build a SQL expression that parses one complete JSON object into a struct, or yields null otherwise."""
    return f"CASE WHEN {is_complete_object(json_expr)} THEN {parse_strict_json(json_expr, schema)} END"


def explode_response_elements(
    responses: DataFrame, keep_unreadable: bool = False
) -> DataFrame:
    """Explode valid responses into `position` and `element` (JSON text, or null for non-objects).

    When read as text, a string element containing JSON looks like an object. Bodies that may contain one
    are parsed again, with a prefix on strings that start with a brace or an escape, to tell the two apart.
    With `keep_unreadable`, each malformed response yields one row with its body in `unreadable`.
    """
    prefixed_body = r"""regexp_replace(body, r'"(?=[{\\])', '"_')"""
    needs_reparse = r"""contains(body, '"{') OR contains(body, '"\\')"""
    raw_elements = f"({parse_strict_json('body', RESPONSE_SCHEMA)}).data"
    reparsed = f"if({needs_reparse}, ({parse_strict_json(prefixed_body, RESPONSE_SCHEMA)}).data, array())"
    objects = f"zip_with({raw_elements}, {reparsed}, (text, again) -> if(coalesce(again, text) LIKE '{{%', text, NULL))"
    fallback = "array(string(NULL))" if keep_unreadable else "NULL"
    explode_expr = f"posexplode(if(unreadable IS NULL, {objects}, {fallback})) AS (position, element)"
    flagged_df = responses.selectExpr(
        "*", f"if({is_complete_object('body')}, NULL, struct(body)) AS unreadable"
    )
    return flagged_df.selectExpr(
        "row_id",
        "extract_date",
        explode_expr,
        *(["unreadable"] if keep_unreadable else []),
    )


def vehicle_records(responses: DataFrame, keep_unreadable: bool = False) -> DataFrame:
    """Return one vehicle record per element of each valid response. Non-object elements yield all-null fields."""
    # `inline` parses each element once; with `.*`, filtering on a field would parse it again.
    record_expr = (
        f"inline(array({parse_strict_json('element', VEHICLES.source_schema)}))"
    )
    return explode_response_elements(responses, keep_unreadable).selectExpr(
        "* EXCEPT (element)", record_expr
    )


def package_records(documents: DataFrame) -> DataFrame:
    """Return one package record per array element. Null elements yield all-null fields."""
    exploded_df = documents.selectExpr(
        "row_id", "extract_date", "posexplode(packages) AS (position, package)"
    )
    return exploded_df.selectExpr("row_id", "extract_date", "position", "package.*")
