"""Checking tool arguments against JSON Schemas with SQL expressions alone."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    to_json,
    transform,
    when,
)

# How the canonical JSON of a value of each type begins. A whole number may also be written with an exponent.
_TYPE_PREFIX_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "number": "^[-0-9]",
    "integer": "^[-0-9]",
    "boolean": "^[tf]",
    "null": "^n",
}
_VALIDATED_KEYWORDS = {
    *(
        "type",
        "enum",
        "const",
        "minimum",
        "maximum",
        "exclusiveMinimum",
        "exclusiveMaximum",
    ),
    *(
        "minLength",
        "maxLength",
        "pattern",
        "items",
        "minItems",
        "maxItems",
        "uniqueItems",
    ),
    *(
        "properties",
        "required",
        "additionalProperties",
        "allOf",
        "anyOf",
        "oneOf",
        "not",
        "$ref",
    ),
}
_DEFINITION_KEYWORDS = ("$defs", "definitions")
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    *_DEFINITION_KEYWORDS,
}


def validate_arguments(
    name: Column, arguments: Column, tools: Mapping[str, Mapping]
) -> Column:
    """What is wrong with a call of the tool `name`. `arguments` is a variant, or null if they were not JSON."""
    problems = when(arguments.isNull(), array(lit("arguments are not JSON")))
    for tool, schema in tools.items():
        problems = problems.when(name == tool, schema_violations(arguments, schema))
    return problems.otherwise(array(lit("unknown tool")))


def schema_violations(value: Column, schema: Mapping) -> Column:
    """The rules that a variant breaks, such as `$.limit: maximum`. An absent value breaks none.

    A schema that uses a keyword which is not checked here is refused, rather than passing everything. So is
    a `$ref` that leads back to itself, or anywhere but to one of the schema's own top-level definitions.
    """
    definitions = {
        f"#/{place}/{name}": part
        for place in _DEFINITION_KEYWORDS
        for name, part in schema.get(place, {}).items()
    }
    return _collect_violations(value, schema, "$", definitions)


def _collect_violations(
    value: Column, schema: Mapping, path: str, definitions: Mapping[str, Mapping]
) -> Column:
    def fitting(parts: Sequence[Mapping]) -> Column:
        fits = [
            (F.size(_collect_violations(value, part, path, definitions)) == 0).cast(
                "int"
            )
            for part in parts
        ]
        return when(value.isNotNull(), sum(fits))

    def of_each(values: Column, part: Mapping, step: str) -> Column:
        nested = transform(
            values,
            lambda each: _collect_violations(each, part, path + step, definitions),
        )
        return coalesce(array_distinct(flatten(nested)), array())

    if unknown := set(schema) - _VALIDATED_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(f"unsupported schema keywords at {path}: {sorted(unknown)}")
    fields = value.try_cast("map<string, variant>")
    items = value.try_cast("array<variant>")
    properties = schema.get("properties", {})
    additional = schema.get("additionalProperties", True)
    undeclared = map_values(
        map_filter(fields, lambda key, _: ~key.isin(list(properties)))
    )
    rules = [
        *_validation_rules(value, fields, items, schema),
        *_combinator_rules(schema, fitting),
    ]
    if additional is False:
        rules.append((": additionalProperties", array_size(undeclared) > 0))

    own = [when(broken, lit(f"{path}{rule}")) for rule, broken in rules]
    found = [array_compact(array(*own).cast("array<string>"))]
    found += [
        _collect_violations(value, part, path, definitions)
        for part in schema.get("allOf", ())
    ]
    found += [
        _collect_violations(fields[name], part, f"{path}.{name}", definitions)
        for name, part in properties.items()
    ]
    if isinstance(additional, Mapping):
        found.append(of_each(undeclared, additional, ".*"))
    if "items" in schema:
        found.append(of_each(items, schema["items"], "[]"))
    if reference := schema.get("$ref"):
        if reference not in definitions:
            raise ValueError(f"unknown or recursive reference at {path}: {reference}")
        others = {name: part for name, part in definitions.items() if name != reference}
        found.append(_collect_violations(value, definitions[reference], path, others))
    return concat(*found)


def _combinator_rules(
    schema: Mapping, fitting: Callable[[Sequence[Mapping]], Column]
) -> Iterator[tuple[str, Column]]:
    """The rules on how many of several schemas a value fits, which `fitting` counts."""
    if "anyOf" in schema:
        yield ": anyOf", fitting(schema["anyOf"]) == 0
    if "oneOf" in schema:
        yield ": oneOf", fitting(schema["oneOf"]) != 1
    if "not" in schema:
        yield ": not", fitting([schema["not"]]) == 1


def _canonical_json(constant: object) -> Column:
    return to_json(parse_json(lit(json.dumps(constant))))


def _validation_rules(
    value: Column, fields: Column, items: Column, schema: Mapping
) -> Iterator[tuple[str, Column]]:
    """Each rule with the condition for breaking it, which is null where the rule does not apply to the value."""
    text = to_json(value)
    number = when(text.rlike(_TYPE_PREFIX_PATTERNS["number"]), value.try_cast("double"))
    string = when(text.rlike(_TYPE_PREFIX_PATTERNS["string"]), value.try_cast("string"))
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        yield ": type", ~text.rlike(
            "|".join(_TYPE_PREFIX_PATTERNS[name] for name in types)
        )
        if "integer" in types and "number" not in types:
            yield ": type", number % 1 != 0
    if "enum" in schema:
        yield ": enum", ~text.isin(
            [_canonical_json(choice) for choice in schema["enum"]]
        )
    if "const" in schema:
        yield ": const", text != _canonical_json(schema["const"])
    if "exclusiveMinimum" in schema:
        yield ": exclusiveMinimum", number <= schema["exclusiveMinimum"]
    if "exclusiveMaximum" in schema:
        yield ": exclusiveMaximum", number >= schema["exclusiveMaximum"]
    if schema.get("uniqueItems"):
        different = array_distinct(transform(items, lambda item: to_json(item)))
        yield ": uniqueItems", array_size(different) < array_size(items)
    if "pattern" in schema:
        yield ": pattern", ~string.rlike(schema["pattern"])
    sizes = (("minimum", "maximum", number), ("minLength", "maxLength", length(string)))
    for least, most, size in (*sizes, ("minItems", "maxItems", array_size(items))):
        if least in schema:
            yield f": {least}", size < schema[least]
        if most in schema:
            yield f": {most}", size > schema[most]
    for name in schema.get("required", ()):
        yield f".{name}: required", ~map_contains_key(fields, name)
