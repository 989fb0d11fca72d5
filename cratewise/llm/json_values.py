"""Strict parsing, canonical serialisation and schema validation of individual JSON values."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal

Schema = Mapping[str, object]

_MAX_DEPTH = 100
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
# The JSON Schema keywords that bound a number, or the length of a string or an array.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    "anyOf",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def parse_json(text: str) -> object:
    """Parse JSON text, raising ValueError if it has duplicate keys, excessive nesting or no canonical form."""

    def reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("an object repeats a key")
        return dict(pairs)

    try:
        value = json.loads(text, object_pairs_hook=reject_duplicate_keys)
        if _depth(value) > _MAX_DEPTH:
            raise ValueError("the value is nested too deeply")
    except RecursionError as error:
        raise ValueError("the value is nested too deeply") from error
    canonical_json(value).encode()
    return value


def canonical_json(value: object) -> str:
    """Serialise a value as RFC 8785 canonical JSON, except that large integers keep full precision."""
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        return (
            "{"
            + ",".join(
                f"{canonical_json(key)}:{canonical_json(value[key])}" for key in keys
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical_json, value)) + "]"
    if not isinstance(value, float):
        return json.dumps(value, ensure_ascii=False)
    if not math.isfinite(value):
        raise ValueError(f"JSON has no number {value}")
    shortest = Decimal(repr(value + 0.0)).normalize()
    return format(shortest, "f" if value == 0 or 1e-6 <= abs(value) < 1e21 else "e")


def get_reference_id(value: object) -> str | None:
    """Return the id from a ``{"$result": id}`` reference to a call's result, or None for any other value."""
    is_reference = (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$result"), str)
    )
    return value["$result"] if is_reference else None


def references(value: object) -> set[str]:
    """Return the ids of all calls whose results the value references."""
    call_id = get_reference_id(value)
    return (
        {call_id}
        if call_id is not None
        else set().union(*map(references, _children(value)))
    )


def check_schema_supported(schema: Schema | bool) -> None:
    """Raise ValueError if the schema uses a keyword that ``violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _KEYWORDS - _BOUNDS.keys() - _ANNOTATIONS:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", []),
    ]:
        check_schema_supported(subschema)


def violations(value: object, schema: Schema | bool, path: str = "$") -> Iterator[str]:
    """Yield the path and keyword of each JSON Schema violation. A result reference matches any type."""
    if schema is False:
        yield f"{path} unexpected"
    if isinstance(schema, bool) or get_reference_id(value) is not None:
        return
    yield from (
        f"{path} {keyword}"
        for keyword, rule in schema.items()
        if not _satisfies_keyword(value, keyword, rule)
    )
    if isinstance(value, dict):
        yield from (
            f"{path}.{key} required"
            for key in schema.get("required", [])
            if key not in value
        )
        for key, member in value.items():
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from violations(member, subschema, f"{path}.{key}")
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from violations(item, schema.get("items", True), f"{path}[{index}]")


def _satisfies_keyword(value: object, keyword: str, rule: object) -> bool:
    json_type = _TYPE_NAMES.get(type(value), "number")
    match keyword:
        case "type":
            allowed = [rule] if isinstance(rule, str) else rule
            return json_type in allowed or (
                json_type == "number" and "integer" in allowed and value == int(value)
            )
        case "enum" | "const":
            return canonical_json(value) in map(
                canonical_json, rule if keyword == "enum" else [rule]
            )
        case "pattern":
            return json_type != "string" or re.search(rule, value) is not None
        case "anyOf":
            return any(not any(violations(value, subschema)) for subschema in rule)
    bounded_type, compare = _BOUNDS.get(keyword, (None, None))
    return json_type != bounded_type or compare(
        value if json_type == "number" else len(value), rule
    )


def _children(value: object) -> list:
    return (
        list(value.values())
        if isinstance(value, dict)
        else value if isinstance(value, list) else []
    )


def _depth(value: object) -> int:
    return 1 + max(map(_depth, _children(value)), default=0)
