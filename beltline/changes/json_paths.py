"""The paths and value kinds in JSON documents. Runs inside tasks."""

import json
from collections.abc import Iterable, Iterator

_JSON_TYPE_NAMES = {
    dict: "struct",
    list: "array",
    bool: "boolean",
    float: "double",
    str: "string",
}

PathSegments = tuple[str, ...]
# A value without its content: its kind, and the set of steps and shapes beneath it.
Shape = tuple[str | None, frozenset]


def infer_json_type(value: object) -> str | None:
    """The kind of a parsed JSON value; none for null."""
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    return _JSON_TYPE_NAMES.get(type(value))


def _infer_shape(value: object) -> Shape:
    if type(value) is tuple:
        return value
    if type(value) is list:
        return "array", frozenset([("[]", _infer_shape(element)) for element in value])
    return infer_json_type(value), frozenset()


def _object_shape(members: list[tuple[str, object]]) -> Shape:
    return "struct", frozenset(
        [(f".{name}", _infer_shape(value)) for name, value in members]
    )


def _walk_paths(
    shape: Shape, steps: PathSegments
) -> Iterator[tuple[PathSegments, str | None]]:
    for step, child in shape[1]:
        yield (*steps, step), child[0]
        yield from _walk_paths(child, (*steps, step))


def typed_paths(texts: Iterable[str]) -> set[tuple[PathSegments, str | None]]:
    """The distinct steps to the values in all ``texts``, each with the kind of value found.

    Objects are reduced to their shapes as they are parsed. A shape keeps every path and kind,
    and documents have few different ones, so only those are walked.
    """
    parse = json.JSONDecoder(object_pairs_hook=_object_shape).decode
    return {
        path
        for shape in {_infer_shape(parse(text)) for text in texts}
        for path in _walk_paths(shape, ())
    }
