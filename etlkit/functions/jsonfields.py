"""JSON expressions: typed field extraction from raw response bodies."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nested_schema(path: Sequence[str], leaf: T.DataType) -> T.StructType:
    """Schema holding only the field at ``path`` (e.g. ``["main", "temp"]``)."""
    node: T.DataType = leaf
    for name in reversed(path[1:]):
        node = T.StructType([T.StructField(name, node)])
    return T.StructType([T.StructField(path[0], node)])


def json_number(body: Column | str, path: Sequence[str]) -> Column:
    """The JSON number at ``path`` as double.

    NULL when the body is NULL, is not valid JSON, lacks the field, or holds a
    value that is not a JSON number (a quoted "15" stays NULL). Only the named
    field is parsed, so wide bodies cost little.
    """
    body = F.col(body) if isinstance(body, str) else body
    # Wrapped as an array, anything after the object would make a second element or an error.
    schema = T.ArrayType(nested_schema(path, T.DoubleType()))
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), schema,
                         {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false",
                          "allowSingleQuotes": "false"})
    node = F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))
    for name in path:
        node = node.getField(name)
    return node


TYPE_NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def walk_json(body: str | None) -> set[tuple[str, str]]:
    """The paths of all values in ``body`` with their types; none if it isn't valid JSON."""
    try:
        waiting = [("$", json.loads(body, parse_constant=_not_json))] if body else []
    except (ValueError, RecursionError):
        return set()
    found = set()
    while waiting:
        path, value = waiting.pop()
        found.add((path, TYPE_NAMES.get(type(value), "number")))
        if isinstance(value, dict):
            waiting += [(f"{path}.{key}", own) for key, own in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[*]", own) for own in value]
    return found


def json_fields(body: Column | str) -> Column:
    """Array of (path, type) of all values in a JSON text, each pair once.

    ``$`` is the whole text, ``.KEY`` a member and ``[*]`` any element. Of a repeated key the last value
    counts. Texts nest to any depth and may repeat keys, which column expressions can't follow.
    """
    @F.pandas_udf("array<struct<path: string, type: string>>")
    def fields(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for bodies in batches:
            yield pd.Series([[{"path": p, "type": t} for p, t in walk_json(b)] for b in bodies], dtype=object)
    return fields(body)
