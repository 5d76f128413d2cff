"""Expressions for extracting values from JSON strings."""

import uuid
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tarnworks.functions.columns import ColumnOrName, as_column
from tarnworks.functions.lists import evaluate_once

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated to avoid colliding with a key in any input document.
_SENTINEL_KEY = uuid.uuid4().hex


def extract_json_fields(document: ColumnOrName, paths: Mapping[str, str]) -> Column:
    """Extract dotted paths, e.g. {'flow': 'data.flow'}, into a struct of strings in one parse.

    A field is null if its path is missing. All fields are null unless the whole document is valid.
    """
    schema = ArrayType(
        _build_schema(path.split(".") for path in (*paths.values(), _SENTINEL_KEY))
    )
    # Spark stops parsing after the first value, so append a sentinel to check that the whole
    # document is valid.
    sentinel_suffix = F.lit(f',{{"{_SENTINEL_KEY}":""}}]')
    parsed_array = F.from_json(
        F.concat(F.lit("["), document, sentinel_suffix), schema, STRICT_JSON_OPTIONS
    )

    def select_fields(parsed: Column) -> Column:
        root = F.when(F.get(parsed, 1)[_SENTINEL_KEY].isNotNull(), F.get(parsed, 0))
        return F.struct(
            *(_get_nested_field(root, path).alias(name) for name, path in paths.items())
        )

    return evaluate_once(parsed_array, select_fields)


def may_contain_string(document: ColumnOrName, strings: Iterable[str]) -> Column:
    """Return false only if the JSON definitely contains none of the strings.

    This prefilter is much cheaper than parsing. In a document without escape sequences, a string
    can only appear verbatim.
    """
    document = as_column(document)
    return reduce(or_, (document.contains(substring) for substring in (*strings, "\\")))


def _get_nested_field(node: Column, path: str) -> Column:
    for key in path.split("."):
        node = node.getField(key)
    return node


def _build_schema(paths: Iterable[list[str]]) -> DataType:
    children: dict[str, list[list[str]]] = {}
    for path in filter(None, paths):
        children.setdefault(path[0], []).append(path[1:])
    if not children:
        return StringType()
    return StructType(
        [
            StructField(key, _build_schema(subpaths))
            for key, subpaths in children.items()
        ]
    )
