"""Array expressions for parsing string-encoded lists and aggregating rows into arrays."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnworks.functions.columns import ColumnOrName, as_column


def parse_id_list(text: ColumnOrName) -> Column:
    """Parse a string such as '[17, 4]' into a bigint array, preserving order and duplicates.

    Everything but digits and commas is stripped, including brackets, quotes and signs. Empty
    tokens and numbers that overflow 64 bits are skipped. Null or empty input returns null, while
    '[]' returns an empty array.
    """
    cleaned = F.regexp_replace(F.nullif(as_column(text), F.lit("")), "[^0-9,]+", "")
    tokens = F.regexp_extract_all(cleaned, F.lit("[0-9]+"), 0)
    return F.array_compact(F.transform(tokens, lambda token: token.try_cast("bigint")))


def nulls_last_keys(order_by: Sequence[ColumnOrName]) -> list[Column]:
    """Return struct fields that sort ascending by the given columns, with nulls last."""
    fields = [
        field for key in map(as_column, order_by) for field in (key.isNull(), key)
    ]
    return [field.alias(f"key{index}") for index, field in enumerate(fields)]


def collect_sorted_list(
    value: ColumnOrName, order_by: Sequence[ColumnOrName] = ()
) -> Column:
    """Aggregate a group's values into an array, sorted ascending by `order_by` and then by value.

    Nulls are kept and sort last. The whole group is collected into one row, so limit the size of
    large groups first.
    """
    *sort_keys, value_field = nulls_last_keys([*order_by, value])
    return F.sort_array(
        F.collect_list(F.struct(*sort_keys, value_field.alias("value")))
    ).getField("value")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`.

    An expression referenced inside an array lambda is otherwise re-evaluated for each element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def find_duplicate_elements(values: ColumnOrName) -> Column:
    """Return the distinct elements that occur more than once in an array, sorted."""

    def find_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values, lambda value, index: value == F.get(sorted_values, index + 1)
        )

    return F.array_distinct(
        evaluate_once(F.sort_array(values), find_adjacent_duplicates)
    )
