"""Schema operations on column names, order and data types."""

import warnings
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tarnworks.functions.names import all_caps, snake_case

NAME_STYLES = {"snake_case": snake_case, "ALL_CAPS": all_caps}


class SchemaWarning(UserWarning):
    """Warning for missing or duplicate columns."""


@dataclass(frozen=True)
class ColumnSpec:
    """A column to select, with an optional cast and alias."""

    source: str
    cast: str | None = None
    name: str | None = None

    def column(self) -> Column:
        value = F.col(self.source).cast(self.cast) if self.cast else F.col(self.source)
        return value.alias(self.name or self.source.rsplit(".", 1)[-1])


def project(df: DataFrame, columns: Sequence[ColumnSpec | str]) -> DataFrame:
    """Select the given columns, where '*' expands to all columns."""
    return df.select(
        *(spec if isinstance(spec, str) else spec.column() for spec in columns)
    )


def find_duplicate_names(names: Iterable[str]) -> list[str]:
    """Return the names that occur more than once, ignoring case as Spark does."""
    return [name for name, count in Counter(map(str.lower, names)).items() if count > 1]


def missing_columns(df: DataFrame, expected_cols: Iterable[str]) -> list[str]:
    """Return the expected columns that are missing from the DataFrame, ignoring case."""
    actual_cols = {name.lower() for name in df.columns}
    return [name for name in expected_cols if name.lower() not in actual_cols]


def normalize_names(df: DataFrame, style: str = "snake_case") -> DataFrame:
    """Rename every column to 'snake_case' or 'ALL_CAPS', raising if any names would collide."""
    if style not in NAME_STYLES:
        raise ValueError(
            f"unknown style {style!r}; expected one of {', '.join(NAME_STYLES)}"
        )
    names = [NAME_STYLES[style](name) for name in df.columns]
    if collisions := find_duplicate_names(names):
        raise ValueError(f"column names collide in {style}: {', '.join(collisions)}")
    return df.toDF(*names)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame to `schema` with lowercase names; warn on missing or duplicate columns.

    Matching is case-insensitive and uses the first match. Extra columns are dropped. Missing
    array columns are filled with empty arrays, and other missing columns with null.
    """
    issues = {
        "missing": missing_columns(df, schema.names),
        "duplicate": find_duplicate_names(df.columns),
    }
    for issue, names in issues.items():
        if names:
            warnings.warn(
                f"{issue} columns: {', '.join(names)}", SchemaWarning, stacklevel=2
            )

    actual_cols = [name.lower() for name in df.columns]
    positional_df = df.toDF(*(f"column{index}" for index in range(len(actual_cols))))
    columns = []
    for field in schema:
        name = field.name.lower()
        if name in actual_cols:
            value = F.col(f"column{actual_cols.index(name)}")
        else:
            value = F.array() if isinstance(field.dataType, ArrayType) else F.lit(None)
        columns.append(value.cast(field.dataType).alias(name))
    return positional_df.select(*columns)


def union_conformed(
    dfs: Sequence[DataFrame], fill: Mapping[str, object] | None = None
) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows.

    Missing columns take their value from `fill`, defaulting to null. Shared columns must have
    the same type, or Spark would implicitly cast them, turning store '007' into the number 7.
    """
    fill = fill or {}
    column_types: dict[str, DataType] = {}
    for field in (field for df in dfs for field in df.schema):
        expected_type = column_types.setdefault(
            field.name, field.dataType
        ).simpleString()
        if expected_type != field.dataType.simpleString():
            raise TypeError(
                f"column {field.name} is {expected_type} in one table "
                f"and {field.dataType.simpleString()} in another"
            )
    if case_conflicts := find_duplicate_names(column_types):
        raise ValueError(
            f"column names differ only in case: {', '.join(case_conflicts)}"
        )

    defaults = {
        name: F.lit(fill.get(name)).cast(data_type)
        for name, data_type in column_types.items()
    }

    def add_missing_columns(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: defaults[name] for name in missing_columns(df, column_types)}
        )

    return reduce(DataFrame.unionByName, map(add_missing_columns, dfs))


def union_with_label(
    dfs_by_label: Mapping[str | bool, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames with `union_conformed`, adding each row's source label as `label_col`."""
    return union_conformed(
        [
            df.select(F.lit(label).alias(label_col), "*")
            for label, df in dfs_by_label.items()
        ]
    )
