"""Small constant tables, such as rules and ranges, that jobs join with their data."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def constant_array(
    rows: Iterable[Sequence[object]], schema: StructType | str
) -> Column:
    """Return the rows as a literal array of structs."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return F.from_json(F.lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from a literal. Unlike `createDataFrame`, this needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(constant_array(rows, schema))
    )
