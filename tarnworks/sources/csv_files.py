"""Parse possibly malformed CSV files: uploads and manually maintained lists, one record per line.

The functions take the files as a DataFrame with file_path and body columns, whether those come
from a folder or from a table that archives many small files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tarnworks.functions.csv_text import (
    header_line,
    is_valid_record,
    record_fields,
    record_lines,
)
from tarnworks.functions.dates import strict_date, strict_timestamp
from tarnworks.functions.names import snake_case
from tarnworks.functions.numbers import parse_digits
from tarnworks.functions.paths import (
    extract_partition_value,
    matches_pattern,
    get_partition_keys,
)

FIELD_PARSERS = {
    "string": lambda text: text,
    "int": lambda text: parse_digits(text, "int"),
    "bigint": lambda text: parse_digits(text, "bigint"),
    "date": strict_date,
    "timestamp_ntz": strict_timestamp,
}


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a string column as `data_type`, returning null unless the format matches exactly."""
    if data_type.simpleString() not in FIELD_PARSERS:
        raise TypeError(
            f"untidy CSV has no rule for {data_type.simpleString()}; read it as string"
        )
    return FIELD_PARSERS[data_type.simpleString()](text)


def parse_records(files_df: DataFrame, pattern: str, schema: StructType) -> DataFrame:
    """Parse the well-formed lines of the files matching the pattern into typed rows.

    Partition columns (key=value folders in the pattern) come from the path. The other columns
    map to CSV fields by position, ignoring the header. An empty or unparseable field becomes
    null, and its row is kept.
    """
    partition_cols = [
        parse_field(
            extract_partition_value("file_path", key), schema[key].dataType
        ).alias(key)
        for key in get_partition_keys(pattern)
        if key in schema.names
    ]
    data_fields = _non_partition_fields(pattern, schema)
    data_cols = {
        field.name: parse_field(
            F.nullif(F.get("_fields", position), F.lit("")), field.dataType
        )
        for position, field in enumerate(data_fields)
    }
    lines_df = (
        files_df.filter(matches_pattern("file_path", pattern))
        .select(*partition_cols, "body")
        .withColumn("_line", F.explode(record_lines("body")))
        .drop("body")
    )
    if "*" in pattern:
        # Rebalance so uneven input file sizes don't skew the parsing tasks or the output files.
        lines_df = lines_df.hint("rebalance")
    return (
        lines_df.filter(is_valid_record("_line", len(data_fields)))
        .withColumn("_fields", record_fields("_line"))
        .withColumns(data_cols)
        .to(schema)
    )


def get_rejected_lines(
    files_df: DataFrame, pattern: str, schema: StructType
) -> DataFrame:
    """Return the lines that `parse_records` drops, with their file_path and rejection reason."""
    reason = F.when(is_valid_record("line"), "wrong number of fields").otherwise(
        "wrongly quoted"
    )
    return (
        files_df.filter(matches_pattern("file_path", pattern))
        .select("file_path", F.explode(record_lines("body")).alias("line"))
        .filter(~is_valid_record("line", len(_non_partition_fields(pattern, schema))))
        .withColumn("reason", reason)
    )


def rejects_table_name(table: str) -> str:
    """Return the name of the table that stores the `get_rejected_lines` output for a loaded table."""
    return f"{table}_rejected"


def parse_header_fields(files_df: DataFrame) -> DataFrame:
    """Return one row per header field of each file: file_path, header, position and raw_name.

    A file whose first line is empty or incorrectly quoted produces no rows.
    """
    return (
        files_df.select("file_path", header_line("body").alias("header"))
        .filter(F.col("header") != "")
        .select(
            "*", F.posexplode(record_fields("header")).alias("position", "raw_name")
        )
        .withColumn("position", F.col("position") + 1)
    )


def parse_by_header(files_df: DataFrame, file_path: str) -> DataFrame:
    """Parse one file into string columns named after its header, preserving leading zeros in ids.

    Returns an empty single-column DataFrame if the header is missing or malformed.
    """
    schema = infer_header_schema(files_df, file_path)
    if not schema.fields:
        return files_df.select(F.col("body").alias("column_1")).filter(F.lit(False))
    return parse_records(files_df, file_path, schema)


def infer_header_schema(files_df: DataFrame, file_path: str) -> StructType:
    """Infer an all-string schema from a file's header. A missing or malformed one gives no fields."""
    fields_df = parse_header_fields(files_df.filter(F.col("file_path") == file_path))
    header = [
        name for _, name in sorted(fields_df.select("position", "raw_name").collect())
    ]
    return StructType(
        [StructField(name, StringType()) for name in _normalize_header(header)]
    )


def _normalize_header(header: list[str]) -> list[str]:
    """Convert header names to snake_case, disambiguating empty and duplicate names by position."""
    names: list[str] = []
    for position, field in enumerate(header, start=1):
        name = snake_case(field) or f"column_{position}"
        while name in names:
            name = f"{name}_{position}"
        names.append(name)
    return names


def _non_partition_fields(pattern: str, schema: StructType) -> list[StructField]:
    return [field for field in schema if field.name not in get_partition_keys(pattern)]
