"""Load the reviews that stores upload as CSV files and combine them with other feedback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarnworks.functions.csv_text import (
    header_line,
    is_valid_record,
    record_fields,
    record_lines,
)
from tarnworks.functions.lists import find_duplicate_elements
from tarnworks.functions.paths import matches_pattern
from tarnworks.lake.feeds import (
    UPLOAD_FIELDS,
    UPLOAD_PATTERN,
    UPLOAD_SCHEMA,
    UPLOADS_SOURCE,
    UPLOADS_TABLE,
)
from tarnworks.operators.aggregates import with_share
from tarnworks.operators.schema import union_conformed
from tarnworks.plans.flow import Component, run_flow
from tarnworks.sources.csv_files import (
    parse_field,
    parse_records,
    get_rejected_lines,
    rejects_table_name,
)
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables, read_table

REJECTS_TABLE = rejects_table_name(UPLOADS_TABLE)
REVIEWS_TABLE = "reviews_all_channels"


def load_store_feedback(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Load the uploads into a typed table, deriving the store and date from each file path.

    Malformed lines are written to read_feedback_stores_rejected with their file path.
    """
    target = target or Namespace.scratch(spark, "store_feedback")
    files = read_table(spark, tables, UPLOADS_SOURCE)
    schema = StructType.fromDDL(UPLOAD_SCHEMA)
    components = [
        Component(UPLOADS_TABLE, lambda: parse_records(files, UPLOAD_PATTERN, schema)),
        Component(
            REJECTS_TABLE, lambda: get_rejected_lines(files, UPLOAD_PATTERN, schema)
        ),
    ]
    run_flow(components, target)
    return target.table(UPLOADS_TABLE)


def store_feedback_file_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report each upload's read status, header errors, and valid and malformed line counts."""
    expected_columns = StructType.fromDDL(UPLOAD_FIELDS).names
    status = (
        F.when(~matches_pattern("file_path", UPLOAD_PATTERN), "ignored")
        .when(F.col("body") == "", "empty")
        .otherwise("read")
    )
    # Null out the body of skipped files so that all their audit metrics are null.
    files = (
        read_table(spark, tables, UPLOADS_SOURCE)
        .withColumn("status", status)
        .withColumn("body", F.when(F.col("status") == "read", F.col("body")))
    )
    header = F.when(F.isnotnull("body"), record_fields(header_line("body")))
    column_names = F.transform(
        header, lambda name: F.translate(F.lower(F.trim(name)), " ", "_")
    )
    valid_flags = F.transform(
        record_lines("body"), lambda line: is_valid_record(line, len(expected_columns))
    )
    audit_df = files.select(
        "file_path", "status", column_names.alias("names"), valid_flags.alias("good")
    )
    return audit_df.select(
        "file_path",
        "status",
        F.array_size(F.array_except(F.lit(expected_columns), "names")).alias(
            "missing_columns"
        ),
        F.array_size(find_duplicate_elements("names")).alias("duplicate_columns"),
        F.array_size(F.array_remove("good", False)).cast("bigint").alias("good_lines"),
        F.array_size(F.array_remove("good", True)).cast("bigint").alias("bad_lines"),
    )


def union_reviews(feedback: DataFrame, uploads: DataFrame) -> DataFrame:
    """Union the deduplicated reviews from the Parquet feeds and uploads, labelled by source.

    Uploads are deduplicated as strings, so rows that differ only in unparseable values are kept.
    """
    schema = StructType.fromDDL(UPLOAD_FIELDS)
    string_schema = StructType(
        [StructField(name, StringType()) for name in (*schema.names, "store_id")]
    )
    typed_cols = {
        field.name: parse_field(F.col(field.name), field.dataType) for field in schema
    }
    store_reviews = (
        parse_records(uploads, UPLOAD_PATTERN, string_schema)
        .distinct()
        .withColumns(typed_cols)
        .withColumn("source", F.lit("stores"))
    )
    feed_reviews = (
        feedback.drop("landed_at").distinct().withColumnRenamed("feed", "source")
    )
    return union_conformed([feed_reviews, store_reviews])


def feedback_all_channels(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Write reviews from all channels to one table and return each source's rating distribution."""
    target = target or Namespace.scratch(spark, "feedback")
    feedback = read_table(spark, tables, "feedback")
    uploads = read_table(spark, tables, UPLOADS_SOURCE)
    target.replace(REVIEWS_TABLE, union_reviews(feedback, uploads))
    counts = target.table(REVIEWS_TABLE).groupBy("source", "rating").count()
    return with_share(
        counts.withColumnRenamed("count", "reviews"), "reviews", "share", ["source"]
    )
