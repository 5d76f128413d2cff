"""Manually maintained lookup files: guides, routes, stores, warehouses and route closures."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnworks.functions.columns import quoted
from tarnworks.lake.feeds import (
    LOOKUP_FILE_NAMES,
    LOOKUPS_SOURCE,
    ROUTE_CLOSURES_FILE,
    get_lookup_table_name,
)
from tarnworks.operators.schema import union_with_label
from tarnworks.plans.flow import Component, load_sources, run_flow
from tarnworks.sources.csv_files import (
    parse_header_fields,
    parse_by_header,
    parse_records,
)
from tarnworks.sources.files import Source
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables, read_table

CLOSURE_SCHEMA = "route_id string, start_date date, end_date date, reason string"


def parse_route_closures(files: DataFrame) -> DataFrame:
    """Parse closures from a DataFrame of files, without cleansing. Invalid dates become null."""
    return parse_records(files, ROUTE_CLOSURES_FILE, StructType.fromDDL(CLOSURE_SCHEMA))


def load_closure_file(
    root: str, target: Namespace, file_name: str = ROUTE_CLOSURES_FILE
) -> DataFrame:
    """Load the closure file under `root` into a typed table. Its extension sets the format."""
    table = get_lookup_table_name(ROUTE_CLOSURES_FILE)
    schema = StructType.fromDDL(CLOSURE_SCHEMA)
    load_sources(
        [Source(table, root, file_name, schema, format="auto", untidy=True)], target
    )
    return target.table(table)


def load_lookup_files(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Load each lookup file into an all-string table and return control totals per header field."""
    target = target or Namespace.scratch(spark, "lookup_files")
    files = read_table(spark, tables, LOOKUPS_SOURCE).filter(
        F.col("file_path").isin(*LOOKUP_FILE_NAMES)
    )
    components = {
        name: Component(
            get_lookup_table_name(name), partial(parse_by_header, files, name)
        )
        for name in LOOKUP_FILE_NAMES
    }
    run_flow(list(components.values()), target)

    cells = {
        name: _explode_cells(target.table(component.name))
        for name, component in components.items()
    }
    agg_exprs = {
        "row_count": F.count("*"),
        "null_count": F.count_if(F.isnull("value")),
        "distinct_count": F.count_distinct("value"),
    }
    keys = ["file_path", "position"]
    column_stats = (
        union_with_label(cells, "file_path")
        .groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    return (
        parse_header_fields(files)
        .join(column_stats, keys, "left")
        .select(
            *keys,
            F.nullif("raw_name", F.lit("")).alias("header_name"),
            *(F.zeroifnull(name).alias(name) for name in agg_exprs),
        )
    )


def _explode_cells(df: DataFrame) -> DataFrame:
    values = F.array(*map(quoted, df.columns))
    cells = df.select(F.posexplode(values).alias("offset", "value"))
    return cells.select((F.col("offset") + 1).alias("position"), "value")
