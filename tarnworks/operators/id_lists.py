"""Map arrays of ids to arrays of names.

Order and duplicate ids are preserved. An unmatched id maps to a single null, and an id with
multiple lookup rows maps to all of their names in code point order, nulls last. A null array
maps to an empty array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tarnworks.functions.lists import nulls_last_keys, collect_sorted_list
from tarnworks.operators.constants import constant_array
from tarnworks.operators.joins import find_hot_keys, lookup_join, salted_join

# Map lookups in Spark are linear scans, so beyond a few hundred entries a join is faster.
INLINE_MAX_ROWS = 256
INLINE_MAX_CHARACTERS = 2**16


def map_ids(
    df: DataFrame,
    ids_col: str,
    lookup_df: DataFrame,
    lookup_id_col: str,
    lookup_name_col: str,
    output_col: str,
    inline_max_rows: int = INLINE_MAX_ROWS,
) -> DataFrame:
    """Add `output_col` with the names for the ids in the array column `ids_col`.

    A small lookup is inlined as a map literal to avoid a shuffle. Otherwise each distinct array
    is mapped once with a join, and the result is joined back to the input rows.
    """
    lookup_df = lookup_df.select(
        lookup_id_col, F.col(lookup_name_col).cast("string")
    ).toDF("id", "name")
    lookup_df = lookup_df.filter(F.isnotnull("id"))
    entries = lookup_df.take(inline_max_rows + 1)
    total_chars = sum(len(name or "") for _, name in entries)
    if len(entries) <= inline_max_rows and total_chars <= INLINE_MAX_CHARACTERS:
        mapped_df = df.withColumn(
            output_col, _map_inline(ids_col, entries, lookup_df.schema["id"])
        )
    else:
        mapped_df = _map_by_join(df, ids_col, lookup_df, output_col)
    return mapped_df.select(
        *df.columns, F.coalesce(output_col, F.array()).alias(output_col)
    )


def collect_ids_and_names(
    elements_df: DataFrame, key_col: str, order_by: Sequence[str], lookup_df: DataFrame
) -> DataFrame:
    """Aggregate one row per element, identified by `id`, into arrays of ids and names.

    The lookup must have id and name columns, with unique ids. Returns one row per key with the
    arrays ids and names, sorted by `order_by` and id; null ids are dropped. Names are joined
    before aggregating, which avoids exploding the arrays afterwards.
    """
    joined_df = lookup_join(
        elements_df.select(key_col, *order_by, "id"), lookup_df, ["id"], "left"
    )
    entry = F.when(
        F.isnotnull("id"), F.struct(*nulls_last_keys(order_by), "id", "name")
    )
    grouped_df = joined_df.groupBy(key_col).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return grouped_df.select(
        key_col, F.col("entries.id").alias("ids"), F.col("entries.name").alias("names")
    )


def _map_inline(ids_col: str, entries: Sequence[Row], id_field: StructField) -> Column:
    names_by_id: dict[object, list[str | None]] = {}
    for entry in sorted(
        entries, key=lambda entry: (entry.name is None, entry.name or "")
    ):
        names_by_id.setdefault(entry.id, []).append(entry.name)
    schema = StructType([id_field, StructField("names", ArrayType(StringType()))])
    lookup_map = F.map_from_entries(constant_array(names_by_id.items(), schema))

    def get_names(element_id: Column) -> Column:
        return F.coalesce(
            F.try_element_at(lookup_map, element_id), F.array(F.lit(None))
        )

    return F.flatten(F.transform(ids_col, get_names))


def _map_by_join(
    df: DataFrame, ids_col: str, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    # Use a hash of the array as the join key to avoid copying the array to every exploded row.
    keyed_df = df.withColumn("_list", F.unhex(F.sha2(F.to_json(ids_col), 256)))
    elements_df = (
        keyed_df.select("_list", ids_col)
        .distinct()
        .select("_list", F.posexplode(ids_col).alias("at", "id"))
    )
    names_df = (
        lookup_join(elements_df, lookup_df, ["id"], "left")
        .groupBy("_list")
        .agg(collect_sorted_list("name", ["at"]).alias(output_col))
    )
    return salted_join(
        keyed_df, names_df, ["_list"], find_hot_keys(keyed_df, ["_list"]), "left"
    )
