"""Schema definitions for the corpus tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tarnworks.sources.tables import Tables, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_corpus_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a corpus table from a directory of Parquet tables or a name-to-DataFrame mapping."""
    if isinstance(tables, Mapping):
        return tables[name]
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(str(tables), name))
