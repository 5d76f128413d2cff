"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes the session, the previous stage's output and the input table directory. Its result
is materialized as Parquet in shared storage, so losing an executor only costs one task's work.
Every stage except the last preserves the document schema and recomputes n_chars for modified text.

Documents whose text is null, empty or emptied by a stage are kept and packed as a single end token.
Long documents are evaluated in full and split into as many chunks as needed. Line deduplication
drops rows with a null doc_id, and the Jaccard join collapses rows with the same id. Ties between
duplicates are broken by doc_id. Extra columns pass through regardless of name, nulls included.
Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.llm.jaccard import drop_near_duplicates
from tarnworks.llm.lines import dedup_lines
from tarnworks.llm.packing import pack_documents
from tarnworks.llm.queries import PACKING_END_ID, WORD_TOKENIZER, train_toxicity_model
from tarnworks.llm.substrings import dedup_substrings
from tarnworks.llm.tables import read_corpus_table
from tarnworks.llm.tasks import pack_columns, materialize, unpack_columns
from tarnworks.llm.tokens import resolve_tokenizer_path
from tarnworks.session import build_session


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Train a toxicity model on the labels table and drop the documents it flags."""
    return train_toxicity_model(spark, docs, tables_dir).drop_toxic(docs)


def remove_common_lines(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Remove lines of 40+ characters shared by five or more documents from all but the last."""
    return _apply_edits(docs, dedup_lines(pack_columns(docs)), "n_dropped")


def drop_near_copies(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return _apply_edits(docs, dedup_substrings(pack_columns(docs)), "n_removed")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the chunks with their token ids."""
    chunks = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents table in `tables_dir` and return the packed chunks."""
    df = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        df = materialize(stage(spark, df, tables_dir), name)
    return df


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


def _apply_edits(
    docs: DataFrame, edited_docs: DataFrame, edit_count_col: str
) -> DataFrame:
    columns = dict(zip(docs.columns, unpack_columns(docs.columns)))
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col(edit_count_col) > 0, length).otherwise(
            F.col("others.n_chars")
        )
        columns["n_chars"] = n_chars.alias("n_chars")
    return edited_docs.select(*columns.values())


if __name__ == "__main__":
    main()
