"""Encode texts as sampled SentencePiece segmentations and decode them back to text.

Training on varied segmentations (subword regularisation) makes a model more robust. Sampling is
seeded by each row's key, so it is deterministic across clusters, partitionings and task retries.
No shuffle is required.
"""

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarnworks.functions.columns import quoted
from tarnworks.llm.arrays import as_numpy
from tarnworks.llm.piece_lattice import PieceModel
from tarnworks.llm.tasks import Columns, pack_columns, map_documents, map_slices
from tarnworks.llm.tokens import read_vocabulary


class PieceCodec:
    """An encoder and decoder backed by a SentencePiece model broadcast to the executors.

    Texts get the usual leading space but are not normalised. Out-of-vocabulary characters fall back
    to byte pieces, as does a literal U+2581, which the model uses to represent a space. Every text
    therefore round-trips losslessly.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        model = PieceModel(read_vocabulary(spark, model_path))
        self._model: Broadcast[PieceModel] = spark.sparkContext.broadcast(model)

    def encode(self, docs: DataFrame, alpha: float = 0.5, seed: int = 0) -> DataFrame:
        """Add a `piece_ids` column, sampled from all segmentations of the full text.

        An `alpha` of 0 samples uniformly, while a large value gives the most probable segmentation.
        Use a different `seed` for each epoch. A null text yields null and an empty text yields an
        empty array. Rows with the same text and doc_id (including null) get the same ids. An
        existing piece_ids column is replaced and all other columns are preserved.
        """
        if alpha < 0:
            raise ValueError("alpha must not be negative")
        model = self._model

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            return {
                "piece_ids": model.value.sample(
                    batch["text"], as_numpy(batch["seed"]), alpha
                )
            }

        seeded_docs = pack_columns(docs).withColumn(
            "seed", F.xxhash64(F.lit(seed), "doc_id")
        )
        return map_documents(docs, seeded_docs, encode_batch, "piece_ids array<int>")

    def decode(self, df: DataFrame, output_column: str = "text") -> DataFrame:
        """Decode `piece_ids` into `output_column`, replacing any existing column with that name.

        A null array yields null. Null and control ids are skipped, and an out-of-range id raises
        an error.
        """
        model = self._model
        df = df.drop(quoted(output_column))

        def decode_batch(batch: pa.RecordBatch) -> Columns:
            texts = model.value.decode(batch["piece_ids"])
            return {
                "piece_ids": batch["piece_ids"],
                "others": batch["others"],
                "text": texts,
            }

        # Keep piece_ids out of the passthrough struct so that the ids are serialised only once.
        passthrough_columns = df.drop("piece_ids").columns
        nonempty_struct = F.struct(
            F.lit(0).alias(output_column), *map(quoted, passthrough_columns)
        )
        packed_df = df.select("piece_ids", nonempty_struct.alias("others"))
        schema = StructType([*packed_df.schema, StructField("text", StringType())])
        return map_slices(packed_df, decode_batch, schema, sized_by="piece_ids").select(
            *(F.col("others")[column].alias(column) for column in passthrough_columns),
            "piece_ids",
            F.col("text").alias(output_column),
        )
