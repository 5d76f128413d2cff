"""Score texts for toxicity after reversing obfuscation used to evade filters.

`deobfuscation` restores each text using a character model fitted on the whole corpus, and the
classifier in `markers` scores the result. Scores depend only on the text, which is never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.llm.arrays import (
    to_list_array,
    as_numpy,
    dictionary_encode,
    flatten_lists,
    lengths_to_offsets,
    get_parent_indices,
)
from tarnworks.llm.characters import CharacterModel
from tarnworks.llm.deobfuscation import fit_character_model, restore
from tarnworks.llm.markers import MarkerModel, FeatureOccurrences, extract_features
from tarnworks.llm.tasks import (
    Columns,
    pack_columns,
    map_documents,
    map_slices,
    materialize,
    select_texts,
    unpack_columns,
)

TOXICITY_THRESHOLD = 0.5


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set reserved for model evaluation."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


@dataclass(frozen=True)
class ToxicityModel:
    """Scores documents for toxicity. Null or empty text scores the same as text without markers.

    Rows are processed independently, including duplicates and rows with a null id.
    """

    characters: Broadcast[CharacterModel]
    markers: MarkerModel

    def restore(self, docs: DataFrame) -> DataFrame:
        """Add or replace restored_text, the deobfuscated text used for scoring."""

        def restore_batch(batch: pa.RecordBatch) -> Columns:
            return {"restored_text": restore(batch["text"], self.characters.value)}

        return map_documents(
            docs, pack_columns(docs), restore_batch, "restored_text string"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace score (0 to 1) and predicted (1 if score >= 0.5, else 0)."""

        def score_batch(batch: pa.RecordBatch) -> Columns:
            scores = self._scores(batch)
            return {
                "score": scores,
                "predicted": (scores >= TOXICITY_THRESHOLD).astype(np.int32),
            }

        return map_documents(
            docs, pack_columns(docs), score_batch, "score double, predicted int"
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out documents predicted to be toxic and return the rest unchanged."""

        def filter_batch(batch: pa.RecordBatch) -> Columns:
            non_toxic = batch.filter(self._scores(batch) < TOXICITY_THRESHOLD)
            return dict(zip(non_toxic.schema.names, non_toxic.columns))

        packed_docs = pack_columns(docs)
        return map_slices(packed_docs, filter_batch, packed_docs.schema).select(
            *unpack_columns(docs.columns)
        )

    def _scores(self, batch: pa.RecordBatch) -> np.ndarray:
        return self.markers.scores(restore(batch["text"], self.characters.value))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_markers: int = 8192,
) -> ToxicityModel:
    """Fit the character model on all documents, and the classifier on labels (doc_id, toxic).

    The classifier trains on at most `max_examples` labelled documents, sampled by a hash of their
    id. Its features are the `max_markers` words and stems most associated with the label. Null
    labels are ignored, and conflicting labels resolve to toxic. Without toxic examples, nothing is
    predicted toxic.
    """
    char_model = docs.sparkSession.sparkContext.broadcast(fit_character_model(docs))
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")).dropna()
    )
    sampled_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )

    def restore_examples(batch: pa.RecordBatch) -> Columns:
        return {
            "text": restore(batch["text"], char_model.value),
            "toxic": batch["toxic"],
        }

    examples = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    examples = map_slices(examples, restore_examples, "text string, toxic boolean")
    return ToxicityModel(
        char_model, _fit_markers(materialize(examples, "examples"), max_markers)
    )


def _fit_markers(examples: DataFrame, max_markers: int) -> MarkerModel:
    n_examples, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    candidate_features = _select_candidate_features(
        examples, (n_toxic + 1) / (n_examples + 2), max_markers
    )

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        row_indices, features, log_lengths = extract_features(
            batch["text"], candidate_features
        )
        feature_lists = to_list_array(
            features, lengths_to_offsets(np.bincount(row_indices, minlength=len(batch)))
        )
        return {
            "features": feature_lists,
            "log_length": log_lengths,
            "toxic": batch["toxic"],
        }

    schema = "features array<bigint>, log_length double, toxic boolean"
    # Sort by hash so floating-point sums, and hence the model, do not depend on partitioning.
    featurized = map_slices(examples, featurize_batch, schema).withColumn(
        "order", F.xxhash64("*")
    )
    featurized = featurized.toArrow().sort_by("order")
    features, offsets = flatten_lists(featurized["features"].combine_chunks())
    log_lengths = as_numpy(featurized["log_length"])
    occurrences = FeatureOccurrences(
        get_parent_indices(np.diff(offsets)), as_numpy(features), log_lengths
    )
    return MarkerModel.fit(occurrences, as_numpy(featurized["toxic"]))


def _select_candidate_features(
    examples: DataFrame, toxic_prior: float, max_markers: int
) -> np.ndarray:
    """Select the features most associated with toxicity by G-test and return their sorted ids."""

    def count_features(batch: pa.RecordBatch) -> Columns:
        row_indices, features, _ = extract_features(batch["text"])
        unique_features, indices = dictionary_encode(pa.array(features))
        n_toxic = np.bincount(
            indices[as_numpy(batch["toxic"])[row_indices]],
            minlength=len(unique_features),
        )
        return {
            "feature": unique_features,
            "n_toxic": n_toxic,
            "n_all": np.bincount(indices),
        }

    def g_test_term(observed: Column, prior: float) -> Column:
        return F.zeroifnull(observed * F.log(observed / (F.col("n_all") * prior)))

    toxic_count = F.col("n_toxic")
    clean_count = F.col("n_all") - F.col("n_toxic")
    top_features = (
        map_slices(examples, count_features, "feature bigint, n_toxic int, n_all int")
        .groupBy("feature")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_all").alias("n_all"))
        .filter(
            (toxic_count > 1)
            & (toxic_count > clean_count)
            & (toxic_count > F.col("n_all") * toxic_prior)
        )
        .orderBy(
            -g_test_term(toxic_count, toxic_prior)
            - g_test_term(clean_count, 1 - toxic_prior),
            "feature",
        )
        .limit(max_markers)
    )
    return np.sort(as_numpy(top_features.toArrow()["feature"]))
