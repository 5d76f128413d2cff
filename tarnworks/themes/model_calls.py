"""Run language model inference for every film, caching answers to avoid paying for repeat calls.

A model is a function that takes a list of prompts and returns one answer per prompt. It runs on
the executors, where it may call a remote service or use local weights.
"""

import hashlib
import inspect
import math
import re
import sys
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnworks.operators.joins import find_hot_keys, salted_join
from tarnworks.session import checkpoint, new_scratch_path
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables
from tarnworks.themes.documents import read_documents
from tarnworks.themes.summaries import FILM_INSTRUCTION

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LanguageModel = Callable[[list[str]], Sequence[str]]

THEMES_TABLE = "film_theme_summaries"
ANSWERS_TABLE = "film_theme_answers"
ANSWER_SCHEMA = "prompt_key string, answer string, error string"
STUB_MODEL_KEYWORDS = 5

# Sent after a batch fails. If this prompt also fails, the model is considered unavailable.
HEALTH_CHECK_PROMPT = f"{FILM_INSTRUCTION}Two friends climb a mountain."
MODEL_UNAVAILABLE_MESSAGE = "the model is unavailable"


class ModelUnavailableError(Exception):
    """Raised when the model is unavailable. Earlier answers are cached, so a rerun can resume."""


@dataclass(frozen=True)
class CallPolicy:
    """Batching, retry and concurrency settings for model calls.

    Attributes:
        batch_size: Number of prompts per call.
        attempts: Maximum attempts per call, with exponential backoff between them.
        first_pause: Delay in seconds before the first retry; doubles on each further retry.
        wave_size: Prompts per chunk of answers written. An interruption loses at most one chunk.
        parallel_calls: Number of tasks calling the model; defaults to one per cluster core.
    """

    batch_size: int = 64
    attempts: int = 3
    first_pause: float = 1.0
    wave_size: int = 1_000_000
    parallel_calls: int | None = None


def stand_in_model(prompts: list[str]) -> list[str]:
    """Offline stub model: return the most frequent long words after each prompt's instruction."""
    answers = []
    for prompt in prompts:
        counts = Counter(re.findall(r"[^\W\d_]{4,}", prompt.partition(": ")[2].lower()))
        ranked = sorted(counts, key=lambda word: (-counts[word], -len(word), word))
        answers.append(", ".join(ranked[:STUB_MODEL_KEYWORDS]))
    return answers


def get_model_id(model: LanguageModel) -> str:
    """Return a module-level function's qualified name, or a hash of the model's code and state."""
    if inspect.isfunction(model) and "<" not in model.__qualname__:
        return f"{model.__module__}.{model.__qualname__}"
    return hashlib.sha256(cloudpickle.dumps(model)).hexdigest()


def answer_prompts(
    df: DataFrame,
    model: LanguageModel,
    target: Namespace,
    table: str,
    policy: CallPolicy,
    model_id: str | None = None,
) -> DataFrame:
    """Replace the prompt column with the model's answer, or its error if every call failed.

    Results are cached in `table`, keyed by a hash of the model ID and the prompt. Prompts are
    deduplicated, and a rerun with the same model sends only those with no cached answer. Raises
    `ModelUnavailableError` after the first chunk in which the model is unavailable.
    """
    target.ensure_table(table, StructType.fromDDL(ANSWER_SCHEMA))
    key_prefix = F.lit(f"{model_id or get_model_id(model)}\n")
    keyed = df.withColumn("prompt_key", F.sha2(F.concat(key_prefix, "prompt"), 256))
    prompts = keyed.select("prompt_key", "prompt").dropna().distinct()
    cached_answers = target.table(table).where(F.isnotnull("answer"))
    num_partitions = (
        policy.parallel_calls or target.spark.sparkContext.defaultParallelism
    )
    run_inference = partial(_answer_partition, model, policy)
    for chunk in _split_into_chunks(
        prompts.join(cached_answers, "prompt_key", "left_anti"), policy.wave_size
    ):
        results = chunk.repartition(num_partitions, "prompt_key").mapInPandas(
            run_inference, ANSWER_SCHEMA
        )
        observation = Observation()
        outage_error = F.when(
            F.col("error").startswith(MODEL_UNAVAILABLE_MESSAGE), F.col("error")
        )
        target.append(
            table, results.observe(observation, F.max(outage_error).alias("outage"))
        )
        if observation.get["outage"]:
            raise ModelUnavailableError(observation.get["outage"])

    error = F.when(F.count("answer") == 0, F.max("error")).alias("error")
    results = (
        target.table(table)
        .groupBy("prompt_key")
        .agg(F.max("answer").alias("answer"), error)
    )
    keyed = keyed.drop("prompt")
    hot_keys = find_hot_keys(keyed, ["prompt_key"])
    return salted_join(keyed, results, ["prompt_key"], hot_keys, "left").drop(
        "prompt_key"
    )


def film_theme_summaries(
    spark: SparkSession,
    tables: Tables,
    target: Namespace | None = None,
    model: LanguageModel = stand_in_model,
    policy: CallPolicy = CallPolicy(),
    model_id: str | None = None,
) -> DataFrame:
    """Write a model-generated theme summary for each dated film, dropping duplicate rows.

    Rejected prompts have `error` set. If the model is unavailable, the job fails and leaves the
    existing table unchanged. Rerun with the same target to resume or to retry failed prompts.
    """
    target = target or Namespace.scratch(spark, "film_theme_summaries")
    prompts = read_documents(spark, tables).select(
        "id",
        "title",
        "decade",
        F.concat(F.lit(FILM_INSTRUCTION), "overview").alias("prompt"),
    )
    answers = answer_prompts(prompts, model, target, ANSWERS_TABLE, policy, model_id)
    target.replace(
        THEMES_TABLE, answers.withColumnRenamed("answer", "film_themes").distinct()
    )
    return target.table(THEMES_TABLE)


def _split_into_chunks(prompts: DataFrame, chunk_size: int) -> list[DataFrame]:
    """Split the prompts into independently readable chunks of about `chunk_size` rows."""
    prompts = checkpoint(prompts)
    num_chunks = math.ceil(prompts.count() / chunk_size)
    if num_chunks < 2:
        return [prompts] * num_chunks
    spark = prompts.sparkSession
    chunk_id = F.pmod(F.xxhash64("prompt_key"), F.lit(num_chunks))
    staging_path = new_scratch_path(spark, "waves")
    chunked = prompts.withColumn("wave", chunk_id)
    chunked.hint("rebalance", "wave").write.partitionBy("wave").parquet(staging_path)
    staged = spark.read.schema(chunked.schema).parquet(staging_path)
    return [
        staged.where(F.col("wave") == index).drop("wave") for index in range(num_chunks)
    ]


def _answer_partition(
    model: LanguageModel, policy: CallPolicy, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Call the model in batches, retrying failed batches per prompt unless it is unavailable."""
    is_unavailable = False
    for frame in frames:
        for start in range(0, len(frame), policy.batch_size):
            if is_unavailable:
                break
            batch = frame.iloc[start : start + policy.batch_size]
            prompts = batch["prompt"].tolist()
            results = _call_with_retries(
                model, prompts, policy.attempts, policy.first_pause
            )
            if batch_error := results[0][1]:
                if is_unavailable := bool(
                    _call_with_retries(model, [HEALTH_CHECK_PROMPT])[0][1]
                ):
                    results = [
                        (None, f"{MODEL_UNAVAILABLE_MESSAGE}: {batch_error}")
                    ] * len(prompts)
                else:
                    results = [
                        _call_with_retries(model, [prompt])[0] for prompt in prompts
                    ]
            result_frame = pd.DataFrame(
                results, columns=["answer", "error"], index=batch.index
            )
            yield batch[["prompt_key"]].join(result_frame)


def _call_with_retries(
    model: LanguageModel,
    prompts: list[str],
    attempts: int = 1,
    retry_delay: float = 0.0,
) -> list[tuple[str | None, str | None]]:
    """Return (answer, error) per prompt. If every attempt fails, all prompts get the same error."""
    try:
        return [
            (answer, None) for _, answer in zip(prompts, model(prompts), strict=True)
        ]
    except Exception as error:
        if attempts <= 1:
            return [(None, f"{type(error).__name__}: {error}")] * len(prompts)
    time.sleep(retry_delay)
    return _call_with_retries(model, prompts, attempts - 1, retry_delay * 2)
