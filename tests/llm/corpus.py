"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "One  two\n",
    "\n\nÉcole ÉCOLE école İ ß 日本語 😀 a\xa0b a\x1cb a\x85b nul\x00",
    "J\N{COMBINING CARON}a. It's <|endoftext|> <|Endoftext|> ~ a~ x.y, \N{LOWER ONE EIGHTH BLOCK}z",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "others",
    "node",
    "variant",
    "spans",
    "lost",
    "seed",
    "place",
    "Score",
    "N_WORDS",
    "n_lines",
    "component_id",
    "host",
    "rule",
    "content",
    "ids",
    "toxic",
    "_salt",
    "a.b c",
)


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abdeghilmnorstu", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(generate_words(n_words, seed))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for edit_index, position in enumerate(rng.sample(range(len(words)), n_edits)):
        words[position] = f"edit{seed}x{edit_index}"
    return " ".join(words)


def documents(spark, texts, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs or from plain texts, numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    ids = pa.array([row[0] for row in rows], pa.int64())
    table = pa.table(
        {"doc_id": ids, "text": pa.array([row[1] for row in rows], pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest ID in its component. `edges` must include both directions."""
    components = {node: node for node in nodes}
    while updates := [
        (a, components[b]) for a, b in edges if components[b] < components[a]
    ]:
        for node, component_id in updates:
            components[node] = min(components[node], component_id)
    return components


def assert_matches_document_sql(df: DataFrame, sql: str, docs: DataFrame) -> None:
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    expected = connection.execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def find_python_plan_nodes(df: DataFrame) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [marker for marker in ("Python", "InArrow", "InPandas") if marker in plan]


def list_data_files(directory) -> list[Path]:
    return sorted(path for path in Path(directory).rglob("[!._]*") if path.is_file())
