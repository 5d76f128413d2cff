"""Jobs that apply each corpus operator to a full table with its production settings.

The jobs return digests where the operators return texts or ids, so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.llm.embeddings import find_near_duplicate_vectors
from tarnworks.llm.expressions import extract_words
from tarnworks.llm.jaccard import SimilarityConfig, jaccard_join
from tarnworks.llm.lines import dedup_lines
from tarnworks.llm.packing import pack_documents
from tarnworks.llm.pieces import PieceCodec
from tarnworks.llm.quality import assess_quality
from tarnworks.llm.substrings import dedup_substrings
from tarnworks.llm.tables import read_corpus_table
from tarnworks.llm.token_store import write_token_store
from tarnworks.llm.tokens import resolve_tokenizer_path
from tarnworks.llm.toxicity import ToxicityModel, fit_toxicity_model, is_held_out
from tarnworks.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from tarnworks.session import new_scratch_path
from tarnworks.sources.tables import Tables

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_END_ID = 2
STORE_END_ID = 1

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def near_duplicate_documents(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_corpus_table(spark, tables, "documents")
    return jaccard_join(docs, SimilarityConfig(shingle_words=3, threshold=0.9))


def near_duplicate_embeddings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster vectors linked by a cosine similarity of at least 0.98 within each label."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, tables, "embeddings"), threshold=0.98
    )


def packed_sequences(
    spark: SparkSession, tables: Tables, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences with EOS id 2 and return each chunk's position."""
    docs = read_corpus_table(spark, tables, "documents")
    chunks = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def stored_token_ids(
    spark: SparkSession,
    tables: Tables,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write all documents to a token store with EOS id 1 and summarise the stored entries."""
    store = write_token_store(
        read_corpus_table(spark, tables, "documents"),
        folder or new_scratch_path(spark, "token_store"),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        STORE_END_ID,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to host reputation."""
    return classify_urls(read_corpus_table(spark, tables, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's base counts, filter decision and quality probability."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = assess_quality(read_corpus_table(spark, tables, "documents"))
    return assessed.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def sampled_pieces(
    spark: SparkSession, tables: Tables, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a subword segmentation of each document and check whether it decodes losslessly."""
    codec = PieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = codec.encode(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    )
    digest = F.sha2("text", 256)
    return codec.decode(
        encoded.select("doc_id", "piece_ids", digest.alias("original"))
    ).select(
        "doc_id",
        "piece_ids",
        F.array_size("piece_ids").cast("bigint").alias("n_pieces"),
        digest.alias("decoded_sha256"),
        digest.eqNullSafe(F.col("original")).alias("lossless"),
    )


def line_dedup_digests(spark: SparkSession, tables: Tables) -> DataFrame:
    """Hash each document after removing long lines shared by at least five documents."""
    deduped = dedup_lines(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", digest)


def substring_dedup_digests(spark: SparkSession, tables: Tables) -> DataFrame:
    """Hash each document after removing 50-word passages that occur in an earlier document."""
    deduped = dedup_substrings(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.array_join(extract_words(F.col("text")), " "), 256).alias(
        "kept_sha256"
    )
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    scored = train_toxicity_model(spark, docs, tables).score(docs)
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, tables: Tables
) -> ToxicityModel:
    """Train a toxicity model on `docs`, excluding held-out labels."""
    labels = read_corpus_table(spark, tables, "labels")
    return fit_toxicity_model(docs, labels.filter(~is_held_out(F.col("doc_id"))))
