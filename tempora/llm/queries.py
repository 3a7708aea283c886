"""The operators on the tables of a folder, with production parameters.

Every function takes (spark, folder) and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import compression_quality, line_labels
from tempora.llm.chat_snapshots import format_chats
from tempora.llm.embedding_graph import similar_vectors
from tempora.llm.pii_surrogates import replace_pii
from tempora.llm.repeated_passages import remove_repeated
from tempora.llm.secret_scan import scan_secrets
from tempora.llm.sequence_packing import pack_sequences
from tempora.llm.shared_files import shared_folder
from tempora.llm.sketch_dedup import near_duplicates
from tempora.llm.source_mixture import mix_sources
from tempora.llm.token_files import read_token_ids, write_token_ids
from tempora.llm.tokenizer_alignment import align_tokenizers

#: Weights that the sources take in turn, and the words of the mix as a share
#: of all words.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
#: Names the surrogates' key space; a real corpus brings its own secret.
SURROGATE_KEY = "public-corpus"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in sequences of 1024 tokens: one row per piece."""
    return pack_sequences(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mix = mix_sources(table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in every document, with a digest of the known forms."""
    found = scan_secrets(table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document. The model learns from the labels of
    two thirds of the ids; the others are held out for its assessment."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = compression_quality.fit_on(docs, table(spark, folder, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), compression_quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and content verdict of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    field = line_labels.fit_on(docs, table(spark, folder, "labels"))
    return docs.select("doc_id", line_labels.judge("text", field).alias("rules")).select("doc_id", "rules.*")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one begins with, as text."""
    return format_chats(table(spark, folder, "conversations"))


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for personal data."""
    return replace_pii(table(spark, folder, "documents").select("doc_id", "text"), SURROGATE_KEY)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), width=3, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages of 35 words."""
    kept = remove_repeated(table(spark, folder, "documents"), width=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, whatever their labels."""
    return similar_vectors(table(spark, folder, "embeddings"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back
    from the coded files."""
    path = f"{shared_folder(spark)}/token-ids-{uuid.uuid4().hex}"
    write_token_ids(table(spark, folder, "documents"), path)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Corresponding tokens of two public tokenizers in every document."""
    return align_tokenizers(table(spark, folder, "documents"))
