"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it returned; ``run`` stores
every stage's result in the session's shared folder, so a stage never repeats
the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import line_labels
from tempora.llm.queries import MIX_SHARE, SOURCE_WEIGHTS, table
from tempora.llm.secret_scan import redact_secrets
from tempora.llm.sequence_packing import pack_sequences
from tempora.llm.shared_files import settled
from tempora.llm.sketch_dedup import near_duplicates
from tempora.llm.source_mixture import mix_sources


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the line labels are learnt from
    the labelled documents of the folder."""
    field = line_labels.fit_on(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return docs.withColumn("_rules", line_labels.judge("text", field)).where("_rules.kept").drop("_rules")


def _keyed(docs: DataFrame) -> DataFrame:
    """Stored copy of ``docs`` with ``_row``, unique for each row, and
    ``_order``, which depends on the row's content only."""
    marked = docs.withColumn("_row", F.monotonically_increasing_id())
    return settled(marked.withColumn("_order", F.xxhash64(*docs.columns)), "keyed")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles,
    that with the smallest id. Only texts decide: rows without id or with an
    id that others have too are documents of their own."""
    rows = _keyed(docs)
    groups = near_duplicates(rows, id_column="_row").select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_order", "_row")).alias("first")
    kept = rows.select("_row", "doc_id", "_order").join(groups, "_row").groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, secrets in their texts replaced by a mark."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it."""
    rows = _keyed(docs)
    copies = mix_sources(rows, SOURCE_WEIGHTS, MIX_SHARE, id_column="_row", order_column="_order").where("copies > 0").select("_row", "copies")
    return rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 1024 tokens."""
    return pack_sequences(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("secrets", remove_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Result of the last stage for the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
