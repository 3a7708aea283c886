"""Near-duplicate documents by bottom-k sketches.

A document is the set of its word shingles. One hash function orders all
shingles, and a document's sketch holds its smallest hashes.

1. Documents with equal sets form a class; only one of each class goes on.
2. Inverted lists, by pairs of neighbouring values at the low end of the
   sketches, bring together documents whose sketches overlap. Two documents
   that are similar enough miss each other there about once in ten million.
3. Members of a list are compared by the estimate of the Jaccard similarity
   from the sketch of their union. The estimate has a margin of six standard
   deviations; what it connects is a candidate group.
4. Within candidate groups the full shingle sets decide.

Long lists and large groups are split into blocks that meet in pairs, and only
links that connect are written, so rows grow with the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.components import smallest_reachable
from tempora.llm.meeting import each_unit, linked_to_first, meeting_units, shared_counts
from tempora.llm.shared_files import settled
from tempora.llm.words import blocks, span_hashes, window_hashes

RETAINED = 64
LOOKED_UP = 20
LIST_BLOCK = 1024
GROUP_BLOCK = 512


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of the whole text
    if it is shorter."""
    if 0 < len(words) < width:
        return span_hashes(words, np.array([0]), np.array([len(words)]))
    return np.unique(window_hashes(words, width))


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, ids = [], batch["id"].tolist()
            for block in blocks(batch["text"].tolist(), lower=True):
                for i, j in enumerate(block.texts):
                    full = shingle_set(block.of(i), width)
                    low = (full[:RETAINED] >> np.uint64(32)).astype(np.uint32)
                    digest = int(np.bitwise_xor.reduce(full * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)) if len(full) else 0
                    rows.append((ids[j], len(full), int(full.sum(dtype=np.uint64).view(np.int64)), digest, low.view(np.int32)))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "sum", "digest", "sketch"])

    return docs.mapInPandas(sketch, "id long, n_shingles long, sum long, digest long, sketch array<int>")


def estimated(sketches: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Estimated similarity of each two documents. Both sketches are complete
    up to the smaller of their largest values; up to there their union is a
    sketch of the union."""
    shared = shared_counts(sketches)
    ends = np.array([s[-1] if n > len(s) else np.uint32(0xFFFFFFFF) for s, n in zip(sketches, sizes, strict=True)], dtype=np.uint32)
    within = np.stack([np.searchsorted(s, ends, "right") for s in sketches])
    return shared / np.maximum(within + within.T - shared, 1)


def _candidate_links(lists: DataFrame, least: float) -> DataFrame:
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in each_unit(batches):
            similar = estimated([s.view(np.uint32) for s in unit["sketch"]], unit["n_shingles"]) >= least
            a, b = linked_to_first(similar, unit["id"])
            if len(a):
                yield pd.DataFrame({"a": a, "b": b})

    return lists.repartition("unit").sortWithinPartitions("unit").mapInPandas(compare, "a long, b long")


def _confirmed_links(docs: DataFrame, candidates: DataFrame, width: int, percent: int) -> DataFrame:
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for block in blocks(batch["text"].tolist(), lower=True):
                own = [shingle_set(block.of(i), width).view(np.int64) for i in range(len(block.texts))]
                yield pd.DataFrame({"id": ids[block.texts.start : block.texts.stop], "shingles": own})

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in each_unit(batches):
            shared = shared_counts(list(unit["shingles"]))
            sizes = np.diag(shared)
            a, b = linked_to_first(100 * shared >= percent * (sizes[:, None] + sizes - shared), unit["id"])
            if len(a):
                yield pd.DataFrame({"a": a, "b": b})

    full = docs.join(candidates, "id", "left_semi").mapInPandas(sets, "id long, shingles array<long>")
    units = meeting_units(candidates, ["component"], "id", GROUP_BLOCK).select("unit", "id")
    return units.join(full, "id").select("unit", "id", "shingles").repartition("unit").sortWithinPartitions("unit").mapInPandas(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents that are linked by a Jaccard similarity of at least
    ``percent`` (between 50 and 99) on shingles of ``width`` words, letters
    A to Z without case.

    One row per row of ``docs``: the id column (a whole number), n_shingles,
    component_id (smallest id that can be reached by links, itself included)
    and kept (whether the document is that one). Null and empty texts have no
    shingles and are linked with nothing. Repeated rows are duplicates of each
    other and share an id, so all of them are kept or none. A null id is its
    own component, null, and kept. An empty table gives an empty result.
    """
    named = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = settled(_sketches(named, width), "sketches")
    share = percent / 100
    same = ["n_shingles", "sum", "digest"]
    classes = sketches.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min(F.struct("id", "sketch")).alias("first")).select(*same, "first.*")

    # Different sets are similar enough only if their union has room for one
    # shingle that they don't share.
    different = settled(classes.where(F.col("n_shingles") >= math.floor(share / (1 - share))).select("id", "n_shingles", "sketch"), "classes")
    pairs = F.transform(F.sequence(F.lit(1), F.least(F.size("sketch") - 1, F.lit(LOOKED_UP))), lambda i: F.struct(F.element_at("sketch", i).alias("low"), F.element_at("sketch", i + 1).alias("high")))
    postings = different.where(F.size("sketch") > 1).select("id", F.inline(pairs))
    lists = meeting_units(postings, ["low", "high"], "id", LIST_BLOCK).select("unit", "id").join(different, "id")
    margin = 6 * math.sqrt(share * (1 - share) / RETAINED)
    candidates = smallest_reachable(_candidate_links(lists, share - margin))
    components = smallest_reachable(_confirmed_links(named, candidates.withColumnRenamed("node", "id"), width, percent))

    found = classes.select(*same, F.col("id").alias("node")).join(components, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    linked = sketches.select("id", *same).join(found, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return linked.select(
        F.col("id").alias(id_column), "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id"),
        (F.col("id").isNull() | (component == F.col("id"))).alias("kept"),
    )
