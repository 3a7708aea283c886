"""Near-duplicate vectors, found in a flat neighbour graph.

Equal vectors are one node of the graph, weighted by their number.

1. Vectors are assigned to the shards of their nearest centres, several each,
   so that the shards overlap.
2. In each shard every vector gets a neighbour list, pruned from all members:
   a neighbour is left out if one that was kept already is closer to it.
3. The lists of all shards are united.
4. Every vector searches the graph of its shards greedily, from the medoid and
   from its own place, and widens the search for as long as it finds vectors
   within the range. Their cosine, in double precision, confirms the links.

A shard that is too large, for instance because of one group of near copies, is
split into blocks that meet in pairs. Links are counted where they are found
and only those that connect are written, so rows grow with the vectors.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.components import smallest_reachable
from tempora.llm.meeting import each_unit, meeting_units
from tempora.llm.shared_files import settled

SHARDS_EACH = 4
BLOCK = 1000
#: The centres are fitted on a sample of at most so many vectors.
SAMPLE = 8000
MOST_CENTRES = 2000
#: Most neighbours outside the range that a vector chooses.
NEIGHBOURS = 32
BEAM = 4
#: Vectors with more than this share of all rows as copies are looked up in a
#: broadcast table, which so has fewer than 1000 rows.
COMMON = 1 / 1000


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """``id``, ``vector`` of length 1 and its ``digest``, which equal vectors
    share; without unusable vectors."""

    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, rows, digests = [], [], []
            for i, raw in zip(batch["id"], batch["vector"], strict=True):
                x = np.array([] if raw is None else raw, dtype=np.float64)
                size = np.abs(x).max() if len(x) and np.isfinite(x).all() else 0.0
                if size > 0:
                    x = x / size
                    ids.append(i)
                    rows.append(x / np.sqrt(x @ x) + 0.0)  # no negative zeros
                    digests.append(hashlib.blake2b(rows[-1].tobytes(), digest_size=16).digest())
            yield pd.DataFrame({"id": ids, "vector": rows, "digest": digests})

    return vectors.mapInPandas(scale, "id long, vector array<double>, digest binary")


def _equally_long(vectors: DataFrame, size: int) -> DataFrame:
    """``vectors`` with zeros after those shorter than ``size``."""
    return vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))))


def centres(sample: np.ndarray, n: int) -> np.ndarray:
    """At most ``n`` directions, none in the neighbourhood of another, so that
    a crowd of copies has one centre; then moved to the middle of their own."""
    chosen = sample[:1]
    for x in sample[1:]:
        if len(chosen) == n:
            break
        if (chosen @ x).max() < 0.7:
            chosen = np.vstack([chosen, x])
    for _ in range(3):
        own = (sample @ chosen.T).argmax(axis=1)
        sums = np.zeros_like(chosen)
        np.add.at(sums, own, sample)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        chosen = np.where(sizes > 1e-9, sums / np.maximum(sizes, 1e-9), chosen)
    return chosen


def pruned_neighbours(x: np.ndarray, least: float) -> list[np.ndarray]:
    """Pruned neighbour lists of the vectors, both ways.

    A neighbour is left out only if a kept one is closer to it than the vector
    itself; of equally close ones, as among copies, the first in order counts
    as closer. So from each vector with a cosine of at least ``least`` a path
    leads to the vector that comes closer with every step and never leaves the
    range. Only neighbours outside the range are limited in number.
    """
    near = x @ x.T
    edges = []
    for i in range(len(x)):
        own, left, n = near[i], near[i].copy(), 0
        left[i] = -np.inf
        while True:
            taken = int(left.argmax())
            if left[taken] == -np.inf or (n >= NEIGHBOURS and left[taken] < least):
                break
            edges.append((i, taken))
            n += 1
            left[near[taken] >= own if taken < i else near[taken] > own] = -np.inf
            left[taken] = -np.inf
    a, b = np.array(edges, dtype=np.int64).reshape(-1, 2).T
    a, b = np.divmod(np.unique(np.concatenate([a * len(x) + b, b * len(x) + a])), len(x))
    return np.split(b, np.searchsorted(a, np.arange(1, len(x))))


def search(x: np.ndarray, lists: list[np.ndarray], starts: list[int], query: np.ndarray, least: float) -> np.ndarray:
    """Places of vectors with a cosine of at least ``least``: the best places
    are followed until ``BEAM`` better ones are known, those within the range
    always."""
    seen = np.zeros(len(x), dtype=bool)
    seen[starts] = True
    waiting = [(-float(x[s] @ query), s) for s in set(starts)]
    heapq.heapify(waiting)
    found, best = [], []
    while waiting:
        minus, place = heapq.heappop(waiting)
        if -minus >= least:
            found.append(place)
        elif len(best) >= BEAM and -minus < best[0]:
            break
        heapq.heappush(best, -minus)
        if len(best) > BEAM:
            heapq.heappop(best)
        fresh = lists[place][~seen[lists[place]]]
        seen[fresh] = True
        for cosine, i in zip((x[fresh] @ query).tolist(), fresh.tolist(), strict=True):
            if cosine >= least or len(best) < BEAM or cosine > best[0]:
                heapq.heappush(waiting, (-cosine, i))
    return np.array(sorted(found), dtype=np.int64)


def _build(least: float):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in each_unit(batches):
            ids, lists = unit["id"], pruned_neighbours(np.stack(unit["vector"]), least)
            yield pd.DataFrame({"id": ids, "neighbours": [ids[own] for own in lists]})

    return build


def _links(least: float):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in each_unit(batches):
            order = np.argsort(unit["id"], kind="stable")
            ids, block, first = (unit[c][order] for c in ("id", "block", "first"))
            x, shards = np.stack(unit["vector"][order]), np.stack(unit["shards"][order])
            lists = []
            for own in unit["neighbours"][order]:
                place = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
                lists.append(place[ids[place] == own])
            medoid = int((x @ x.mean(axis=0)).argmax())
            copies = unit["copies"][order]
            here, n, found = unit["shard"][0], np.zeros(len(ids), dtype=np.int64), []
            for i in range(len(ids)):
                own = search(x, lists, [i, medoid], x[i], least)
                own = own[own != i]
                found.append(own)
                if len(own):
                    # Two vectors may meet in several shards and units; one counts.
                    common = np.where((shards[own][:, :, None] == shards[i]).any(axis=2), shards[own], np.iinfo(np.int32).max).min(axis=1)
                    n[i] = copies[own[(common == here) & ((block[own] != block[i]) | first[i])]].sum()
            linked = np.flatnonzero([len(own) > 0 for own in found])
            lowest = _lowest(found)[linked]
            # A search may find a link that the search from the other end misses.
            back = np.array([min(own[0], i) for i, own in enumerate(found) if len(own)], dtype=np.int64)
            yield pd.DataFrame({"a": np.tile(ids[linked], 2), "b": np.concatenate([ids[lowest], ids[back]]), "n": np.concatenate([n[linked], 0 * n[linked]])})

    return find


def _lowest(found: list[np.ndarray]) -> np.ndarray:
    """For each place the first place from which links lead to it."""
    label = np.full(len(found), -1)
    for first in range(len(found)):
        if label[first] < 0:
            label[first], waiting = first, [first]
            while waiting:
                own = found[waiting.pop()]
                fresh = own[label[own] < 0]
                label[fresh] = first
                waiting += fresh.tolist()
    return label


def similar_vectors(vectors: DataFrame, least: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Links between vectors with a cosine of at least ``least``.

    One row per row of ``vectors``: the id column (a whole number), n_links
    (other vectors linked directly), component_id (smallest id that can be
    reached by links, itself included) and kept (whether the vector is that
    one). Vectors that are null, empty, zero or hold a null or non-finite
    component are linked with nothing. Shorter vectors count as if zeros
    followed up to the longest one's length. Repeated rows with one id count as one vector (the first of them in
    order). A null id has no links and is kept. An empty table gives an empty
    result.
    """
    named = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    usable = _unit_vectors(named.where("id is not null")).groupBy("id").agg(F.min(F.struct("vector", "digest")).alias("own"))
    ready = settled(usable.select("id", "own.*"), "vectors")
    folded = ready.groupBy("digest").agg(F.min(F.struct("id", "vector")).alias("first"), F.count("*").alias("copies"))
    nodes = settled(folded.select("digest", "first.*", "copies"), "nodes")
    rows, usable_rows, longest, shortest = nodes.agg(F.count("*"), F.sum("copies"), F.max(F.size("vector")), F.min(F.size("vector"))).first()
    if longest != shortest:
        nodes = _equally_long(nodes, longest)
    sample = nodes.orderBy(F.xxhash64("id")).limit(SAMPLE).collect()
    if sample:
        middle = centres(np.array([r["vector"] for r in sample]), min(MOST_CENTRES, rows * SHARDS_EACH // (2 * BLOCK) + 1))
        each = min(SHARDS_EACH, len(middle))

        @F.pandas_udf("array<int>")
        def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                close = np.argpartition(-(np.stack(batch) @ middle.T), each - 1, axis=1)[:, :each] if len(batch) else []
                yield pd.Series([np.sort(own).astype(np.int32) for own in close], dtype=object)

        assigned = settled(nodes.select("id", "vector", "copies", nearest("vector").alias("shards")), "shards")
        members = assigned.select("id", F.explode("shards").alias("shard"))
        units = settled(meeting_units(members, ["shard"], "id", BLOCK), "units")

        def in_units(df: DataFrame) -> DataFrame:
            return df.repartition("unit").sortWithinPartitions("unit")

        built = in_units(units.select("unit", "id").join(assigned.select("id", "vector"), "id")).mapInPandas(_build(least), "id long, neighbours array<long>")
        graph = built.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
        searched = in_units(units.join(assigned, "id").join(graph, "id")).mapInPandas(_links(least), "a long, b long, n long")
        found = settled(searched, "links")
        links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
        components = smallest_reachable(found).withColumnRenamed("node", "id")
        linked = nodes.select("id", "digest", "copies").join(links, "id", "left").join(components, "id", "left")
        n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
        outcome = settled(linked.select("digest", n_links.alias("n_links"), F.coalesce("component", "id").alias("component"), (F.col("copies") > usable_rows * COMMON).alias("common")), "nodes")
        common, own = F.broadcast(outcome.where("common")), ready.select("id", "digest")
        rare = own.join(common, "digest", "left_anti").join(outcome.where("not common"), "digest")
        named = named.select("id").join(own.join(common, "digest").unionByName(rare), "id", "left")
    else:
        named = named.select("id", F.lit(None).cast("long").alias("n_links"), F.lit(None).cast("long").alias("component"))
    component = F.coalesce("component", "id")
    return named.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id").isNull() | (component == F.col("id"))).alias("kept"))


def audit_recall(vectors: DataFrame, result: DataFrame, queries: int = 200, least: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> float:
    """Share of the links of ``queries`` linked or unlinked vectors, chosen by
    hash, that ``result`` (of ``similar_vectors``) counts, against a comparison
    with all vectors; 1 if they have none."""
    named = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where("id is not null")
    ready = _unit_vectors(named)
    longest = ready.agg(F.max(F.size("vector"))).first()[0]
    ready = _equally_long(ready, longest or 0)
    asked = ready.orderBy(F.xxhash64("id", F.lit("audit"))).limit(queries).collect()
    if not asked:
        return 1.0
    ids, x = np.array([r["id"] for r in asked]), np.array([r["vector"] for r in asked])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                close = (np.stack(batch["vector"]) @ x.T >= least) & (batch["id"].to_numpy()[:, None] != ids)
                yield pd.DataFrame({"id": ids, "n": close.sum(axis=0)})

    true = ready.mapInPandas(compare, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    both = true.join(result.select(F.col(id_column).alias("id"), "n_links"), "id").agg(F.sum(F.least("n", "n_links")), F.sum("n")).first()
    return both[0] / both[1] if both[1] else 1.0
