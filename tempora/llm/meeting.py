"""Letting every two members of a group meet, however large the group is.

A group is split into blocks, and every two blocks of it form a unit. A unit
has a bounded number of rows, is handled in one piece, and reports only links
that connect its members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_units(members: DataFrame, keys: Sequence[str], node: str, block: int) -> DataFrame:
    """``members`` with ``unit`` (long): rows whose ``keys`` are equal share a
    unit at least once. Members alone with their keys are left out. A unit has
    about twice ``block`` rows at most. ``first``: two rows of one block meet
    in several units; this is true in one of them."""
    sizes = members.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block).cast("int")
    own = F.pmod(F.xxhash64(node, F.lit("block")), F.col("_blocks")).cast("int")
    joined = members.join(sizes, list(keys)).withColumn("_blocks", blocks).withColumn("_own", own)
    others = F.filter(F.sequence(F.lit(0), F.greatest(F.col("_blocks") - 1, F.lit(0))), lambda other: (other != F.col("_own")) | (F.col("_blocks") == 1))
    met = joined.withColumn("_other", F.explode(others))
    unit = F.xxhash64(*keys, F.least("_own", "_other"), F.greatest("_own", "_other"))
    first = F.when(F.col("_own") == 0, F.col("_other") <= 1).otherwise(F.col("_other") == 0)
    return met.withColumn("unit", unit).withColumn("block", F.col("_own")).withColumn("first", first).drop("_n", "_blocks", "_own", "_other")


def each_unit(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of one unit after the other, from rows sorted by ``unit``."""
    held: list[dict[str, np.ndarray]] = []
    for batch in batches:
        if not len(batch):
            continue
        columns = {c: batch[c].to_numpy() for c in batch.columns}
        units = columns["unit"]
        edges = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist(), len(units)]
        for a, b in zip(edges, edges[1:], strict=False):
            part = {c: v[a:b] for c, v in columns.items()}
            if held and held[0]["unit"][0] != part["unit"][0]:
                yield _whole(held)
                held = []
            held.append(part)
    if held:
        yield _whole(held)


def _whole(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return parts[0] if len(parts) == 1 else {c: np.concatenate([p[c] for p in parts]) for c in parts[0]}


def linked_to_first(linked: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a symmetric link matrix: pairs (node, smallest node of its
    component) that connect what the matrix connects."""
    label = np.full(len(nodes), -1)
    for first in np.argsort(nodes, kind="stable"):
        if label[first] >= 0:
            continue
        label[first] = first
        front = np.array([first])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & (label < 0))
            label[front] = first
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def shared_counts(sets: Sequence[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each two of the sets have in common."""
    sizes = [len(s) for s in sets]
    values = np.concatenate(sets) if sets else np.empty(0)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, n = np.unique(values, return_inverse=True, return_counts=True)
    common = n[place] > 1
    owner, place = owner[common], np.unique(place[common], return_inverse=True)[1]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        a, b = np.searchsorted(place, (first, first + columns))
        holds = np.zeros((len(sets), min(columns, int(place[-1]) + 1 - first)), dtype=np.float32)
        holds[owner[a:b], place[a:b] - first] = 1
        total += holds @ holds.T
    np.fill_diagonal(total, sizes)
    return total.astype(np.int64)
