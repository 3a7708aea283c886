"""Mixing the sources of a corpus to target weights by entropy balancing.

Each source gets a target number of words. Within a source every document has
a rate, the number of copies it should have on average. Of all rates between 0
and the most copies allowed that meet the source's target, entropy balancing
takes those closest to one copy each in relative entropy. They have the form

    rate = most / (1 + (most - 1) * exp(-tilt * size / mean size)),

where the source's tilt solves the convex dual problem; it is found by Newton
steps, each an aggregation for all sources at once, kept in a bracket. The rates are then rounded to whole copies along the
sizes, so that roundings up and down cancel out.

Documents of one source and size are interchangeable, so all of this works on
a table of sizes; the documents are only counted before and looked up after.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.numbering import numbered
from tempora.llm.shared_files import settled

WORD = r"[^\x20\x09-\x0D]+"
STEPS = 60
CORRECTIONS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """``key``, ``source_size``, ``documents``, ``target`` of each source.

    Together the targets make ``share`` of all words. Sources in the order of
    their code points, null last, take the ``weights`` in turn. A target ends at
    ``most`` times its source's words; the others share the excess by weight.
    With caps c and weights w the targets are min(c, w * level); the level is
    the largest of (all - caps of the first k) / (weights of the others), the
    sources sorted by c / w.
    """
    sources = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[F.pmod(place, F.lit(len(weights)))])
    capped = weighted.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return capped.withColumn("level", level).select("key", "source_size", "documents", F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target"))


def _rate(tilt: Column, size: Column, mean: Column, most: int) -> Column:
    return F.lit(float(most)) / (1 + (most - 1) * F.exp(-tilt * size / mean))


def _exact_sum(value: Column) -> Column:
    """Sum that does not depend on the order of the rows, so that reruns agree."""
    return F.sum(value.cast("decimal(28,6)")).cast("double")


def solved_tilts(cells: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """``targets`` with ``mean`` and ``tilt``, at which the words taken from a
    source's ``cells`` (key, size, n) meet its target.

    Every Newton step is an aggregation over all cells: the words taken at the
    present tilt and their slope. A step that leaves the bracket halves it
    instead. Sources drop out as they arrive; those taken in full need no tilt.
    """
    mean = F.greatest(F.col("source_size") / F.col("documents"), F.lit(1e-9))
    full = F.col("target") >= most * F.col("source_size")
    state = settled(targets.select("key", "source_size", "target", mean.alias("mean"), F.lit(-1e6).alias("low"), F.lit(0.0).alias("tilt"), F.lit(1e6).alias("high"), full.alias("done")), "tilts")
    rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"), most)
    words = F.col("n") * F.col("size")
    for _ in range(STEPS):
        moving = state.where("not done")
        if moving.isEmpty():
            break
        slope = words * F.col("size") / F.col("mean") * rate * (1 - rate / most)
        sums = cells.join(moving, "key").groupBy("key").agg(_exact_sum(words * rate).alias("words"), _exact_sum(slope).alias("slope"))
        missing = F.col("target") - F.col("words")
        arrived = F.abs(missing) <= F.greatest(F.lit(0.01), F.col("target") * 1e-9)
        low, high = F.when(missing > 0, F.col("tilt")).otherwise(F.col("low")), F.when(missing > 0, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") + F.try_divide(missing, F.col("slope"))
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        moved = moving.join(sums, "key").select("key", "source_size", "target", "mean", low.alias("low"), F.when(arrived, F.col("tilt")).otherwise(step).alias("tilt"), high.alias("high"), arrived.alias("done"))
        state = settled(moved.unionByName(state.where("done")), "tilts")
    return state.select("key", "source_size", "target", "mean", "tilt")


def copies_by_size(sizes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """``key``, ``size``, ``n`` (documents), ``copies`` (of all of them
    together), ``source_size`` and ``target``."""
    cells = settled(sizes.groupBy("key", "size").agg(F.count("*").alias("n")), "cells")
    rows = cells.join(solved_tilts(cells, targets, most), "key")
    full = F.col("target") >= most * F.col("source_size")
    rate = F.when(full & (F.col("size") > 0), F.lit(float(most))).otherwise(_rate(F.col("tilt"), F.col("size"), F.col("mean"), most))
    upto = F.sum(F.col("n") * F.col("rate")).over(Window.partitionBy("key").orderBy("size"))
    edge = F.floor(F.round(F.col("upto"), 6) + 0.5)
    along = Window.partitionBy("key").orderBy("size")
    rounded = rows.withColumn("rate", rate).withColumn("upto", upto).withColumn("copies", edge - F.coalesce(F.lag(edge).over(along), F.lit(0)))

    # One copy more or less of the size that comes nearest to what is missing.
    whole = Window.partitionBy("key")
    for _ in range(CORRECTIONS):
        missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole)
        rounded = rounded.withColumn("missing", missing)
        possible = F.when(F.col("missing") > 0, F.col("copies") < most * F.col("n")).otherwise(F.col("copies") > 0)
        left = F.when(possible, F.abs(F.abs("missing") - F.col("size")))
        best = F.min(F.struct(left.isNull().alias("no"), left.alias("left"), F.col("size"))).over(whole)
        better = (F.col("size") == F.col("best.size")) & (F.col("best.left") < F.abs("missing"))
        rounded = rounded.withColumn("best", best).withColumn("copies", F.col("copies") + F.when(better, F.signum("missing")).otherwise(0).cast("long"))
    return rounded.select("key", "size", "n", "copies", "source_size", "target")


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: int = 2, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", order_column: str | None = None) -> DataFrame:
    """How often the mix takes each document.

    One row per row of ``docs``: the id column, source, size (words of the
    whole text; 0 for a null one), source_size, target (both of its source, in
    words) and copies (0 to ``most``). A null source is a source of its own.
    Repeated rows count each. The same input gives the same copies; which of
    equally long documents get one more depends on ``order_column``, by default
    the id. A source
    without words has the target 0. An empty table gives an empty result.
    """
    source = F.col(source_column)
    sizes = settled(docs.select(
        F.col(id_column).alias("id"), F.col(order_column or id_column).alias("order"), source.alias("source"), F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ), "sizes")
    plan = settled(copies_by_size(sizes, source_targets(sizes, weights, share, most), most), "copies")
    ranked = numbered(sizes, ["key", "size"], ["order"])
    extra = (F.col("rank") < F.col("copies") % F.col("n")).cast("long")
    return ranked.join(plan, ["key", "size"]).select(
        F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size", "target",
        (F.floor(F.col("copies") / F.col("n")) + extra).alias("copies"),
    )
