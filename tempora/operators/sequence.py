"""Previous and next rows in each entity's version sequence.

A plain ``lag``/``lead`` window partitioned by entity puts all versions of
an entity into one task; one hot entity (a test account with millions of
edits) then becomes the whole job. Here the sequence is cut into chunks of
``chunk_size`` consecutive version numbers:

1. rows are hash-partitioned on ``(keys, chunk)``, so a hot entity spreads
   over many tasks;
2. ``lag``/``lead`` run inside each chunk;
3. a one-row-per-chunk summary (first and last payload of the chunk) gets its
   own ``lag``/``lead`` over the chunks of the entity, which fills in the
   neighbours across chunk borders, also over empty chunks;
4. the summary joins back on ``(keys, chunk)``. The big side is already
   partitioned that way, so only the small summary moves.

An optional ``gate`` (a key set) is applied to the summary, which drops the
rows of entities outside the gate without a second shuffle of the rows.

``order`` must be a total order of the rows (ties broken by all columns that
can differ), so that the in-chunk window and the summary agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
DEFAULT_CHUNK_SIZE = 4096
PARTITION_BYTES = 64 << 20
# Of the tables behind the days that one task makes.
DAYS_SOURCE_BYTES = 8 << 20
# Larger estimates stand for an unknown size.
UNKNOWN_BYTES = 1 << 55


def input_bytes(df: DataFrame) -> int:
    """Spark's estimate of the size of ``df``; 0 where it has none, as for
    results without files behind them."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size if size < UNKNOWN_BYTES else 0


def day_tasks(source: DataFrame) -> int:
    """Number of tasks for rows that are about to become many days each: more for
    larger tables behind ``source``."""
    leaves = source._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    tasks = sum(x for x in sizes if x < UNKNOWN_BYTES) // DAYS_SOURCE_BYTES
    return max(int(source.sparkSession.conf.get("spark.sql.shuffle.partitions")), tasks)


def dealt_evenly(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Rows that are about to become many days each, dealt to tasks in equal
    numbers. Spark sizes the tasks behind a join by bytes, which here say little
    about the work. There are more tasks for larger tables behind ``source``
    (by default ``df`` itself)."""
    return df.repartition(day_tasks(df if source is None else source))


def chunked(
    df: DataFrame,
    keys: Sequence[str],
    version: str = "version",
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    partitions: int | None = None,
) -> DataFrame:
    """Tag rows with their version chunk and hash-partition on keys + chunk.

    The partition count is fixed rather than left to adaptive coalescing: the
    rows are small here but later fan out into one row per day, and the
    partitioning carries through to that generator. By default it is the
    session's ``spark.sql.shuffle.partitions``, or more for a log so large that
    a partition would read over ``PARTITION_BYTES`` of it.
    """
    if chunk_size < 1:
        raise ValueError("chunk_size must be positive")
    if partitions is None:
        partitions = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), input_bytes(df) // PARTITION_BYTES)
    # Non-decreasing in version and never null (a null version sorts first,
    # as in the windows), so joins on the chunk need no null filters.
    chunk = F.coalesce(F.expr(f"`{version}` div {int(chunk_size)}"), F.lit(-1).cast("long"))
    tagged = df.withColumn(CHUNK, chunk)
    return tagged.repartition(partitions, *keys, CHUNK)


def _payload(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lag: Sequence[str] = (),
    lead: Sequence[str] = (),
    gate: DataFrame | None = None,
) -> DataFrame:
    """Add ``_prev`` (struct of ``lag`` columns of the previous row) and
    ``_next`` (struct of ``lead`` columns of the next row); null at the ends.

    ``df`` must carry the chunk column (see ``chunked``).
    """
    if not lag and not lead:
        raise ValueError("ask for lag or lead columns")
    keys = list(keys)
    part = [*keys, CHUNK]
    ordkey = F.struct(*[F.col(c) for c in order])

    aggs = []
    if lag:
        aggs.append(F.max_by(_payload(lag), ordkey).alias("_last"))
    if lead:
        aggs.append(F.min_by(_payload(lead), ordkey).alias("_first"))
    summary = df.groupBy(*part).agg(*aggs)
    over_chunks = Window.partitionBy(*keys).orderBy(CHUNK)
    cols = [F.col(c) for c in part]
    if lag:
        cols.append(F.lag("_last").over(over_chunks).alias("_prev_chunk"))
    if lead:
        cols.append(F.lead("_first").over(over_chunks).alias("_next_chunk"))
    summary = summary.select(*cols)
    if gate is not None:
        # An inner join with the distinct keys, placed after the chunk window,
        # stays above the shared shuffle; a semi join would be pushed below
        # the aggregate and cost a second shuffle of the rows.
        summary = summary.join(gate.select(*keys).distinct(), keys, "inner")

    w = Window.partitionBy(*part).orderBy(*order)
    out = df
    if lag:
        out = out.withColumn("_prev_in", F.lag(_payload(lag)).over(w))
    if lead:
        out = out.withColumn("_next_in", F.lead(_payload(lead)).over(w))
    # The rows are partitioned and sorted for this join already, so only the
    # small summary moves, and neither side has to fit into memory.
    out = out.join(summary.hint("merge"), part, "inner")
    drop = []
    if lag:
        out = out.withColumn("_prev", F.coalesce("_prev_in", "_prev_chunk"))
        drop += ["_prev_in", "_prev_chunk"]
    if lead:
        out = out.withColumn("_next", F.coalesce("_next_in", "_next_chunk"))
        drop += ["_next_in", "_next_chunk"]
    return out.drop(*drop)


def prior_max(df: DataFrame, keys: Sequence[str], version: str, value: str) -> DataFrame:
    """Add ``_prior_max``: the maximum of ``value`` over the entity's rows
    with a strictly lower ``version`` (null when there is none).

    ``df`` must carry the chunk column; chunks are version ranges, so every
    row of an earlier chunk has a lower version.
    """
    keys = list(keys)
    part = [*keys, CHUNK]
    within = Window.partitionBy(*part).orderBy(version).rangeBetween(Window.unboundedPreceding, -1)
    summary = df.groupBy(*part).agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*part, F.max("_chunk_max").over(before).alias("_before"))
    out = df.withColumn("_within", F.max(value).over(within)).join(summary.hint("merge"), part, "inner")
    return out.withColumn("_prior_max", F.greatest("_within", "_before")).drop("_within", "_before")
