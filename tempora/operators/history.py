"""Change-log operators: copies, no-op collapse, validity intervals, days.

A change log holds a full image of an entity per saved version. These
operators turn it into closed validity intervals ``[start_date, end_date]``
in days, and those into daily rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.columns import as_date, day_at, days_between, utc_date
from tempora.operators.sequence import CHUNK, neighbours

COPIES = "_copies"

# Daily rows that a task makes for a table with one folder for each day.
DAYS_A_TASK = 16_000_000


def count_copies(df: DataFrame) -> DataFrame:
    """Fold exact repeated rows into one row with a ``_copies`` count.

    When the input is already partitioned on a subset of its columns (as
    after ``chunked``) this adds no shuffle, and a large group of copies
    stops weighing on the sorts that follow.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def last_loaded(chunked_log: DataFrame, keys: Sequence[str], version: str = "version", loaded: str = "loaded_at") -> DataFrame:
    """One row for each version of an entity: the one loaded last. Ties are
    settled by all other columns, so every use of the result keeps the same row."""
    same = [*keys, CHUNK, version]
    others = sorted(c for c in chunked_log.columns if c not in (*same, loaded))
    latest = Window.partitionBy(*same).orderBy(*[F.desc(c) for c in (loaded, *others)])
    return chunked_log.withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n")


def interval_bounds(
    version: str | Column,
    created: str | Column,
    updated: str | Column,
    next_updated: str | Column,
    as_of: str | dt.date | Column | None,
) -> tuple[Column, Column]:
    """Start and end of a version's closed validity interval.

    start: the UTC date of ``created`` for version 1, else of ``updated``.
    end: the day before the UTC date of the next version's ``updated``, or
    ``as_of`` when there is no next version or its ``updated`` is null.
    """
    v = F.col(version) if isinstance(version, str) else version
    start = F.when(v == 1, utc_date(created)).otherwise(utc_date(updated))
    end = F.coalesce(F.date_sub(utc_date(next_updated), 1), as_date(as_of))
    return start, end


def spread_copies(df: DataFrame, own_next: Column) -> DataFrame:
    """Give each exact copy its own row again.

    Copies are consecutive in the sequence, so every copy but the last has an
    identical row (``own_next``) as its successor; the last keeps the real
    successor in ``_next``. ``_next`` is replaced accordingly.
    """
    copies = F.col(COPIES)
    successors = F.when(copies == 1, F.array(F.col("_next"))).otherwise(
        F.concat(F.array_repeat(own_next, (copies - 1).cast("int")), F.array(F.col("_next")))
    )
    return df.withColumn("_next", F.explode(successors)).drop(COPIES)


def versions_with_successor(
    chunked_log: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    successor: Sequence[str],
    gate: DataFrame | None = None,
) -> DataFrame:
    """Every log row with ``_next``: the ``successor`` columns of the row that
    follows it in ``order``; copies each get their own row."""
    folded = count_copies(chunked_log)
    linked = neighbours(folded, keys, order, lead=successor, gate=gate)
    own = F.struct(*[F.col(c) for c in successor])
    return spread_copies(linked, own).drop(CHUNK)


def collapse_unchanged(
    chunked_log: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tracked: Mapping[str, object],
) -> DataFrame:
    """Keep the first row of every run of equal tracked values.

    ``tracked`` maps each compared column to the sentinel that stands for
    null in the comparison (``None`` compares null-safely). The first row of
    an entity is always kept; A, A, B, A keeps rows 1, 3 and 4. Kept rows keep
    their original values. Exact copies collapse to one row, since a copy
    never differs from its predecessor. The chunk column is kept so that the
    result can be linked again without a shuffle.
    """
    folded = chunked_log.dropDuplicates()
    compared = {f"_cmp_{c}": (F.col(c) if s is None else F.coalesce(F.col(c), F.lit(s))) for c, s in tracked.items()}
    folded = folded.withColumns(compared)
    linked = neighbours(folded, keys, order, lag=list(compared))
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"_prev.{c}").eqNullSafe(F.col(c))
    kept = linked.where(F.col("_prev").isNull() | ~same)
    return kept.drop("_prev", *compared)


def expand_days(df: DataFrame, start: str = "start_date", end: str = "end_date", out: str = "date") -> DataFrame:
    """One row per day of each closed interval; reversed or null intervals
    give no rows."""
    s, e = F.col(start), F.col(end)
    spread = df.where(s <= e).select("*", days_between(s, e))
    return spread.withColumn(out, day_at(s)).drop("_offset")


def days_by_month(df: DataFrame, spread: Sequence[str], start: str = "start_date", end: str = "end_date", out: str = "date") -> DataFrame:
    """The rows of ``expand_days``, each task with days of one month only.

    Intervals are cut at the turn of the month and dealt out before their days
    are made, so the days are never shuffled. A month with many days goes to
    several tasks, by the columns ``spread``, and each task goes by these in turn.
    """
    begun, ended = [(F.year(day) - 1970) * 12 + F.month(day) - 1 for day in (start, end)]
    cut = df.where(F.col(start) <= F.col(end)).select("*", F.explode(F.sequence(begun, ended)).alias("_month"))
    first = F.add_months(F.lit("1970-01-01").cast("date"), F.col("_month"))
    cut = cut.withColumns({start: F.greatest(start, first), end: F.least(end, F.last_day(first))})
    sizes = cut.groupBy("_month").agg(F.sum(F.datediff(end, start) + 1).alias("days"))
    low, high, most = sizes.agg(F.min("_month"), F.max("_month"), F.max("days")).first()
    if most is None:
        return expand_days(df, start, end, out)
    slots = -(-most // DAYS_A_TASK)
    task = (F.col("_month") - low) * slots + F.pmod(F.xxhash64(*spread), F.lit(slots))
    dealt = cut.repartitionById((high - low + 1) * slots, task.cast("int")).sortWithinPartitions(*spread, start)
    return expand_days(dealt.drop("_month"), start, end, out)


def changed_days(before: DataFrame, after: DataFrame, columns: Sequence[str], start: str, end: str) -> DataFrame:
    """``date``: the days for which two sets of closed intervals give different
    daily rows of ``columns``, repeated rows counted.

    Every interval counts up at its start and down after its end, with the
    opposite sign for ``before``; a day differs where the sum is not zero.
    """

    def edges(df: DataFrame, sign: int) -> DataFrame:
        first = F.struct(F.col(start).alias("_day"), F.lit(sign).alias("_n"))
        past = F.struct(F.date_add(end, 1).alias("_day"), F.lit(-sign).alias("_n"))
        return df.where(F.col(start) <= F.col(end)).select(*columns, F.inline(F.array(first, past)))

    moved = edges(after, 1).unionByName(edges(before, -1)).groupBy(*columns, "_day").agg(F.sum("_n").alias("_n")).where("_n != 0")
    along = Window.partitionBy(*columns).orderBy("_day")
    runs = moved.select(
        F.col("_day").alias("first"), F.date_sub(F.lead("_day").over(along), 1).alias("last"), F.sum("_n").over(along).alias("n")
    )
    different = runs.where("n != 0").select("first", "last").distinct()
    return expand_days(different, "first", "last").select("date").distinct()
