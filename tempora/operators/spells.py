"""Interval algebra on closed day ranges: runs, coverage counts, gaps.

All of these work on intervals, never on exploded days, so their cost grows
with the number of intervals and the length of the calendar, not with the
number of entity days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.columns import day_at, days_between


def merge_runs(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Maximal runs of consecutive days covered by the intervals of each key.

    Returns ``keys + start_date, end_date, days``. Overlapping and adjacent
    intervals merge; reversed or null intervals are ignored. Null key values
    form groups of their own.
    """
    keys = list(keys)
    iv = (
        df.select(*keys, F.col(start).alias("_s"), F.col(end).alias("_e"))
        .where(F.col("_s") <= F.col("_e"))
        .distinct()
    )
    w = Window.partitionBy(*keys).orderBy("_s", "_e")
    reach = F.max("_e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    iv = iv.withColumn("_new", (reach.isNull() | (F.col("_s") > F.date_add(reach, 1))).cast("int"))
    iv = iv.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = iv.groupBy(*keys, "_run").agg(F.min("_s").alias("start_date"), F.max("_e").alias("end_date"))
    return runs.select(
        *keys, "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).cast("long").alias("days")
    )


def coverage_segments(df: DataFrame, keys: Sequence[str], start: str, end: str, weight: str | None = None) -> DataFrame:
    """Cut the timeline of each key where the number of covering intervals
    changes.

    Returns ``keys + seg_start, seg_end, cover`` for every segment with a
    positive cover, where cover sums ``weight`` (1 per interval by default)
    over the intervals holding each day of the segment. Events are
    pre-aggregated per key and day before the window, so a key's window
    holds at most two rows per distinct boundary day.
    """
    keys = list(keys)
    w_col = F.col(weight) if weight else F.lit(1)
    valid = df.where(F.col(start) <= F.col(end))
    events = valid.select(*keys, F.col(start).alias("_d"), w_col.cast("long").alias("_delta")).unionByName(
        valid.select(*keys, F.date_add(F.col(end), 1).alias("_d"), (-w_col).cast("long").alias("_delta"))
    )
    events = events.groupBy(*keys, "_d").agg(F.sum("_delta").alias("_delta"))
    w = Window.partitionBy(*keys).orderBy("_d")
    seg = events.select(
        *keys,
        F.col("_d").alias("seg_start"),
        F.date_sub(F.lead("_d").over(w), 1).alias("seg_end"),
        F.sum("_delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cover"),
    )
    return seg.where(F.col("cover") > 0)


def daily_distinct_counts(runs: DataFrame, group: Sequence[str], start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Per group and day, the number of runs covering the day.

    With runs merged per entity (``merge_runs``) this is the number of
    distinct entities per day. Returns ``group + date, users``.
    """
    seg = coverage_segments(runs, group, start, end)
    days = seg.select(*group, "seg_start", F.col("cover").alias("users"), days_between("seg_start", "seg_end"))
    return days.select(*group, day_at("seg_start").alias("date"), "users")
