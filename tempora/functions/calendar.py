"""The study calendar: consecutive half-year periods.

Period k (k = 1..count) starts on ``origin`` plus ``step_months * (k - 1)``
months and ends, inclusive, the day before period k + 1 starts; the last
period has no end. With the default origin 2000-04-20 every period starts on
20 April or 20 October, period 61 is the last one with an end (2030-10-19).

Because periods are regular, the period that holds a date is plain
arithmetic on year, month and day; no range join against a period table is
needed. ``frame`` still builds the calendar as a DataFrame for reports.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.columns import col


@dataclass(frozen=True)
class StudyCalendar:
    origin: dt.date = dt.date(2000, 4, 20)
    step_months: int = 6
    count: int = 62

    def __post_init__(self) -> None:
        if self.origin.day > 28:
            raise ValueError("the period arithmetic needs an anchor day of at most 28")

    @property
    def last_with_end(self) -> int:
        return self.count - 1

    def months_from_origin(self, d: str | Column) -> Column:
        """Whole periods-of-one-month between origin and ``d``, counted on the
        anchor day: 2000-05-19 gives 0, 2000-05-20 gives 1."""
        d = col(d)
        o = self.origin
        return (
            (F.year(d) - o.year) * 12
            + (F.month(d) - o.month)
            - F.when(F.dayofmonth(d) < o.day, 1).otherwise(0)
        )

    def containing_period(self, d: str | Column) -> Column:
        """Index of the period whose closed range holds ``d``, unbounded
        (may be below 1 or above ``count``)."""
        return (F.floor(self.months_from_origin(d) / self.step_months) + 1).cast("long")

    def start_of(self, k: str | Column) -> Column:
        return F.add_months(F.lit(self.origin), ((col(k) - 1) * self.step_months).cast("int"))

    def end_of(self, k: str | Column) -> Column:
        """Inclusive end of period k; null for the last period."""
        k = col(k)
        return F.when(
            k < self.count, F.date_sub(F.add_months(F.lit(self.origin), (k * self.step_months).cast("int")), 1)
        )

    def period_of(self, d: str | Column, include_last_day: bool = False) -> Column:
        """Period k with ``start <= d < end`` (or ``<= end`` when
        ``include_last_day``); null outside the periods that have an end."""
        d = col(d)
        k = self.containing_period(d)
        inside = (k >= 1) & (k <= self.last_with_end)
        if not include_last_day:
            inside = inside & (d != self.end_of(k))
        return F.when(d.isNotNull() & inside, k)

    def frame(self, spark: SparkSession) -> DataFrame:
        """The calendar as rows (period, period_start, period_end)."""
        return (
            spark.range(1, self.count + 1)
            .select(F.col("id").alias("period"))
            .select("period", self.start_of("period").alias("period_start"), self.end_of("period").alias("period_end"))
        )


DEFAULT_CALENDAR = StudyCalendar()
