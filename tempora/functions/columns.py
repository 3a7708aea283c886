"""Column expressions shared by the history jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    midnight = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    days = F.call_function("div", midnight, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def today() -> dt.date:
    """The current date in UTC."""
    return dt.datetime.now(dt.timezone.utc).date()


def as_date(value: str | dt.date | Column | None) -> Column:
    """A date literal; ``None`` means the current date in UTC."""
    if value is None:
        value = today()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def surrogate_key(region: str | Column, entity_id: str | Column) -> Column:
    """``<region>_<id>``; null when either part is null."""
    return F.concat(col(region), F.lit("_"), col(entity_id).cast("string"))


def split_token(s: str | Column, delim: str, index: int, what: str = "value") -> Column:
    """Zero-based ``index``-th piece of ``s`` split on the literal ``delim``.

    Null input gives null; an index past the last piece raises, as an
    out-of-range offset does in SQL.
    """
    parts = F.split(col(s), re.escape(delim))
    return (
        F.when(col(s).isNull(), F.lit(None).cast("string"))
        .when(
            F.size(parts) <= index,
            F.raise_error(F.concat(F.lit(f"{what} has no piece {index} after splitting on '{delim}': "), col(s))),
        )
        .otherwise(parts.getItem(index))
    )


def strict_int(s: str | Column, what: str) -> Column:
    """Text read as an integer; null stays null, anything else that is not a
    number raises."""
    parsed = col(s).try_cast("int")
    return F.when(
        col(s).isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not a number: "), col(s))),
    ).otherwise(parsed)


def date_from_parts(
    year: str | Column, month: str | Column, day: str | Column, default_day: int = 15, what: str = "date"
) -> Column:
    """Date from text parts; a null day is ``default_day``, a null year or
    month gives null, a non-number or an impossible date raises."""
    y = strict_int(year, f"{what} year")
    m = strict_int(month, f"{what} month")
    d = strict_int(F.coalesce(col(day), F.lit(str(default_day))), f"{what} day")
    made = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return F.when(y.isNull() | m.isNull(), F.lit(None).cast("date")).when(
        made.isNull(),
        F.raise_error(
            F.concat(F.lit(f"{what} is not a valid date: "), F.concat_ws("-", y.cast("string"), m.cast("string"), d.cast("string")))
        ),
    ).otherwise(made)


def day_array(start: str | Column, end: str | Column) -> Column:
    """Inclusive array of days; empty when reversed, null on a null bound."""
    s, e = col(start), col(end)
    return F.when(s.isNull() | e.isNull(), F.lit(None)).when(s <= e, F.sequence(s, e)).otherwise(
        F.array().cast("array<date>")
    )


def days_between(start: str | Column, end: str | Column) -> Column:
    """Generator column: every day from ``start`` to ``end``, both included.

    Counts whole days as integers and adds them to ``start``, which avoids
    the per-element time-zone arithmetic of a date ``sequence``.
    """
    s, e = col(start), col(end)
    return F.explode(F.sequence(F.lit(0), F.datediff(e, s))).alias("_offset")


def day_at(start: str | Column, offset: str = "_offset") -> Column:
    return F.date_add(col(start), F.col(offset))
