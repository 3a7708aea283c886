"""Daily study status histories.

From the raw change log (no account gate): drop no-op edits, build validity
intervals, project each interval's final-exam date, cut intervals at the
study-calendar periods and classify each piece:

* eu users by relative semester (10 = the semester of the final exam);
* us users by study year counted back from the graduation year, by country
  group; the year turns on 1 June or 1 July, so us pieces are cut once more
  at those days and each cut piece has one status;
* everyone else is ``Unknown``.

All classification happens on pieces; days are generated only for the
daily outputs, as the last step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.functions.calendar import DEFAULT_CALENDAR, StudyCalendar
from tempora.functions.columns import date_from_parts, surrogate_key
from tempora.operators.enrich import label_of, unique_labels
from tempora.operators.history import collapse_unchanged, expand_days, interval_bounds
from tempora.operators.rules import (
    EU_LICENSED,
    EU_RESIDENT_AFTER,
    EU_RESIDENT_BANDS,
    UNKNOWN,
    US_COHORTS,
    cohort_of,
    eu_resident_name,
    eu_status,
    us_status_on,
)
from tempora.operators.sequence import DEFAULT_CHUNK_SIZE, chunked, dealt_evenly, neighbours
from tempora.plans.lineage import reuse

KEYS = ("region", "user_id")

STATUS_COLUMNS = (
    "region",
    "user_id",
    "version",
    "created_at",
    "updated_at",
    "exam_id",
    "preclinical_exam_id",
    "graduation_year",
    "profession",
    "profession_country_id",
)

# Total order of status rows: version, then every other column.
STATUS_ORDER = (
    "version",
    "updated_at",
    "created_at",
    "exam_id",
    "preclinical_exam_id",
    "graduation_year",
    "profession",
    "profession_country_id",
)

# Study fields compared to find no-op edits, with the value null stands for.
TRACKED = {
    "exam_id": -1,
    "preclinical_exam_id": -1,
    "graduation_year": -1,
    "profession": "",
    "profession_country_id": "",
}

# Semester of the final exam in the relative count; the preclinical exam is
# taken three years (six semesters) earlier.
EXAM_SEMESTER = 10
PRECLINICAL_LEAD_MONTHS = 36

INTERVAL_COLUMNS = (
    "region",
    "user_id",
    "version",
    "start_date",
    "end_date",
    "exam_id",
    "preclinical_exam_id",
    "graduation_year",
    "profession",
    "profession_country_id",
)

PIECE_COLUMNS = (
    "region",
    "user_id",
    "version",
    "global_semester",
    "piece_start",
    "piece_end",
    "user_semester",
    "profession",
    "profession_country_id",
    "graduation_year",
)

EU_PIECE_COLUMNS = (
    "user_guid",
    "region",
    "user_id",
    "version",
    "piece_start",
    "piece_end",
    "user_semester",
    "status",
    "occupation_detection",
)


def _changes_chunked(history: DataFrame, chunk_size: int) -> DataFrame:
    log = chunked(history.select(*STATUS_COLUMNS), KEYS, "version", chunk_size)
    return collapse_unchanged(log, KEYS, STATUS_ORDER, TRACKED)


def status_changes(history: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Change-log rows whose study fields differ from the previous version.

    Nulls compare as -1 (ids, graduation year) or '' (texts); the first row
    of a user is kept; identical repeated rows keep one copy.
    """
    return _changes_chunked(history, chunk_size).select(*STATUS_COLUMNS)


def status_intervals(
    history: DataFrame, as_of: dt.date | str | None, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Validity interval of every real study-status change."""
    return intervals_from(_changes_chunked(history, chunk_size), as_of)


def intervals_from(changes: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Validity interval of every row of a log without no-op edits, still
    partitioned by chunks."""
    linked = neighbours(changes, KEYS, STATUS_ORDER, lead=["updated_at"])
    start, end = interval_bounds("version", "created_at", "updated_at", F.col("_next.updated_at"), as_of)
    return linked.withColumns({"start_date": start, "end_date": end}).select(*INTERVAL_COLUMNS)


def exam_dates(exam: DataFrame, calendar: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Date and calendar period of every exam; a null day is the 15th."""
    d = date_from_parts("year", "month", "day", what="exam date")
    return exam.select("region", "id", d.alias("exam_date")).withColumn(
        "global_semester", calendar.period_of("exam_date")
    )


def projected_exam_dates(
    intervals: DataFrame, exam: DataFrame, calendar: StudyCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Projected final-exam date and its period, per status interval.

    A set preclinical exam always wins: its date plus three years (no
    fallback to the final exam when it is unknown); else the final exam's
    own date.
    """
    dates = exam_dates(exam, calendar).select("region", F.col("id").alias("_exam"), F.col("exam_date").alias("_exam_date"))
    joined = intervals.withColumn("_exam", F.coalesce("preclinical_exam_id", "exam_id")).join(
        dates, ["region", "_exam"], "left"
    )
    projected = F.when(
        F.col("preclinical_exam_id").isNotNull(), F.add_months("_exam_date", PRECLINICAL_LEAD_MONTHS)
    ).when(F.col("exam_id").isNotNull(), F.col("_exam_date"))
    return (
        joined.withColumn("exam_date", projected)
        .withColumn("exam_semester", calendar.period_of("exam_date"))
        .drop("_exam", "_exam_date")
    )


def semester_pieces_from(projected: DataFrame, calendar: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Cut intervals at period borders; each piece gets the user's semester
    relative to the exam period."""
    s, e = F.col("start_date"), F.col("end_date")
    first = F.greatest(calendar.containing_period(s), F.lit(1).cast("long"))
    last = F.least(calendar.containing_period(e), F.lit(calendar.last_with_end).cast("long"))
    cut = projected.where(s.isNotNull() & (s <= e)).withColumns({"_k0": first, "_k1": last}).where(
        F.col("_k0") <= F.col("_k1")
    )
    cut = cut.withColumn("global_semester", F.explode(F.sequence("_k0", "_k1")))
    k = F.col("global_semester")
    return cut.select(
        "*",
        F.greatest(calendar.start_of(k), s).alias("piece_start"),
        F.least(calendar.end_of(k), e).alias("piece_end"),
        (F.lit(EXAM_SEMESTER) - (F.col("exam_semester") - k)).alias("user_semester"),
    ).where(F.col("piece_start") <= F.col("piece_end"))


def semester_pieces(
    history: DataFrame,
    exam: DataFrame,
    as_of: dt.date | str | None,
    calendar: StudyCalendar = DEFAULT_CALENDAR,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    iv = status_intervals(history, as_of, chunk_size)
    return semester_pieces_from(projected_exam_dates(iv, exam, calendar), calendar).select(*PIECE_COLUMNS)


def resident_labels(occupation: DataFrame, region: str | None = None) -> dict[str, str | None]:
    """Labels of the occupations inferred for licensed eu users, by name in
    any region (or only in ``region``); raises when a name occurs in more
    than one row."""
    names = [n for _, n in EU_RESIDENT_BANDS] + [EU_RESIDENT_AFTER]
    return unique_labels(occupation, names, region=region)


def eu_status_pieces_from(pieces: DataFrame, occupation: DataFrame) -> DataFrame:
    eu = pieces.where(F.col("region") == "eu")
    return classify_pieces(eu, resident_labels(occupation)).select(*EU_PIECE_COLUMNS)


def _cohort_params(rules) -> tuple[F.Column, F.Column]:
    turn_month = shift = None
    for i, rule in enumerate(rules):
        c = F.col("cohort") == i
        turn_month = F.when(c, rule.year_start_month) if turn_month is None else turn_month.when(c, rule.year_start_month)
        shift = F.when(c, rule.shift_months) if shift is None else shift.when(c, rule.shift_months)
    return turn_month, shift


def classify_pieces(pieces: DataFrame, labels: dict[str, str | None] | None, rules=US_COHORTS) -> DataFrame:
    """One status per piece for every region, in one pass.

    eu pieces keep their span; us pieces with a country group are cut where
    the counted study year turns, so each cut piece has one status; other
    pieces are ``Unknown``. With ``labels``, licensed eu pieces also get the
    inferred occupation label.
    """
    region = F.col("region")
    out = pieces.withColumn("cohort", F.when(region == "us", cohort_of("profession_country_id", rules)))
    turn_month, shift = _cohort_params(rules)
    out = out.withColumns({"_turn": turn_month, "_shift": shift})
    years = F.when(F.col("cohort").isNull(), F.array(F.lit(None).cast("int"))).otherwise(
        F.sequence(F.year(F.add_months("piece_start", F.col("_shift"))), F.year(F.add_months("piece_end", F.col("_shift"))))
    )
    out = out.withColumn("_y", F.explode(years))
    # Counted year y runs from the 1st of the turn month in y - 1 to the day
    # before that day in y.
    y = F.col("_y")
    y_start = F.make_date(y - 1, F.col("_turn"), F.lit(1))
    y_end = F.date_sub(F.make_date(y, F.col("_turn"), F.lit(1)), 1)
    out = out.withColumns(
        {
            "piece_start": F.when(y.isNull(), F.col("piece_start")).otherwise(F.greatest("piece_start", y_start)),
            "piece_end": F.when(y.isNull(), F.col("piece_end")).otherwise(F.least("piece_end", y_end)),
        }
    ).where(F.col("piece_start") <= F.col("piece_end"))
    state = (
        F.when(region == "eu", eu_status("user_semester", "profession"))
        .when(region == "us", us_status_on("piece_start", "cohort", "graduation_year", "profession", rules))
        .otherwise(F.lit(UNKNOWN))
    )
    out = out.withColumns({"status": state, "user_guid": surrogate_key("region", "user_id")})
    if labels is not None:
        detected = F.when(
            (region == "eu") & (F.col("status") == EU_LICENSED), label_of(labels, eu_resident_name("user_semester"))
        )
        out = out.withColumn("occupation_detection", detected)
    return out.drop("_turn", "_shift", "_y")


def us_status_daily_from(pieces: DataFrame, rules=US_COHORTS) -> DataFrame:
    """Daily study year of us users. The year is counted for pieces in which
    it doesn't change, not anew for every day."""
    us = classify_pieces(pieces.where(F.col("region") == "us"), None, rules)
    return expand_days(us, "piece_start", "piece_end").select("user_guid", "user_id", "version", "date", "user_semester", "status")


def graduation_de_from(eu_pieces: DataFrame) -> DataFrame:
    """Calendar year of the first eu piece in status A, per user."""
    return (
        eu_pieces.where(F.col("status") == EU_LICENSED)
        .groupBy("user_guid")
        .agg(F.year(F.min("piece_start")).cast("long").alias("graduation_de"))
    )


def status_pieces_all(pieces: DataFrame, labels: dict[str, str | None] | None) -> DataFrame:
    """Every piece of every region with one status each."""
    cols = ["user_guid", "region", "user_id", "version", "piece_start", "piece_end", "status", "user_semester"]
    if labels is not None:
        cols.append("occupation_detection")
    return classify_pieces(pieces, labels).select(*cols)


def status_daily_from(pieces: DataFrame, labels: dict[str, str | None] | None) -> DataFrame:
    """Daily rows with status, relative semester and graduation_de.

    The classified pieces feed both the days and the per-user graduation
    year; they are checkpointed when the session has a checkpoint folder, so
    the change-log work behind them runs once.
    """
    allp = reuse(status_pieces_all(pieces, labels))
    grad = graduation_de_from(allp.where(F.col("region") == "eu"))
    joined = dealt_evenly(allp.join(grad, "user_guid", "left"), pieces)
    days = expand_days(joined, "piece_start", "piece_end")
    cols = ["user_guid", "region", "user_id", "date", "status"]
    if labels is not None:
        cols.append("occupation_detection")
    cols += ["user_semester", "graduation_de"]
    return days.select(*cols)


def status_daily(
    history: DataFrame,
    exam: DataFrame,
    as_of: dt.date | str | None,
    occupation: DataFrame | None = None,
    calendar: StudyCalendar = DEFAULT_CALENDAR,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Daily status rows; with ``occupation``, also the inferred resident
    year of licensed eu users (``occupation_detection``)."""
    pieces = semester_pieces(history, exam, as_of, calendar, chunk_size)
    labels = resident_labels(occupation) if occupation is not None else None
    return status_daily_from(pieces, labels)
