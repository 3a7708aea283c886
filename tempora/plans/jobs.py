"""Entry points: one function per job, over a folder of history tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``<root>/<table>.parquet``) and returns a DataFrame; nothing is collected.
Jobs that depend on the day of the run take ``as_of``; without it histories
run up to the current date in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.columns import day_at, days_between
from tempora.operators.spells import daily_distinct_counts, merge_runs
from tempora.plans import audit, career, profile, status, user_history
from tempora.sources.committed import Commit, CommittedTable
from tempora.sources.tables import HistoryTables

# Default day of the point-in-time profile view.
SNAPSHOT_DAY = dt.date(2020, 6, 30)


def _tables(spark: SparkSession, root: str) -> HistoryTables:
    return HistoryTables(spark, root)


def _dims(t: HistoryTables) -> dict[str, DataFrame]:
    return {"speciality": t.speciality, "occupation": t.occupation, "study_objective": t.study_objective, "exam": t.exam}


# --- profile family -------------------------------------------------------


def profile_intervals(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Validity interval of every profile version of known users."""
    t = _tables(spark, root)
    return profile.profile_intervals(t.profile_history, t.user_accounts, as_of)


def labelled_intervals(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    t = _tables(spark, root)
    return profile.labelled_intervals(
        t.profile_history, t.user_accounts, t.speciality, t.occupation, t.study_objective, as_of
    )


def profile_daily(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per known user, day and covering version, with labels."""
    return profile.daily_from_intervals(labelled_intervals(spark, root, as_of))


def profile_snapshot(
    spark: SparkSession, root: str, day: dt.date | str = SNAPSHOT_DAY, as_of: dt.date | str | None = None
) -> DataFrame:
    """The profile rows of one day, read off the intervals without
    generating any other day."""
    d = F.lit(dt.date.fromisoformat(day) if isinstance(day, str) else day)
    iv = labelled_intervals(spark, root, as_of)
    return iv.where((F.col("start_date") <= d) & (d <= F.col("end_date"))).withColumn("date", d).select(
        *profile.DAILY_COLUMNS
    )


def profile_daily_counts(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Distinct known users per day, region and occupation."""
    runs = merge_runs(labelled_intervals(spark, root, as_of), ["user_guid", "region", "occupation_name"], "start_date", "end_date")
    return daily_distinct_counts(runs, ["region", "occupation_name"]).select("date", "region", "occupation_name", "users")


def profile_daily_summary(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """First day, last day and days held, per user and occupation."""
    runs = merge_runs(labelled_intervals(spark, root, as_of), ["user_guid", "occupation_name"], "start_date", "end_date")
    return runs.groupBy("user_guid", "occupation_name").agg(
        F.min("start_date").alias("first_day"), F.max("end_date").alias("last_day"), F.sum("days").alias("days")
    )


def doubled_days(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """User days covered by two or more daily profile rows."""
    from tempora.operators.spells import coverage_segments

    seg = coverage_segments(labelled_intervals(spark, root, as_of), ["user_guid"], "start_date", "end_date")
    seg = seg.where(F.col("cover") >= 2)
    days = seg.select("user_guid", "seg_start", F.col("cover").alias("rows"), days_between("seg_start", "seg_end"))
    return days.select("user_guid", day_at("seg_start").alias("date"), "rows")


def career_origins(spark: SparkSession, root: str) -> DataFrame:
    """Inferred residency start per eu physician."""
    t = _tables(spark, root)
    return career.career_origins(t.profile_history, t.user_accounts, t.occupation)


def career_stage_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label of each career stage name; fails on an ambiguous name."""
    return career.career_stage_labels(_tables(spark, root).occupation)


def career_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Seven consecutive stages per inferred residency start."""
    t = _tables(spark, root)
    labels = career.stage_labels(t.occupation)
    return career.career_timeline_from(career_origins(spark, root), labels)


def inferred_pieces(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Profile intervals split into timeline-covered and uncovered pieces."""
    stages = career.user_stages(career_timeline(spark, root))
    return career.split_by_stages(labelled_intervals(spark, root, as_of), stages)


def profile_daily_inferred(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily profiles with the inferred career timeline overriding the
    declared occupation on the days it covers."""
    return career.inferred_daily_from_pieces(inferred_pieces(spark, root, as_of))


def occupation_spells(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Runs of consecutive days with the same (inferred) occupation."""
    return merge_runs(inferred_pieces(spark, root, as_of), ["user_guid", "occupation_name"], "piece_start", "piece_end")


def timeline_overrides(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Declared daily occupations replaced by the timeline, and by what."""
    covered = inferred_pieces(spark, root, as_of).where(F.col("covered"))
    days = career.days_of_pieces(covered)
    return days.select(
        "user_guid",
        "date",
        "declared_name",
        F.col("occupation_name").alias("inferred_name"),
        F.col("occupation_label").alias("inferred_label"),
    )


# --- audits ---------------------------------------------------------------


def profile_changes(spark: SparkSession, root: str) -> DataFrame:
    """Fields each version changed against the user's previous version."""
    return audit.profile_changes(_tables(spark, root).profile_history)


def users_without_account(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return audit.users_without_account(t.profile_history, t.user_accounts)


def unknown_references(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return audit.unknown_references(t.profile_history, _dims(t))


def history_checks(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    t = _tables(spark, root)
    return audit.history_checks(t.profile_history, t.user_accounts, _dims(t), as_of)


def history_checks_by_user(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Rows of each user that fail a check, to find the accounts that distort
    the daily histories."""
    t = _tables(spark, root)
    return audit.history_checks_by_user(t.profile_history, t.user_accounts, _dims(t), as_of)


# --- status family --------------------------------------------------------


def status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change-log rows that change a study field."""
    return status.status_changes(_tables(spark, root).profile_history)


def status_intervals(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    return status.status_intervals(_tables(spark, root).profile_history, as_of)


def exam_dates(spark: SparkSession, root: str) -> DataFrame:
    return status.exam_dates(_tables(spark, root).exam)


def projected_exam_dates(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    t = _tables(spark, root)
    iv = status.status_intervals(t.profile_history, as_of)
    return status.projected_exam_dates(iv, t.exam).select(
        "region", "user_id", "version", "start_date", "end_date", "exam_date", "exam_semester"
    )


def semester_pieces(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    t = _tables(spark, root)
    return status.semester_pieces(t.profile_history, t.exam, as_of)


def eu_status_pieces(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    t = _tables(spark, root)
    return status.eu_status_pieces_from(status.semester_pieces(t.profile_history, t.exam, as_of), t.occupation)


def us_status_daily(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    t = _tables(spark, root)
    return status.us_status_daily_from(status.semester_pieces(t.profile_history, t.exam, as_of))


def graduation_de(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    return status.graduation_de_from(eu_status_pieces(spark, root, as_of))


def status_daily(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily status, relative semester and graduation_de of every user."""
    t = _tables(spark, root)
    return status.status_daily_from(status.semester_pieces(t.profile_history, t.exam, as_of), None)


def status_daily_inferred(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """status_daily plus the occupation inferred for licensed eu users."""
    t = _tables(spark, root)
    pieces = status.semester_pieces(t.profile_history, t.exam, as_of)
    return status.status_daily_from(pieces, status.resident_labels(t.occupation))


def _status_runs(spark: SparkSession, root: str, as_of, regions: tuple[str, ...] = ("eu", "us")) -> DataFrame:
    """Runs of days with one status, of the users of ``regions``. The log is
    filtered before it is partitioned, so that all its uses share one shuffle."""
    t = _tables(spark, root)
    log = t.profile_history.where(F.col("region").isin(*regions) & F.col("user_id").isNotNull())
    pieces = status.semester_pieces(log, t.exam, as_of)
    return merge_runs(status.classify_pieces(pieces, None), ["user_guid", "region", "status"], "piece_start", "piece_end")


def eu_status_spells(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    runs = _status_runs(spark, root, as_of, ("eu",))
    return runs.select("user_guid", "status", "start_date", "end_date", "days")


def us_status_spells(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    runs = _status_runs(spark, root, as_of, ("us",))
    return runs.select("user_guid", "status", "start_date", "end_date", "days")


def status_summary(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    runs = _status_runs(spark, root, as_of)
    return runs.groupBy("user_guid", "status").agg(
        F.min("start_date").alias("first_day"), F.max("end_date").alias("last_day"), F.sum("days").alias("days")
    )


def eu_status_daily_counts(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    runs = _status_runs(spark, root, as_of, ("eu",))
    return daily_distinct_counts(runs, ["status"]).select("date", "status", "users")


def status_daily_counts_us(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Distinct us users per day and study year."""
    runs = _status_runs(spark, root, as_of, ("us",))
    return daily_distinct_counts(runs, ["status"]).select("date", "status", "users")


def monthly_status_users_approx(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, rsd: float | None = None
) -> DataFrame:
    """Distinct users per month, region and status, as a double.

    Each run of days contributes its months (at most one row per user and
    month, far fewer than user days). By default the count is exact: a run
    leaves out the month in which the user's run before it ended, so the rows
    of a month are different users and are counted where they are made. With
    ``rsd`` a mergeable HyperLogLog sketch of that relative error is used instead, so
    that only sketches cross the shuffle.
    """
    before = Window.partitionBy("user_guid", "region", "status").orderBy("start_date")
    counted = F.add_months(F.trunc(F.lag("end_date").over(before), "month"), 1)
    runs = _status_runs(spark, root, as_of).withColumn("_from", F.greatest(F.trunc("start_date", "month"), counted))
    months = runs.where(F.col("_from") <= F.col("end_date")).select(
        "user_guid",
        "region",
        "status",
        F.explode(
            F.sequence("_from", F.trunc("end_date", "month"), F.expr("interval 1 month"))
        ).alias("month"),
    )
    if rsd is not None:
        return months.groupBy("month", "region", "status").agg(
            F.approx_count_distinct("user_guid", rsd).cast("double").alias("users")
        )
    return months.groupBy("month", "region", "status").agg(F.count(F.lit(1)).cast("double").alias("users"))


# --- profile, career and status together -----------------------------------


def _user_stretches(spark: SparkSession, root: str, as_of, days: DataFrame | None = None) -> DataFrame:
    t = _tables(spark, root)
    return user_history.user_stretches(
        t.profile_history, t.user_accounts, t.speciality, t.occupation, t.study_objective, t.exam, as_of, days
    )


def user_history_daily(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per known user and day with profile, inferred career stage and
    study status, for joining other data by user and date."""
    return user_history.user_history_daily(_user_stretches(spark, root, as_of))


def write_user_history_daily(spark: SparkSession, root: str, path: str, as_of: dt.date | str | None = None) -> Commit:
    """Replace the table at ``path``, partitioned by date, in one step."""
    return CommittedTable(spark, path).replace(user_history_daily(spark, root, as_of), partition_by=("date",))


def last_login_profiles(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Profile and study status of every account on the day of its last
    sign-in; null for accounts that never signed in or had no profile then."""
    accounts = _tables(spark, root).user_accounts
    columns = ("study_objective", "stage", "profession", "speciality", "occupation_name", "status", "user_semester")
    found = _user_stretches(spark, root, as_of, user_history.last_login_days(accounts))
    signed_in = found.select("days.region", "days.user_id", "days.last_login", *columns)
    never = accounts.where("last_login IS NULL").select("region", F.col("id").alias("user_id"), "last_login")
    return signed_in.unionByName(never, allowMissingColumns=True)


def status_transitions(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Users per month, region and pair of study statuses at the ends of the
    month before and of this month."""
    t = _tables(spark, root)
    return user_history.status_transitions(t.profile_history, t.user_accounts, t.exam, as_of)
