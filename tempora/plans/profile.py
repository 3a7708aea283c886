"""Daily profile histories.

``profile_intervals`` turns the profile change log of known users into one
validity interval per stored row; ``profile_daily`` expands those intervals
into one row per user and day, with dimension labels. Reports and the
inferred career timeline build on the same intervals.

Plan shape: the log is shuffled once, on ``(region, user_id, version
chunk)``; the account gate, the successor lookup and copy folding all reuse
that partitioning. Days
are generated last, with no shuffle after the generator.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.functions.columns import surrogate_key
from tempora.operators.enrich import exclude_ids, profile_labels
from tempora.operators.history import expand_days, interval_bounds, versions_with_successor
from tempora.operators.sequence import DEFAULT_CHUNK_SIZE, chunked

KEYS = ("region", "user_id")

# End of open versions while intervals without one are computed.
OPEN = dt.date(9999, 12, 31)

# Internal test accounts that exist in several regions; they are left out of
# the profile histories.
EXCLUDED_USER_IDS = (23560, 107297, 125100)

# Rows tied on version are ordered by load time (the later-loaded row takes
# effect), then by every other column so that the order is total.
PROFILE_ORDER = (
    "version",
    "loaded_at",
    "updated_at",
    "created_at",
    "aspired_speciality_id",
    "occupation_id",
    "study_objective_id",
    "stage",
    "profession",
    "occupation_text",
    "exam_id",
    "preclinical_exam_id",
    "graduation_year",
    "profession_country_id",
)

INTERVAL_COLUMNS = (
    "region",
    "user_id",
    "version",
    "updated_at",
    "start_date",
    "end_date",
    "aspired_speciality_id",
    "occupation_id",
    "study_objective_id",
    "stage",
    "profession",
    "occupation_text",
)

DAILY_COLUMNS = (
    "user_guid",
    "region",
    "user_id",
    "date",
    "study_objective",
    "stage",
    "profession",
    "speciality",
    "speciality_group",
    "occupation_name",
    "occupation_label",
    "occupation_text",
)


def account_keys(user_accounts: DataFrame) -> DataFrame:
    return user_accounts.select("region", F.col("id").alias("user_id"))


def profile_intervals(
    history: DataFrame,
    user_accounts: DataFrame,
    as_of: dt.date | str | None,
    excluded_ids: Sequence[int] = EXCLUDED_USER_IDS,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    columns: Sequence[str] = INTERVAL_COLUMNS,
) -> DataFrame:
    """Validity interval of every profile version of known users.

    One row per stored row of a user with an account whose id is not
    excluded; repeated rows give repeated intervals. ``start_date`` is the
    UTC date of ``created_at`` for version 1, else of ``updated_at``;
    ``end_date`` is the day before the next version's ``updated_at`` date, or
    ``as_of`` when there is no next version or its ``updated_at`` is null.
    Reversed and null-start intervals are kept.
    """
    log = exclude_ids(history.select(*PROFILE_ORDER, "region", "user_id"), "user_id", excluded_ids)
    return intervals_from(chunked(log, KEYS, "version", chunk_size), user_accounts, as_of, columns)


def intervals_from(log: DataFrame, user_accounts: DataFrame, as_of: dt.date | str | None, columns: Sequence[str] = INTERVAL_COLUMNS) -> DataFrame:
    """``profile_intervals`` of a log that is already partitioned by chunks."""
    linked = versions_with_successor(log, KEYS, PROFILE_ORDER, ["updated_at"], gate=account_keys(user_accounts))
    start, end = interval_bounds("version", "created_at", "updated_at", F.col("_next.updated_at"), as_of)
    return linked.withColumns({"start_date": start, "end_date": end}).select(*columns)


def open_intervals(history: DataFrame, user_accounts: DataFrame) -> DataFrame:
    """Profile intervals whose open versions have no end date, so that a later
    day alone changes none of them."""
    return profile_intervals(history, user_accounts, OPEN).withColumn("end_date", F.nullif("end_date", F.lit(OPEN)))


def labelled_intervals(
    history: DataFrame,
    user_accounts: DataFrame,
    speciality: DataFrame,
    occupation: DataFrame,
    study_objective: DataFrame,
    as_of: dt.date | str | None,
    excluded_ids: Sequence[int] = EXCLUDED_USER_IDS,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Non-empty profile intervals with user_guid and dimension labels: the
    interval form of ``profile_daily``."""
    iv = profile_intervals(
        history,
        user_accounts,
        as_of,
        excluded_ids,
        chunk_size,
        columns=(*INTERVAL_COLUMNS,),
    ).where(F.col("start_date") <= F.col("end_date"))
    iv = profile_labels(iv, speciality, occupation, study_objective)
    return iv.withColumn("user_guid", surrogate_key("region", "user_id"))


def daily_from_intervals(intervals: DataFrame) -> DataFrame:
    return expand_days(intervals).select(*DAILY_COLUMNS)


def profile_daily(
    history: DataFrame,
    user_accounts: DataFrame,
    speciality: DataFrame,
    occupation: DataFrame,
    study_objective: DataFrame,
    as_of: dt.date | str | None,
    excluded_ids: Sequence[int] = EXCLUDED_USER_IDS,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """One row per known user, day and covering version, with labels."""
    iv = labelled_intervals(history, user_accounts, speciality, occupation, study_objective, as_of, excluded_ids, chunk_size)
    return daily_from_intervals(iv)
