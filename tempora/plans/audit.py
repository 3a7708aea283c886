"""Audits of the change log: field changes, gaps in the references, defects.

Every count here is an aggregate that Spark combines map-side before the
shuffle; the per-user sequence work reuses the chunked neighbour lookup.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.functions.columns import as_date, utc_date
from tempora.operators.history import COPIES, count_copies
from tempora.operators.sequence import CHUNK, DEFAULT_CHUNK_SIZE, chunked, neighbours, prior_max
from tempora.plans.profile import PROFILE_ORDER
from tempora.sources.schemas import PROFILE_HISTORY

KEYS = ("region", "user_id")

# Fields compared between consecutive versions, in report order.
AUDITED_FIELDS = (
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

# Reference column -> dimension table holding its ids.
REFERENCES = (
    ("aspired_speciality_id", "speciality"),
    ("occupation_id", "occupation"),
    ("study_objective_id", "study_objective"),
    ("exam_id", "exam"),
    ("preclinical_exam_id", "exam"),
)

CHECKS = (
    "null_updated_at",
    "repeated_row",
    "conflicting_key",
    "out_of_order",
    "future",
    "no_account",
    "unknown_occupation",
    "unknown_speciality",
    "unknown_study_objective",
    "unknown_exam",
)


def profile_changes(history: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Names of the audited fields each version changed against the previous
    row of the same user (null on the first row, empty for a no-op)."""
    log = chunked(history.select(*PROFILE_ORDER, "region", "user_id"), KEYS, "version", chunk_size)
    linked = neighbours(count_copies(log), KEYS, PROFILE_ORDER, lag=list(AUDITED_FIELDS))
    # Copies are consecutive: the first copy is compared with the real
    # predecessor, every later copy with an identical row.
    linked = linked.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(COPIES).cast("int"))))
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"_prev.{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in AUDITED_FIELDS])
    )
    result = (
        F.when(F.col("_copy") > 1, F.array().cast("array<string>"))
        .when(F.col("_prev").isNull(), F.lit(None).cast("array<string>"))
        .otherwise(changed)
    )
    return linked.select("region", "user_id", "version", "updated_at", result.alias("changed"))


def users_without_account(history: DataFrame, user_accounts: DataFrame) -> DataFrame:
    """Users of the change log with no account row, and their row counts."""
    per_user = history.groupBy("region", "user_id").agg(F.count(F.lit(1)).alias("versions"))
    accounts = user_accounts.select("region", F.col("id").alias("user_id"))
    return per_user.join(accounts, ["region", "user_id"], "left_anti")


def _dimension_keys(dims: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for column, table in REFERENCES:
        parts.append(dims[table].select("region", F.lit(column).alias("reference"), F.col("id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _references(df: DataFrame, weight: str | None = None) -> DataFrame:
    w = F.col(weight) if weight else F.lit(1).cast("long")
    pairs = F.array(*[F.struct(F.lit(c).alias("reference"), F.col(c).alias("id")) for c, _ in REFERENCES])
    return df.select("region", w.alias("_w"), F.inline(pairs)).where(F.col("id").isNotNull())


def unknown_references(history: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per region, reference column and id: rows using an id that its
    dimension table lacks."""
    used = _references(history.select("region", *[c for c, _ in REFERENCES]))
    counted = used.groupBy("region", "reference", "id").agg(F.sum("_w").alias("rows"))
    known = _dimension_keys(dims)
    return counted.join(known, ["region", "reference", "id"], "left_anti").select("region", "reference", "id", "rows")


def history_checks(
    history: DataFrame,
    user_accounts: DataFrame,
    dims: dict[str, DataFrame],
    as_of: dt.date | str | None,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Counts of change-log rows failing each data-quality check, in all or for
    each combination of the key columns ``by``.

    The log is partitioned and folded to distinct rows with copy counts once;
    every check sums these counts within that partitioning. Only the latest
    times of earlier versions take a second pass, over four columns. Rows
    without region or user id belong to nobody and are left out.
    """
    cols = [f.name for f in PROFILE_HISTORY.fields]
    # The joins below need the keys; one filter for all branches lets them share the shuffle.
    owned = history.select(*cols).where(F.col("region").isNotNull() & F.col("user_id").isNotNull())
    rows = count_copies(chunked(owned, KEYS, "version", chunk_size))
    copies = F.col(COPIES)

    def count_if(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, copies).otherwise(0)), F.lit(0)).cast("long")

    flags = prior_max(rows, KEYS, "version", "updated_at")
    known_keys = _dimension_keys(dims)
    for column, _ in REFERENCES:
        found = known_keys.where(F.col("reference") == column).select(
            "region", F.col("id").alias(column), F.lit(True).alias(f"_known_{column}")
        )
        flags = flags.join(found, ["region", column], "left")

    def unknown(column: str) -> F.Column:
        return F.col(column).isNotNull() & F.col(f"_known_{column}").isNull()

    row_checks = flags.groupBy(*by).agg(
        count_if(F.col("updated_at").isNull()).alias("null_updated_at"),
        F.coalesce(F.sum(copies - 1), F.lit(0)).cast("long").alias("repeated_row"),
        count_if(F.col("updated_at") < F.col("_prior_max")).alias("out_of_order"),
        count_if(utc_date("updated_at") > as_date(as_of)).alias("future"),
        count_if(unknown("occupation_id")).alias("unknown_occupation"),
        count_if(unknown("aspired_speciality_id")).alias("unknown_speciality"),
        count_if(unknown("study_objective_id")).alias("unknown_study_objective"),
        count_if(unknown("exam_id") | unknown("preclinical_exam_id")).alias("unknown_exam"),
    )
    names = [n for n in CHECKS if n not in ("conflicting_key", "no_account")]
    stacked = row_checks.select(
        *by, F.inline(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("rows")) for n in names]))
    )

    per_key = rows.groupBy(*KEYS, CHUNK, "version").agg(F.count(F.lit(1)).alias("_distinct"), F.sum(COPIES).alias("_rows"))
    conflicting = per_key.groupBy(*by).agg(
        F.lit("conflicting_key").alias("check"),
        F.coalesce(F.sum(F.when(F.col("_distinct") > 1, F.col("_rows")).otherwise(0)), F.lit(0)).cast("long").alias("rows"),
    )
    per_chunk = rows.groupBy(*KEYS, CHUNK).agg(F.sum(COPIES).alias("_rows"))
    # An anti join would move below the shuffle and keep it from being shared.
    accounts = user_accounts.select("region", F.col("id").alias("user_id"), F.lit(True).alias("_known")).distinct()
    missing = per_chunk.join(accounts, list(KEYS), "left").where(F.col("_known").isNull()).groupBy(*by).agg(
        F.lit("no_account").alias("check"), F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows")
    )
    return stacked.unionByName(conflicting).unionByName(missing)


def history_checks_by_user(history: DataFrame, user_accounts: DataFrame, dims: dict[str, DataFrame], as_of: dt.date | str | None) -> DataFrame:
    """``history_checks`` of each user; checks that a user passes have no row."""
    return history_checks(history, user_accounts, dims, as_of, by=KEYS).where("rows > 0").select(*KEYS, "check", "rows")
