"""Small hand-made inputs for the history jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tempora.sources.schemas import EXAM, OCCUPATION, PROFILE_HISTORY, SPECIALITY, STUDY_OBJECTIVE, USER_ACCOUNTS

UTC = dt.timezone.utc


def ts(text: str | None) -> dt.datetime | None:
    """'2020-01-05' or '2020-01-05 17:00' as a UTC timestamp."""
    if text is None:
        return None
    value = dt.datetime.fromisoformat(text)
    return value.replace(tzinfo=UTC)


def history(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Change-log rows; missing columns are null, timestamps are text.
    ``loaded_at`` defaults to ``updated_at`` (or ``created_at``)."""
    names = [f.name for f in PROFILE_HISTORY.fields]
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("loaded_at", r.get("updated_at") or r.get("created_at"))
        for k in ("created_at", "updated_at", "loaded_at"):
            r[k] = ts(r.get(k))
        out.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(out, PROFILE_HISTORY)


def accounts(spark: SparkSession, keys: list[tuple[str, int]]) -> DataFrame:
    now = ts("2019-01-01")
    return spark.createDataFrame([(r, i, f"user{i}", True, False, None, now, now) for r, i in keys], USER_ACCOUNTS)


def occupations(spark: SparkSession, rows: list[tuple[str, int, str, str | None]] | None = None) -> DataFrame:
    if rows is None:
        rows = [("eu", 1, "student", "Medical student")]
        rows += [("eu", 1 + k, f"doctor t{k}", f"Resident year {k}") for k in range(1, 7)]
        rows += [("eu", 8, "specialist", "Specialist"), ("us", 1, "student", None)]
    return spark.createDataFrame(rows, OCCUPATION)


def specialities(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("eu", 1, "surgery", "surgical")], SPECIALITY)


def objectives(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("eu", 1, "pass the exam")], STUDY_OBJECTIVE)


def exams(spark: SparkSession, rows: list[tuple[str, int, str | None, str, str | None]]) -> DataFrame:
    return spark.createDataFrame([(r, i, "final", y, m, d, "exam") for r, i, y, m, d in rows], EXAM)
