"""Declared schemas of the input tables.

Jobs bind every input to these schemas so that a renamed or dropped column
fails at plan time instead of silently turning into nulls.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PROFILE_HISTORY = _schema(
    ("region", StringType()),
    ("user_id", LongType()),
    ("version", LongType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
    ("aspired_speciality_id", LongType()),
    ("occupation_id", LongType()),
    ("study_objective_id", LongType()),
    ("stage", StringType()),
    ("profession", StringType()),
    ("occupation_text", StringType()),
    ("exam_id", LongType()),
    ("preclinical_exam_id", LongType()),
    ("graduation_year", LongType()),
    ("profession_country_id", StringType()),
    ("loaded_at", TimestampType()),
)

USER_ACCOUNTS = _schema(
    ("region", StringType()),
    ("id", LongType()),
    ("username", StringType()),
    ("is_active", BooleanType()),
    ("is_super_admin", BooleanType()),
    ("last_login", TimestampType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

OCCUPATION = _schema(
    ("region", StringType()),
    ("id", LongType()),
    ("name", StringType()),
    ("label", StringType()),
)

SPECIALITY = _schema(
    ("region", StringType()),
    ("id", LongType()),
    ("name", StringType()),
    ("speciality_group", StringType()),
)

STUDY_OBJECTIVE = _schema(
    ("region", StringType()),
    ("id", LongType()),
    ("label", StringType()),
)

EXAM = _schema(
    ("region", StringType()),
    ("id", LongType()),
    ("kind", StringType()),
    ("year", StringType()),
    ("month", StringType()),
    ("day", StringType()),
    ("title", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "profile_history": PROFILE_HISTORY,
    "user_accounts": USER_ACCOUNTS,
    "occupation": OCCUPATION,
    "speciality": SPECIALITY,
    "study_objective": STUDY_OBJECTIVE,
    "exam": EXAM,
}
