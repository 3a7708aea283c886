"""Joins against dimension tables and label lookups.

Dimension tables (occupations, specialities, exams, ...) are small; whether one
is broadcast is left to Spark's limits on its size in bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class AmbiguousLabel(ValueError):
    """A looked-up name occurs in more than one dimension row."""


def exclude_ids(df: DataFrame, column: str, ids: Sequence[int]) -> DataFrame:
    """Drop rows whose ``column`` is one of ``ids``; null ids are dropped too,
    as in ``NOT IN``."""
    if not ids:
        return df
    return df.where(~F.col(column).isin(list(ids)))


def attach_dimension(
    df: DataFrame,
    dim: DataFrame,
    on: dict[str, str],
    take: dict[str, str],
) -> DataFrame:
    """Left-join ``dim`` on ``on`` (df column -> dim column) and add the
    ``take`` columns (output name -> dim column). No match gives nulls; the
    dimension key must be unique.

    Rows without an id match nothing. Where the join shuffles, they are spread
    by their other columns instead of all going to one task."""
    without = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in on])
    spread = F.when(without, F.xxhash64(*df.columns)).otherwise(F.lit(0).cast("long"))
    # Always 0, but not a constant: the optimizer would drop that from the join's keys.
    zero = F.pmod(F.xxhash64(*on.values()), F.lit(1).cast("long")).alias("_spread")
    right = dim.select(*[F.col(d).alias(c) for c, d in on.items()], *[F.col(d).alias(o) for o, d in take.items()], zero)
    return df.withColumn("_spread", spread).join(right, [*on, "_spread"], "left").drop("_spread")


def profile_labels(df: DataFrame, speciality: DataFrame, occupation: DataFrame, study_objective: DataFrame) -> DataFrame:
    """Speciality, occupation and study-objective labels of profile rows,
    matched on region and id."""
    out = attach_dimension(
        df,
        speciality,
        {"region": "region", "aspired_speciality_id": "id"},
        {"speciality": "name", "speciality_group": "speciality_group"},
    )
    out = attach_dimension(
        out,
        occupation,
        {"region": "region", "occupation_id": "id"},
        {"occupation_name": "name", "occupation_label": "label"},
    )
    return attach_dimension(
        out,
        study_objective,
        {"region": "region", "study_objective_id": "id"},
        {"study_objective": "label"},
    )


def unique_labels(
    dim: DataFrame,
    names: Sequence[str],
    name_col: str = "name",
    label_col: str = "label",
    region: str | None = None,
) -> dict[str, str | None]:
    """Label of each of ``names``, looked up by name in any region, or only
    in ``region`` when given.

    A name without a row maps to None; a name held by two or more rows raises
    ``AmbiguousLabel``. At most ``len(names)`` rows reach the driver.
    """
    if region is not None:
        dim = dim.where(F.col("region") == region)
    found = (
        dim.where(F.col(name_col).isin(list(names)))
        .groupBy(name_col)
        .agg(F.count(F.lit(1)).alias("n"), F.first(label_col).alias("label"))
        .collect()
    )
    doubled = sorted(r[name_col] for r in found if r["n"] > 1)
    if doubled:
        raise AmbiguousLabel(f"names {doubled} occur in more than one row")
    labels = {r[name_col]: r["label"] for r in found}
    return {n: labels.get(n) for n in names}


def label_of(labels: dict[str, str | None], name_col) -> F.Column:
    """Column mapping a name column to its label from a ``unique_labels``
    result; unknown names give null."""
    expr = None
    for name, label in labels.items():
        branch_value = F.lit(label).cast("string")
        expr = F.when(name_col == name, branch_value) if expr is None else expr.when(name_col == name, branch_value)
    return expr if expr is not None else F.lit(None).cast("string")
