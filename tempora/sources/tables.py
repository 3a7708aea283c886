"""Checked readers for the history tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
``read_table`` compares the stored schema with the declared one and raises
``SchemaError`` when a declared column is missing or has another type; it
then reads with the declared schema so that downstream plans are stable.
Column pruning and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tempora.sources.schemas import SCHEMAS


class SchemaError(ValueError):
    """A stored table does not carry the columns a job declares."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise SchemaError(f"table {name} lacks required columns {missing}")
    wrong = [
        (f.name, have[f.name].simpleString(), f.dataType.simpleString())
        for f in declared.fields
        if have[f.name] != f.dataType
    ]
    if wrong:
        raise SchemaError(f"table {name} has columns of another type {wrong}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one declared table from ``root`` after checking its schema."""
    declared = SCHEMAS[name]
    path = table_path(root, name)
    stored = spark.read.parquet(path).schema
    check_schema(name, stored, declared)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class HistoryTables:
    """The six inputs of the history jobs, read lazily from one folder."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def profile_history(self) -> DataFrame:
        return self.read("profile_history")

    @property
    def user_accounts(self) -> DataFrame:
        return self.read("user_accounts")

    @property
    def occupation(self) -> DataFrame:
        return self.read("occupation")

    @property
    def speciality(self) -> DataFrame:
        return self.read("speciality")

    @property
    def study_objective(self) -> DataFrame:
        return self.read("study_objective")

    @property
    def exam(self) -> DataFrame:
        return self.read("exam")
