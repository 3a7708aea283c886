"""Committed tables: atomic replacement, bucket upserts, schema checks."""

import pytest
from pyspark.sql import functions as F
from tempora.sources.committed import BUCKET, CommittedTable, bucket_of
from tempora.sources.tables import SchemaError, read_table


def test_replace_is_atomic(spark, tmp_path):
    t = CommittedTable(spark, str(tmp_path / "t"))
    assert t.latest() is None
    t.replace(spark.range(5).withColumn("date", F.lit("2020-01-01").cast("date")), ("date",), {"as_of": "2020-01-01"})
    t.replace(spark.range(3).withColumn("date", F.lit("2020-01-02").cast("date")), ("date",), {"as_of": "2020-01-02"})
    # A run that wrote data but never committed leaves the table as it was.
    spark.range(100).write.parquet(str(tmp_path / "t" / "data" / "unfinished"))
    assert t.read().count() == 3
    assert t.latest().meta["as_of"] == "2020-01-02"


def test_bucket_upsert_keeps_untouched_buckets(spark, tmp_path):
    t = CommittedTable(spark, str(tmp_path / "b"))
    rows = spark.range(40).select(F.lit("eu").alias("region"), F.col("id").alias("user_id")).withColumn(BUCKET, bucket_of(["region", "user_id"], 4))
    t.replace_buckets({"out": rows}, [0, 1, 2, 3], {"batch_id": 0})
    touched = [r[0] for r in rows.where("user_id < 3").select(BUCKET).distinct().collect()]
    keep = rows.where(F.col(BUCKET).isin(touched) & (F.col("user_id") >= 3))
    t.replace_buckets({"out": keep}, touched, {"batch_id": 1})
    got = sorted(r[0] for r in t.read("out").select("user_id").collect())
    assert got == list(range(3, 40))


def test_missing_column_fails(spark, tmp_path):
    spark.range(3).withColumnRenamed("id", "region").write.parquet(str(tmp_path / "exam.parquet"))
    with pytest.raises(SchemaError):
        read_table(spark, str(tmp_path), "exam")


def test_unreadable_newest_commit_is_reported(spark, tmp_path):
    t = CommittedTable(spark, str(tmp_path / "t"))
    t.replace(spark.range(2))
    t.replace(spark.range(3))
    newest = tmp_path / "t" / "_commits" / "000000000002.json"
    newest.unlink()
    newest.mkdir()  # stands for any failing read
    with pytest.raises(Exception):
        t.latest()
