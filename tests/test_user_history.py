"""The combined history against versions that generate every day first."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tempora.plans import jobs, status
from tempora.sources.tables import HistoryTables
from tests.builders import accounts, exams, history, objectives, occupations, specialities

AS_OF = "2026-12-31"


def highest(daily):
    """The row of the highest version of each user day."""
    order = Window.partitionBy("user_guid", "date").orderBy(F.desc("version"))
    return daily.withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n", "version")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def daily(spark, root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("daily") / "days")
    jobs.user_history_daily(spark, root, as_of=AS_OF).write.parquet(path)
    return spark.read.parquet(path)


def same(found, wanted) -> bool:
    found = found.select(*wanted.columns)
    return found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()


def test_last_login_profiles(spark, root, daily):
    found = jobs.last_login_profiles(spark, root, as_of=AS_OF)
    users = HistoryTables(spark, root).user_accounts.select("region", F.col("id").alias("user_id"), "last_login", F.to_date("last_login").alias("date"))
    wanted = users.join(daily.drop("user_guid"), ["region", "user_id", "date"], "left").select(*found.columns)
    assert same(found, wanted)


def test_status_transitions(spark, root, daily):
    ends = daily.where((F.last_day("date") == F.col("date")) & F.col("status").isNotNull()).select("user_guid", "region", F.trunc("date", "month").alias("month"), "status")
    before = ends.select("user_guid", F.add_months("month", 1).alias("month"), F.col("status").alias("from_status"))
    wanted = ends.withColumnRenamed("status", "to_status").join(before, ["user_guid", "month"]).groupBy("month", "region", "from_status", "to_status").agg(F.count("*").alias("users"))
    assert same(jobs.status_transitions(spark, root, as_of=AS_OF), wanted)


def test_checks_of_users_add_up(spark, root):
    by_user = jobs.history_checks_by_user(spark, root, as_of=AS_OF)
    found = {r["check"]: r["n"] for r in by_user.groupBy("check").agg(F.sum("rows").alias("n")).collect()}
    assert found == {r["check"]: r["rows"] for r in jobs.history_checks(spark, root, as_of=AS_OF).collect() if r["rows"]}
    assert by_user.where("rows = 0").isEmpty() and by_user.count() == by_user.select("region", "user_id", "check").distinct().count()
