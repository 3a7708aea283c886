"""Where the days of intervals are made: in tasks of equal size, and never shuffled."""

import pytest
from pyspark.sql import functions as F

from tempora.operators.history import days_by_month, expand_days
from tempora.plans import jobs
from tempora.sources.committed import BUCKET, CommittedTable

AS_OF = "2026-12-31"


def test_each_task_has_days_of_one_month(spark):
    rows = [(1, "2020-01-30", "2020-03-02"), (2, "2019-12-31", "2020-01-01"), (2, "2019-12-31", "2020-01-01"), (3, "2020-02-02", "2020-02-01"), (4, None, "2020-02-01")]
    intervals = spark.createDataFrame(rows, "id int, start_date string, end_date string").withColumns({c: F.col(c).cast("date") for c in ("start_date", "end_date")})
    found, want = days_by_month(intervals, ["id"]), expand_days(intervals)
    assert sorted(found.select("id", "date").collect()) == sorted(want.select("id", "date").collect())
    months = found.groupBy(F.spark_partition_id()).agg(F.countDistinct(F.trunc("date", "month")).alias("n"))
    assert {r["n"] for r in months.collect()} == {1}
    assert days_by_month(intervals.where("id = 3"), ["id"]).isEmpty()


@pytest.mark.parametrize("job", ["profile_daily_inferred", "status_daily", "status_daily_inferred", "user_history_daily"])
def test_days_are_made_in_many_tasks(spark, small, job):
    tasks = getattr(jobs, job)(spark, small, as_of=AS_OF).groupBy(F.spark_partition_id()).count().collect()
    rows = [r["count"] for r in tasks]
    assert len(rows) == 8 and max(rows) < 2 * min(rows)


def test_months_are_counted_without_a_shuffle_of_users(spark, small):
    plan = jobs.monthly_status_users_approx(spark, small, as_of=AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if "hashpartitioning(month" in x and "user_guid" in x]


def test_study_year_is_not_counted_for_every_day(spark, small):
    plan = jobs.us_status_daily(spark, small, as_of=AS_OF)._jdf.queryExecution().optimizedPlan().toString()
    days = next(i for i, x in enumerate(plan.splitlines()) if "Generate explode(sequence(0" in x)
    assert "Unknown INT" not in "".join(plan.splitlines()[:days])


def test_added_rows_leave_stored_ones_in_place(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path / "t"))
    rows = spark.range(4).withColumn(BUCKET, F.col("id").cast("int") % 2)
    first = table.replace_buckets({"log": rows}, [0, 1], added=("log",)).parts
    second = table.replace_buckets({"log": rows}, [0, 1], added=("log",)).parts
    assert first.items() < second.items() and table.read("log").count() == 8
    assert len(table.replace_buckets({"log": rows}, [0, 1]).parts) == 2 and table.read("log").count() == 4
