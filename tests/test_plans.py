"""Plan shape: native expressions only, no cartesian products, one shuffle
of the change log, and no shuffle above the day generator."""

import pytest
from pyspark.sql import functions as F

from tempora.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_profile_plan(spark, small):
    df = jobs.profile_daily(spark, small)
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().optimizedPlan().toString()
    physical = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in physical
    assert "Generate" in text


def test_no_python_or_cartesian_anywhere(spark, small):
    for name in ("status_daily_inferred", "profile_daily_inferred", "history_checks", "eu_status_daily_counts", "occupation_spells"):
        df = getattr(jobs, name)(spark, small)
        physical = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in physical, (name, bad)


@pytest.mark.parametrize("name, times", [("profile_intervals", 1), ("eu_status_spells", 1), ("status_summary", 1), ("history_checks", 2), ("status_transitions", 1), ("user_history_daily", 2)])
def test_log_shuffles_are_shared(spark, small, name, times):
    df = getattr(jobs, name)(spark, small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in final.splitlines() if "REPARTITION_BY_NUM" in line and "ReusedExchange" not in line]
    assert len(shuffles) == times
    assert "ReusedExchange" in final


def test_us_daily_counts(spark, small):
    days = jobs.us_status_daily(spark, small, as_of="2026-12-31")
    want = days.groupBy("date", "status").agg(F.countDistinct("user_guid").alias("users"))
    got = jobs.status_daily_counts_us(spark, small, as_of="2026-12-31")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not got.isEmpty()
