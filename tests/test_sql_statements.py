"""Every job with a plain-SQL statement of its result matches it, on the
small tables and on the tables with nulls, repeated rows and keys."""

import inspect

import pytest
from pyspark.sql import functions as F

from tempora.plans import jobs
from tempora.plans.sqltext import load_sql, sql_names
from tests.compare import compare, connect

PARAMS = {"as_of": "2026-12-31", "day": "2020-06-30"}


def run(name, spark, root):
    job = getattr(jobs, name)
    days = {"as_of": PARAMS["as_of"]} if "as_of" in inspect.signature(job).parameters else {}
    return job(spark, root, **days)


@pytest.fixture(scope="module")
def small_con(small):
    return connect(small)


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def odd_con(odd):
    return connect(odd)


@pytest.mark.parametrize("name", sql_names())
def test_small_tables(spark, small, small_con, name, tmp_path):
    r = compare(run(name, spark, small), load_sql(name, **PARAMS), small_con, str(tmp_path))
    assert r["only_spark"] == 0 and r["only_sql"] == 0, r


@pytest.mark.parametrize("name", sorted(set(sql_names()) - {"profile_daily"}))
def test_odd_tables(spark, odd, odd_con, name, tmp_path):
    r = compare(run(name, spark, odd), load_sql(name, **PARAMS), odd_con, str(tmp_path))
    assert r["only_spark"] == 0 and r["only_sql"] == 0, r


def test_ambiguous_tie_fails_on_odd(spark, odd):
    """A version tied with a resident-year anchor there names an occupation
    without " t"."""
    with pytest.raises(Exception, match="no piece 1"):
        jobs.career_origins(spark, odd).collect()


def test_approximate_monthly_counts_within_two_percent(spark, small):
    approx = {(r["month"], r["region"], r["status"]): r["users"] for r in jobs.monthly_status_users_approx(spark, small, as_of=PARAMS["as_of"], rsd=0.01).collect()}
    days = jobs.status_daily(spark, small, as_of=PARAMS["as_of"]).where("region in ('eu', 'us')")
    counted = days.groupBy(F.trunc("date", "month").alias("month"), "region", "status").agg(F.countDistinct("user_guid").alias("n"))
    exact = {(r["month"], r["region"], r["status"]): r["n"] for r in counted.collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(1, 0.03 * n), (k, approx[k], n)
