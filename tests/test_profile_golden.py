"""Hand-derived cases for the daily profile history."""

import datetime as dt

import pytest

from tempora.plans import profile
from tests import builders as b

AS_OF = "2020-01-10"


def daily(spark, rows, keys=(("eu", 1),), **kw):
    h = b.history(spark, rows)
    return profile.profile_daily(
        h, b.accounts(spark, list(keys)), b.specialities(spark), b.occupations(spark), b.objectives(spark), AS_OF, **kw
    )


def days_by_version(df, spark_rows=None):
    out = {}
    for r in df.select("date", "occupation_text").collect():
        out.setdefault(r["occupation_text"], []).append(r["date"])
    return {k: sorted(v) for k, v in out.items()}


def span(a, b_):
    d0, d1 = dt.date.fromisoformat(a), dt.date.fromisoformat(b_)
    return [d0 + dt.timedelta(days=i) for i in range((d1 - d0).days + 1)]


def row(version, updated, created="2020-01-01", text=None, **kw):
    return {"region": "eu", "user_id": 1, "version": version, "created_at": created, "updated_at": updated,
            "occupation_text": text or f"v{version}", **kw}


def test_intervals_follow_versions(spark):
    got = days_by_version(daily(spark, [row(1, "2020-01-02"), row(2, "2020-01-05")]))
    assert got == {"v1": span("2020-01-01", "2020-01-04"), "v2": span("2020-01-05", "2020-01-10")}


def test_same_day_edits_keep_the_last(spark):
    rows = [row(1, "2020-01-01"), row(2, "2020-01-05 09:00"), row(3, "2020-01-05 17:00")]
    got = days_by_version(daily(spark, rows))
    assert got == {"v1": span("2020-01-01", "2020-01-04"), "v3": span("2020-01-05", "2020-01-10")}


def test_created_at_only_for_version_one(spark):
    got = days_by_version(daily(spark, [row(2, "2020-01-08")]))
    assert got == {"v2": span("2020-01-08", "2020-01-10")}


def test_future_successor_extends_past_as_of(spark):
    got = days_by_version(daily(spark, [row(1, "2020-01-01"), row(2, "2020-01-15")]))
    assert got == {"v1": span("2020-01-01", "2020-01-14")}


def test_null_updated_at_leaves_predecessor_open(spark):
    rows = [row(1, "2020-01-01"), row(2, None), row(3, "2020-01-08")]
    df = daily(spark, rows)
    assert df.count() == 13
    got = days_by_version(df)
    assert got == {"v1": span("2020-01-01", "2020-01-10"), "v3": span("2020-01-08", "2020-01-10")}


def test_gate_exclusions_and_unknown_dimension(spark):
    rows = [
        {"region": "eu", "user_id": 2, "version": 1, "created_at": "2020-01-01", "updated_at": "2020-01-01"},
        {"region": "eu", "user_id": 23560, "version": 1, "created_at": "2020-01-01", "updated_at": "2020-01-01"},
        {"region": "us", "user_id": 23560, "version": 1, "created_at": "2020-01-01", "updated_at": "2020-01-01"},
        {"region": "eu", "user_id": 1, "version": 1, "created_at": "2020-01-09", "updated_at": "2020-01-09", "occupation_id": 99,
         "aspired_speciality_id": 1, "study_objective_id": 1},
    ]
    df = daily(spark, rows, keys=(("eu", 1), ("eu", 23560), ("us", 23560)))
    got = df.collect()
    assert {r["user_guid"] for r in got} == {"eu_1"}
    assert len(got) == 2
    assert all(r["occupation_name"] is None and r["occupation_label"] is None for r in got)
    assert all(r["speciality"] == "surgery" and r["study_objective"] == "pass the exam" for r in got)


def test_repeated_rows_are_separate_versions(spark):
    # Two identical copies of version 1 and one of version 2.
    rows = [row(1, "2020-01-05"), row(1, "2020-01-05"), row(2, "2020-01-08")]
    df = daily(spark, rows)
    got = df.groupBy("date").count().orderBy("date").collect()
    counts = {r["date"]: r["count"] for r in got}
    # The first copy ends the day before its twin: 01-01..01-04; the second
    # runs to the day before version 2: 01-01..01-07.
    assert counts[dt.date(2020, 1, 1)] == 2 and counts[dt.date(2020, 1, 5)] == 1 and counts[dt.date(2020, 1, 8)] == 1
    assert df.count() == 4 + 7 + 3


@pytest.mark.parametrize("chunk", [1, 2, 3])
def test_chunking_does_not_change_intervals(spark, chunk):
    rows = [row(v, f"2020-01-{v:02d}") for v in range(1, 9)] + [row(3, "2020-01-03", text="copy")]
    h = b.history(spark, rows)
    acc = b.accounts(spark, [("eu", 1)])
    base = profile.profile_intervals(h, acc, AS_OF).collect()
    small = profile.profile_intervals(h, acc, AS_OF, chunk_size=chunk).collect()
    assert sorted(map(as_text, base)) == sorted(map(as_text, small))


def as_text(r):
    return tuple(str(x) for x in r)
