"""Hand-derived cases for the study status history."""

import datetime as dt

import pytest

from tempora.operators.enrich import AmbiguousLabel
from tempora.plans import status
from tests import builders as b

AS_OF = "2027-12-31"
EXAM_X = ("eu", 40, "2020", "4", None)  # 2020-04-15, calendar period 40


def eu_user(**kw):
    base = {"region": "eu", "user_id": 1, "version": 1, "created_at": "2014-01-01", "updated_at": "2014-01-01",
            "exam_id": 40, "profession": "student"}
    base.update(kw)
    return base


def by_day(df, col):
    return {r["date"]: r[col] for r in df.select("date", col).collect()}


def d(text):
    return dt.date.fromisoformat(text)


def test_collapse_keeps_runs(spark):
    rows = [eu_user(version=v, updated_at=f"2015-0{v}-01", graduation_year=g) for v, g in [(1, 2020), (2, 2020), (3, 2021), (4, 2020)]]
    kept = status.status_changes(b.history(spark, rows)).select("version").collect()
    assert sorted(r[0] for r in kept) == [1, 3, 4]
    iv = {r["version"]: r for r in status.status_intervals(b.history(spark, rows), AS_OF).collect()}
    assert iv[1]["end_date"] == d("2015-02-28")


def test_null_country_equals_empty(spark):
    rows = [
        {"region": "us", "user_id": 5, "version": 1, "created_at": "2019-01-01", "updated_at": "2019-01-01"},
        {"region": "us", "user_id": 5, "version": 2, "created_at": "2019-01-01", "updated_at": "2019-06-01", "profession_country_id": ""},
    ]
    kept = status.status_changes(b.history(spark, rows)).collect()
    assert [r["version"] for r in kept] == [1]
    df = status.status_daily(b.history(spark, rows), b.exams(spark, [EXAM_X]), "2019-12-31")
    assert {r[0] for r in df.select("status").distinct().collect()} == {"Unknown"}


def test_relative_semester_and_status_ladder(spark):
    df = status.status_daily(b.history(spark, [eu_user()]), b.exams(spark, [EXAM_X]), AS_OF)
    sem, st = by_day(df, "user_semester"), by_day(df, "status")
    assert sem[d("2019-10-19")] == 9 and sem[d("2019-10-20")] == 10 and sem[d("2020-04-19")] == 10
    assert sem[d("2020-04-20")] == 11
    assert st[d("2015-04-19")] == "pre_cycle" and st[d("2015-04-20")] == "VK"
    assert st[d("2016-10-19")] == "VK" and st[d("2016-10-20")] == "M1"
    assert st[d("2017-04-20")] == "K" and st[d("2019-10-20")] == "M2"
    assert st[d("2020-04-20")] == "PJ-M3-A05" and st[d("2021-10-19")] == "PJ-M3-A05" and st[d("2021-10-20")] == "A"
    assert {r[0] for r in df.select("graduation_de").distinct().collect()} == {2021}


def test_physician_and_late_start(spark):
    df = status.status_daily(b.history(spark, [eu_user(profession="physician")]), b.exams(spark, [EXAM_X]), AS_OF)
    st = by_day(df, "status")
    assert st[d("2021-10-20")] == "A-label"
    assert {r[0] for r in df.select("graduation_de").distinct().collect()} == {None}
    late = status.status_daily(b.history(spark, [eu_user(created_at="2023-01-01")]), b.exams(spark, [EXAM_X]), AS_OF)
    assert {r[0] for r in late.select("graduation_de").distinct().collect()} == {2023}


def test_preclinical_exam_projects_three_years(spark):
    rows = [eu_user(preclinical_exam_id=117)]
    ex = b.exams(spark, [("eu", 117, "2017", "4", None), EXAM_X])
    proj = status.projected_exam_dates(status.status_intervals(b.history(spark, rows), AS_OF), ex).collect()
    assert proj[0]["exam_date"] == d("2020-04-15")
    df = status.status_daily(b.history(spark, rows), ex, AS_OF)
    assert by_day(df, "user_semester")[d("2017-04-15")] == 4


def test_unknown_preclinical_exam_has_no_fallback(spark):
    df = status.status_daily(b.history(spark, [eu_user(preclinical_exam_id=999)]), b.exams(spark, [EXAM_X]), AS_OF)
    assert {r[0] for r in df.select("user_semester").distinct().collect()} == {None}


def test_exam_on_last_day_of_period_has_no_semester(spark):
    ex = b.exams(spark, [("eu", 40, "2020", "4", "19")])
    df = status.status_daily(b.history(spark, [eu_user()]), ex, AS_OF)
    assert {r[0] for r in df.select("status").distinct().collect()} == {"Unknown DE"}
    phys = status.status_daily(b.history(spark, [eu_user(profession="physician")]), ex, AS_OF)
    assert {r[0] for r in phys.select("status").distinct().collect()} == {"A-label"}


def test_calendar_bounds_days(spark):
    a = status.status_daily(b.history(spark, [eu_user(created_at="2000-04-18", updated_at="2000-04-18")]), b.exams(spark, [EXAM_X]), "2000-04-21")
    assert sorted(by_day(a, "status")) == [d("2000-04-20"), d("2000-04-21")]
    z = status.status_daily(b.history(spark, [eu_user(created_at="2030-10-18", updated_at="2030-10-18")]), b.exams(spark, [EXAM_X]), "2030-10-22")
    assert sorted(by_day(z, "status")) == [d("2030-10-18"), d("2030-10-19")]


@pytest.mark.parametrize(
    "country,first_year,graduated",
    [("US", "2016-06-01", "2020-06-01"), ("JM", "2015-06-01", "2020-06-01"), ("IN", "2014-07-01", "2020-07-01")],
)
def test_us_study_years(spark, country, first_year, graduated):
    row = {"region": "us", "user_id": 7, "version": 1, "created_at": "2010-01-01", "updated_at": "2010-01-01",
           "graduation_year": 2020, "profession_country_id": country}
    st = by_day(status.status_daily(b.history(spark, [row]), b.exams(spark, [EXAM_X]), "2022-12-31"), "status")
    start = d(first_year)
    assert st[start - dt.timedelta(days=1)] == "pre_cycle" and st[start] == "1st year"
    end = d(graduated)
    assert st[end] == "physician" and st[end - dt.timedelta(days=1)] != "physician"


def test_us_unknowns_and_other_regions(spark):
    rows = [
        {"region": "us", "user_id": 1, "version": 1, "created_at": "2019-01-01", "updated_at": "2019-01-01", "profession_country_id": "US"},
        {"region": "us", "user_id": 2, "version": 1, "created_at": "2019-01-01", "updated_at": "2019-01-01", "profession_country_id": "JM"},
        {"region": "us", "user_id": 3, "version": 1, "created_at": "2019-01-01", "updated_at": "2019-01-01", "profession_country_id": "IN"},
        {"region": "us", "user_id": 4, "version": 1, "created_at": "2019-01-01", "updated_at": "2019-01-01", "profession_country_id": "IN", "profession": "physician"},
        {"region": "xx", "user_id": 5, "version": 1, "created_at": "2019-01-01", "updated_at": "2019-01-01"},
    ]
    df = status.status_daily(b.history(spark, rows), b.exams(spark, [EXAM_X]), "2019-12-31")
    got = {r["user_id"]: r["status"] for r in df.select("user_id", "status").distinct().collect()}
    assert got == {1: "Unknown US", 2: "Unknown CB", 3: "Unknown INT", 4: "physician label", 5: "Unknown"}


def test_inferred_resident_years(spark):
    df = status.status_daily(b.history(spark, [eu_user()]), b.exams(spark, [EXAM_X]), AS_OF, occupation=b.occupations(spark))
    det = by_day(df, "occupation_detection")
    assert det[d("2021-10-19")] is None and det[d("2021-10-20")] == "Resident year 1"
    assert det[d("2023-10-20")] == "Resident year 2" and det[d("2024-10-20")] == "Resident year 3"
    assert det[d("2025-10-20")] == "Resident year 4" and det[d("2026-10-20")] == "Specialist"
    assert "Resident year 5" not in set(det.values())


def test_ambiguous_label_fails(spark):
    occ = b.occupations(spark, [("eu", 2, "doctor t1", "a"), ("us", 9, "doctor t1", "b")])
    with pytest.raises(AmbiguousLabel):
        status.status_daily(b.history(spark, [eu_user()]), b.exams(spark, [EXAM_X]), AS_OF, occupation=occ)


def test_bad_exam_text_fails(spark):
    ex = b.exams(spark, [("eu", 40, "20x0", "4", None)])
    with pytest.raises(Exception):
        status.exam_dates(ex).collect()
    assert status.exam_dates(b.exams(spark, [("eu", 1, None, "4", None), ("eu", 2, "2008", "04", None)])).orderBy("id").select("exam_date").collect() == [
        (None,), (d("2008-04-15"),)
    ]
