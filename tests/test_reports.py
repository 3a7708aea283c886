"""Reports on a change log of a few made-up users, with results worked out by
hand. The log holds a repeated row, versions out of order, two different rows
of one version, a user without account and an id that no table explains."""

import datetime as dt
from collections import Counter

import pytest

from tempora.plans import jobs
from tests import builders as b

AS_OF = "2020-01-10"


def day(n):
    return dt.date(2020, 1, n)


def version(region, user, number, updated, **fields):
    at = f"2020-01-{updated:02}"
    return {"region": region, "user_id": user, "version": number, "created_at": at, "updated_at": at, **fields}


MOVED = version("eu", 1, 2, 5, occupation_id=1, stage="clinic", exam_id=40)
LOG = [
    version("eu", 1, 1, 1, occupation_id=1, exam_id=40), MOVED, MOVED,
    version("eu", 1, 3, 8, occupation_id=99, stage="clinic", exam_id=40),
    version("eu", 2, 1, 2, occupation_id=1), version("eu", 2, 2, 6, occupation_id=1), version("eu", 2, 3, 4, occupation_id=1),
    version("us", 3, 1, 9, occupation_id=1, graduation_year=2021, profession_country_id="US"),
    version("eu", 4, 1, 1, occupation_id=1), version("eu", 4, 1, 1, occupation_id=2),
    version("eu", 5, 1, 1, occupation_id=3, profession="physician"), version("eu", 5, 2, 5, occupation_id=1, profession="physician"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    tables = {
        "profile_history": b.history(spark, LOG), "user_accounts": b.accounts(spark, [("eu", 1), ("eu", 2), ("us", 3), ("eu", 5)]),
        "occupation": b.occupations(spark), "speciality": b.specialities(spark), "study_objective": b.objectives(spark),
        "exam": b.exams(spark, [("eu", 40, "2020", "4", None)]),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in (df.select(*columns) if columns else df).collect())


def test_history_checks(spark, root):
    found = {r["check"]: r["rows"] for r in jobs.history_checks(spark, root, AS_OF).collect()}
    assert {k: n for k, n in found.items() if n} == {
        "repeated_row": 1, "conflicting_key": 2, "out_of_order": 1, "no_account": 2, "unknown_occupation": 1,
    }
    future = {r["check"]: r["rows"] for r in jobs.history_checks(spark, root, "2020-01-07").collect()}["future"]
    assert future == 2  # versions of the 8th and the 9th


def test_audits(spark, root):
    assert rows(jobs.users_without_account(spark, root), "region", "user_id", "versions") == Counter([("eu", 4, 2)])
    assert rows(jobs.unknown_references(spark, root)) == Counter([("eu", "occupation_id", 99, 1)])
    assert rows(jobs.profile_changes(spark, root), "region", "user_id", "version", "changed") == Counter([
        ("eu", 1, 1, None), ("eu", 1, 2, ("stage",)), ("eu", 1, 2, ()), ("eu", 1, 3, ("occupation_id",)),
        ("eu", 2, 1, None), ("eu", 2, 2, ()), ("eu", 2, 3, ()), ("us", 3, 1, None),
        ("eu", 4, 1, None), ("eu", 4, 1, ("occupation_id",)), ("eu", 5, 1, None), ("eu", 5, 2, ("occupation_id",)),
    ])


def test_profile_reports(spark, root):
    # User 2 holds its first version from the 2nd to the 5th and its third from the 4th on.
    assert rows(jobs.doubled_days(spark, root, AS_OF), "user_guid", "date", "rows") == Counter([("eu_2", day(4), 2), ("eu_2", day(5), 2)])
    assert rows(jobs.profile_snapshot(spark, root, "2020-01-08", AS_OF), "user_guid", "occupation_name") == Counter([
        ("eu_1", None), ("eu_2", "student"), ("eu_5", "student"),
    ])
    assert rows(jobs.profile_daily_summary(spark, root, AS_OF), "user_guid", "occupation_name", "first_day", "last_day", "days") == Counter([
        ("eu_1", "student", day(1), day(7), 7), ("eu_1", None, day(8), day(10), 3), ("eu_2", "student", day(2), day(10), 9),
        ("us_3", "student", day(9), day(10), 2), ("eu_5", "doctor t2", day(1), day(4), 4), ("eu_5", "student", day(5), day(10), 6),
    ])
    students = [1, 2, 2, 2, 3, 3, 3, 2, 2, 2]
    assert rows(jobs.profile_daily_counts(spark, root, AS_OF), "date", "region", "occupation_name", "users") == Counter(
        [(day(d), "eu", "student", n) for d, n in enumerate(students, 1)]
        + [(day(d), "eu", "doctor t2", 1) for d in range(1, 5)]
        + [(day(d), "eu", None, 1) for d in range(8, 11)]
        + [(day(d), "us", "student", 1) for d in (9, 10)]
    )


def test_inferred_career_reports(spark, root):
    # User 5 stated the second resident year on the 1st, which holds for all ten days.
    spells = jobs.occupation_spells(spark, root, AS_OF).where("user_guid = 'eu_5'")
    assert rows(spells, "occupation_name", "start_date", "end_date", "days") == Counter([("doctor t2", day(1), day(10), 10)])
    declared = ["doctor t2"] * 4 + ["student"] * 6
    assert rows(jobs.timeline_overrides(spark, root, AS_OF), "user_guid", "date", "declared_name", "inferred_name", "inferred_label") == Counter(
        ("eu_5", day(d), name, "doctor t2", "Resident year 2") for d, name in enumerate(declared, 1)
    )


def test_status_reports_agree_with_the_days(spark, root):
    """Spells, summary and counts, each from the set of (user, status, day)."""
    as_of = "2021-12-31"  # long enough for several statuses
    days = {(r["user_guid"], r["status"], r["date"]) for r in jobs.status_daily(spark, root, as_of).where("region in ('eu', 'us')").collect()}
    one = dt.timedelta(days=1)
    assert len({s for _, s, _ in days}) > 3

    def spells(region):
        own = {d for d in days if d[0].startswith(region)}
        firsts = sorted(d for d in own if (d[0], d[1], d[2] - one) not in own)
        out = []
        for user, status, first in firsts:
            last = first
            while (user, status, last + one) in own:
                last += one
            out.append((user, status, first, last, (last - first).days + 1))
        return Counter(out)

    assert rows(jobs.eu_status_spells(spark, root, as_of), "user_guid", "status", "start_date", "end_date", "days") == spells("eu")
    assert rows(jobs.us_status_spells(spark, root, as_of), "user_guid", "status", "start_date", "end_date", "days") == spells("us")

    held = {}
    for user, status, date in days:
        held.setdefault((user, status), []).append(date)
    assert rows(jobs.status_summary(spark, root, as_of), "user_guid", "status", "first_day", "last_day", "days") == Counter(
        (*key, min(own), max(own), len(own)) for key, own in held.items()
    )
    counts = Counter((date, status) for user, status, date in days if user.startswith("eu"))
    assert rows(jobs.eu_status_daily_counts(spark, root, as_of), "date", "status", "users") == Counter((*key, n) for key, n in counts.items())
    months = Counter((date, user[:2], status) for user, status, date in {(u, s, d.replace(day=1)) for u, s, d in days})
    assert rows(jobs.monthly_status_users_approx(spark, root, as_of), "month", "region", "status", "users") == Counter((*key, float(n)) for key, n in months.items())
