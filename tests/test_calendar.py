"""The period arithmetic matches a generated calendar on every day."""

import datetime as dt

from pyspark.sql import functions as F

from tempora.functions.calendar import DEFAULT_CALENDAR
from tempora.functions.columns import today, utc_date
from tempora.plans import profile
from tests import builders as b


def brute_force(day: dt.date):
    starts = []
    y, m = 2000, 4
    for _ in range(62):
        starts.append(dt.date(y, m, 20))
        m += 6
        if m > 12:
            y, m = y + 1, m - 12
    for k in range(61):
        end = starts[k + 1] - dt.timedelta(days=1)
        if starts[k] <= day < end:
            return k + 1
    return None


def test_period_of_every_day(spark):
    days = spark.range(0, (dt.date(2031, 12, 31) - dt.date(1999, 1, 1)).days).select(
        F.date_add(F.lit(dt.date(1999, 1, 1)), F.col("id").cast("int")).alias("d")
    )
    got = days.select("d", DEFAULT_CALENDAR.period_of("d").alias("k")).collect()
    wrong = [(r["d"], r["k"]) for r in got if brute_force(r["d"]) != r["k"]]
    assert not wrong, wrong[:5]


def test_frame_has_62_periods(spark):
    rows = DEFAULT_CALENDAR.frame(spark).orderBy("period").collect()
    assert len(rows) == 62
    assert rows[0]["period_start"] == dt.date(2000, 4, 20)
    assert rows[60]["period_end"] == dt.date(2030, 10, 19)
    assert rows[61]["period_end"] is None


def test_utc_date_at_the_edges(spark):
    texts = ["9999-12-31 23:59:59.999999", "1969-12-31 23:59:59.999999", "1970-01-01 00:00:00", "1960-02-29 12:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(utc_date(F.col("t").cast("timestamp")).cast("string"))
    assert [r[0] for r in df.collect()] == [t[:10] for t in texts]


def test_open_versions_reach_today(spark):
    log = b.history(spark, [{"region": "eu", "user_id": 1, "version": 1, "created_at": "2020-01-01", "updated_at": "2020-01-01"}])
    before = today()
    end = profile.profile_intervals(log, b.accounts(spark, [("eu", 1)]), None).first()["end_date"]
    assert before <= end <= today()
