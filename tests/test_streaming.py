"""Micro-batch upserts: late rows, replays after a restart."""

import pytest

from tempora.plans import profile, status
from tempora.sources.schemas import PROFILE_HISTORY
from tempora.streaming import read_intervals, read_output, stream_profile_intervals, stream_status_changes
from tempora.streaming.upserts import _upsert
from tests import builders as b

AS_OF = "2020-01-31"


def rows(spark, versions):
    return b.history(
        spark,
        [{"region": "eu", "user_id": u, "version": v, "created_at": "2020-01-01", "updated_at": f"2020-01-{d:02d}", "exam_id": e}
         for u, v, d, e in versions],
    )


def as_text(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_late_row_and_replay(spark, tmp_path):
    accounts = b.accounts(spark, [("eu", 1), ("eu", 2)])
    cols = [f.name for f in PROFILE_HISTORY.fields]
    apply = _upsert(spark, str(tmp_path / "t"), 4, cols, lambda log: profile.profile_intervals(log, accounts, AS_OF), lambda: "one")
    first = rows(spark, [(1, 1, 1, 1), (1, 3, 20, 1), (2, 1, 5, 1)])
    late = rows(spark, [(1, 2, 10, 1)])  # version 2 arrives after version 3
    apply(first, 0)
    apply(late, 1)
    apply(late, 1)  # replayed after a restart: already committed
    got = read_output(spark, str(tmp_path / "t"))
    want = profile.profile_intervals(first.unionByName(late), accounts, AS_OF)
    assert as_text(got.select(*want.columns)) == as_text(want)
    ends = {r["version"]: str(r["end_date"]) for r in got.where("user_id = 1").collect()}
    assert ends == {1: "2020-01-09", 2: "2020-01-19", 3: AS_OF}


def test_late_row_turns_change_into_no_op(spark, tmp_path):
    apply = _upsert(spark, str(tmp_path / "s"), 4, list(status.STATUS_COLUMNS), status.status_changes, lambda: "one")
    apply(rows(spark, [(1, 1, 1, 1), (1, 3, 20, 2)]), 0)
    assert sorted(r[0] for r in read_output(spark, str(tmp_path / "s")).select("version").collect()) == [1, 3]
    apply(rows(spark, [(1, 2, 10, 2)]), 1)
    assert sorted(r[0] for r in read_output(spark, str(tmp_path / "s")).select("version").collect()) == [1, 2]


def test_stream_stops_and_restarts(spark, tmp_path):
    """Another number of buckets and a later day after the restart."""
    accounts = b.accounts(spark, [("eu", u) for u in range(9)])
    source, table, checkpoint = (str(tmp_path / n) for n in ("log", "table", "checkpoint"))
    first = rows(spark, [(u, 1, 1, 1) for u in range(9)])
    first.write.parquet(f"{source}/a")
    stream_profile_intervals(spark, f"{source}/*", accounts, table, checkpoint, buckets=4).awaitTermination()
    more = rows(spark, [(3, 2, 10, 1)])
    more.write.parquet(f"{source}/b")
    stream_profile_intervals(spark, f"{source}/*", accounts, table, checkpoint, buckets=7).awaitTermination()
    for day in (AS_OF, "2020-03-31"):
        want = profile.profile_intervals(first.unionByName(more), accounts, day)
        assert as_text(read_intervals(spark, table, day).select(*want.columns)) == as_text(want)


def test_new_checkpoint_on_an_existing_table_is_refused(spark, tmp_path):
    source, table = str(tmp_path / "log"), str(tmp_path / "table")
    rows(spark, [(1, 1, 1, 1)]).write.parquet(f"{source}/a")
    stream_status_changes(spark, f"{source}/*", table, str(tmp_path / "one")).awaitTermination()
    with pytest.raises(Exception, match="another stream"):
        stream_status_changes(spark, f"{source}/*", table, str(tmp_path / "two")).awaitTermination()
    assert read_output(spark, table).count() == 1
