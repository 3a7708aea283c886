"""Keep derived history tables current from the change log read as a stream.

The change log arrives in load order, with late rows: a row can belong
before versions that are already stored. Both jobs therefore keep, inside
the output table, the change log read so far, bucketed by user, and on each
micro-batch:

1. find the buckets the batch touches (at most ``buckets`` values reach the
   driver);
2. union the stored log of those buckets with the batch;
3. recompute the derived rows of those buckets from their whole log, with
   the same batch code as the one-off jobs;
4. commit the batch, added to the log, and the derived buckets together,
   recording the batch id. A log in many pieces is written anew in one.

A batch replayed after a restart finds its id already committed and is
skipped, so a stop at any point loses and doubles nothing. The final table
equals the batch job over all rows read, whatever the arrival order.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempora.functions.columns import as_date
from tempora.plans import profile, status
from tempora.sources.committed import BUCKET, CommittedTable, bucket_of
from tempora.sources.schemas import PROFILE_HISTORY

KEYS = ["region", "user_id"]
LOG = "log"
OUT = "out"
DEFAULT_BUCKETS = 64
# Pieces in which the log of a bucket is left.
LOG_PIECES = 16


def _upsert(
    spark: SparkSession,
    table_path: str,
    buckets: int,
    log_columns: list[str],
    derive: Callable[[DataFrame], DataFrame],
    stream_id: Callable[[], str],
) -> Callable[[DataFrame, int], None]:
    """``buckets`` is for a new table; a stored one keeps its own number."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        table = CommittedTable(spark, table_path)
        prev = table.latest()
        own = {"stream": stream_id(), "buckets": buckets}
        if prev is not None:
            if prev.meta.get("stream") != own["stream"]:
                raise ValueError(f"{table_path} is kept by another stream: continue from its checkpoint or name a new table")
            if prev.meta["batch_id"] >= batch_id:
                return
            own["buckets"] = prev.meta["buckets"]
        _apply(spark, table, batch.select(*log_columns), {**own, "batch_id": batch_id}, derive)

    return apply


def _apply(spark: SparkSession, table: CommittedTable, batch: DataFrame, meta: dict, derive: Callable[[DataFrame], DataFrame]) -> None:
    buckets = meta["buckets"]
    rows = batch.withColumn(BUCKET, bucket_of(KEYS, buckets))
    touched = sorted(r[0] for r in rows.select(BUCKET).distinct().collect())
    if not touched:
        table.replace_buckets({}, [], meta)
        return
    stored = table.bucket_folders(LOG, touched)
    log = rows
    if stored:
        old = spark.read.schema(rows.drop(BUCKET).schema).parquet(*stored)
        log = old.withColumn(BUCKET, bucket_of(KEYS, buckets)).unionByName(rows)
    scattered = len(stored) >= LOG_PIECES * len(touched)
    derived = derive(log.drop(BUCKET)).withColumn(BUCKET, bucket_of(KEYS, buckets))
    table.replace_buckets({LOG: log if scattered else rows, OUT: derived}, touched, meta, added=() if scattered else (LOG,))


def _id_of(spark: SparkSession, checkpoint: str) -> Callable[[], str]:
    """The id that Spark gave the stream with this checkpoint, from the file
    in which it keeps the id over restarts."""
    return lambda: json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def _start(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    apply: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None,
    available_now: bool,
) -> StreamingQuery:
    reader = spark.readStream.schema(PROFILE_HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_profile_intervals(
    spark: SparkSession,
    source: str,
    user_accounts: DataFrame,
    table_path: str,
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the profile intervals of known users at ``table_path``. Open
    versions are stored without an end; ``read_intervals`` gives them one."""
    columns = [f.name for f in PROFILE_HISTORY.fields]

    def derive(log: DataFrame) -> DataFrame:
        return profile.open_intervals(log, user_accounts)

    apply = _upsert(spark, table_path, buckets, columns, derive, _id_of(spark, checkpoint))
    return _start(spark, source, checkpoint, apply, max_files_per_trigger, available_now)


def stream_status_changes(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the real study-status changes at ``table_path``; a late row
    can turn a stored change into a no-op or a dropped row into a change."""
    apply = _upsert(spark, table_path, buckets, list(status.STATUS_COLUMNS), status.status_changes, _id_of(spark, checkpoint))
    return _start(spark, source, checkpoint, apply, max_files_per_trigger, available_now)


def read_output(spark: SparkSession, table_path: str) -> DataFrame:
    """Current rows of a stream-maintained table."""
    return CommittedTable(spark, table_path).read(OUT)


def read_intervals(spark: SparkSession, table_path: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Current intervals of a stream-maintained table; open versions end on
    ``as_of``, by default today."""
    return read_output(spark, table_path).withColumn("end_date", F.coalesce("end_date", as_date(as_of)))


__all__ = ["stream_profile_intervals", "stream_status_changes", "read_output", "read_intervals"]
