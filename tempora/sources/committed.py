"""Tables that are replaced atomically.

A committed table at ``<path>`` keeps its data in write-once folders
``<path>/data/<run>/`` and a log of numbered commit files
``<path>/_commits/<n>.json``. A commit names, for each part of the table,
the folder that holds it, plus free-form metadata (such as the as-of day and
the load cut-off the data was built from). Readers use the highest complete
commit, so a run that stops before its commit leaves the previous table in
place, and a restarted run simply writes a new folder.

A table is whole (one part, ``*``), made of days (one part for each ``date``),
or bucketed: rows are hashed on a key into ``buckets`` parts. An update of
days or buckets writes only those it touches; the new commit names the old
folders of all others.

Old folders are not removed: data folders are immutable, so a reader never
sees a file vanish; retention is left to the storage's own lifecycle rules.
Paths go through Hadoop's FileSystem API. A commit is a rename to a name that
is free; where renames are not atomic, as on some object stores, a table must
have one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WHOLE = "*"
BUCKET = "_bucket"
_COMMIT = re.compile(r"^(\d{12})\.json$")
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass
class Commit:
    number: int
    parts: dict[str, str]
    meta: dict = field(default_factory=dict)
    schema: str | None = None


class CommittedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._io = jvm.org.apache.commons.io.IOUtils

    # --- commit log -----------------------------------------------------

    def _commit_dir(self):
        return self._Path(f"{self.path}/_commits")

    def latest(self) -> Commit | None:
        d = self._commit_dir()
        if not self._fs.exists(d):
            return None
        numbers = []
        for status in self._fs.listStatus(d):
            m = _COMMIT.match(status.getPath().getName())
            if m:
                numbers.append(int(m.group(1)))
        for n in sorted(numbers, reverse=True):
            try:
                stream = self._fs.open(self._Path(f"{self.path}/_commits/{n:012d}.json"))
                try:
                    body = json.loads(self._io.toString(stream, "UTF-8"))
                finally:
                    stream.close()
            except ValueError:  # cut off while it was written
                continue
            return Commit(n, body["parts"], body.get("meta", {}), body.get("schema"))
        return None

    def _write_commit(self, commit: Commit) -> None:
        body = json.dumps({"parts": commit.parts, "meta": commit.meta, "schema": commit.schema}, sort_keys=True)
        self._fs.mkdirs(self._commit_dir())
        tmp = self._Path(f"{self.path}/_commits/.pending-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        final = self._Path(f"{self.path}/_commits/{commit.number:012d}.json")
        if self._fs.exists(final) or not self._fs.rename(tmp, final):
            self._fs.delete(tmp, False)
            raise RuntimeError(f"another writer committed version {commit.number} of {self.path} first")

    # --- reading --------------------------------------------------------

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self, kind: str | None = None, schema: StructType | None = None) -> DataFrame:
        """The committed rows; for a bucketed table, those of one ``kind``."""
        commit = self.latest()
        if commit is None:
            raise FileNotFoundError(f"no committed table at {self.path}")
        if kind is None:
            stored = commit.schema
            folders = [f"{self.path}/{p}" for p in commit.parts.values()]
        else:
            stored = commit.meta.get("schemas", {}).get(kind)
            folders = [f"{self.path}/{p}" for k, p in sorted(commit.parts.items()) if k.split("/")[0] == kind]
        schema = schema or (StructType.fromJson(json.loads(stored)) if stored else None)
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if kind is None and WHOLE not in commit.parts:
            # Days from several runs: the run is a partition column of its own.
            return reader.option("basePath", f"{self.path}/data").parquet(*folders).drop("run")
        return reader.parquet(*folders)

    def columns(self) -> list[str]:
        """Names of the committed columns, without a look at the files."""
        commit = self.latest()
        return StructType.fromJson(json.loads(commit.schema)).names if commit and commit.schema else self.read().columns

    # --- writing --------------------------------------------------------

    def replace(self, df: DataFrame, partition_by: tuple[str, ...] = (), meta: dict | None = None, dealt: bool = False) -> Commit:
        """Write ``df`` as the whole new table and commit it. ``dealt`` says that
        each task of ``df`` has the rows of few parts already."""
        run = self._write(df, partition_by, dealt)
        prev = self.latest()
        commit = Commit((prev.number + 1) if prev else 1, {WHOLE: run}, meta or {}, df.schema.json())
        self._write_commit(commit)
        return commit

    def _write(self, df: DataFrame, partition_by: tuple[str, ...], dealt: bool = False) -> str:
        run = f"data/run=r{uuid.uuid4().hex}"
        writer = df.hint("rebalance", *partition_by) if partition_by and not dealt else df
        w = writer.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        if not dealt:
            w.parquet(f"{self.path}/{run}")
            return run
        # A task with a month of days keeps a file open for each, which spares
        # it a sort. Ids in order take little room as differences.
        before = self.spark.conf.get(OPEN_FILES)
        self.spark.conf.set(OPEN_FILES, "31")
        try:
            w.option("parquet.writer.version", "v2").option("compression", "zstd").parquet(f"{self.path}/{run}")
        finally:
            self.spark.conf.set(OPEN_FILES, before)
        return run

    def _days(self, run: str) -> dict[str, str]:
        names = [s.getPath().getName() for s in self._fs.listStatus(self._Path(f"{self.path}/{run}"))]
        return {n.removeprefix("date="): f"{run}/{n}" for n in names if n.startswith("date=")}

    def replace_days(self, df: DataFrame, days: Collection[dt.date], after: dt.date, meta: dict | None = None) -> Commit:
        """In a table partitioned by ``date``, replace the rows of ``days`` and
        of every day later than ``after`` by the rows of ``df``, which has no
        others and few days in each task. All other days stay where they are."""
        prev = self.latest()
        if prev is None:
            raise FileNotFoundError(f"no committed table at {self.path}")
        parts = self._days(prev.parts[WHOLE]) if WHOLE in prev.parts else prev.parts
        gone = {d.isoformat() for d in days}
        kept = {d: folder for d, folder in parts.items() if d not in gone and d <= after.isoformat()}
        written = self._days(self._write(df, ("date",), dealt=True))
        commit = Commit(prev.number + 1, kept | written, meta or {}, df.schema.json())
        self._write_commit(commit)
        return commit

    def replace_buckets(self, frames: dict[str, DataFrame], touched: list[int], meta: dict | None = None, added: Collection[str] = ()) -> Commit:
        """Replace the rows of the ``touched`` buckets of each kind with the
        rows of ``frames[kind]`` (which carry a ``_bucket`` column); every
        other bucket stays as it was. Kinds in ``added`` keep their rows and
        get those of the frame besides. All kinds commit together."""
        prev = self.latest()
        run = f"data/{uuid.uuid4().hex}"
        parts = dict(prev.parts) if prev else {}
        schemas = dict(prev.meta.get("schemas", {})) if prev else {}
        for kind, df in frames.items():
            target = f"{self.path}/{run}/{kind}"
            df.repartition(BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(target)
            if kind not in added:
                parts = {k: folder for k, folder in parts.items() if not _of_buckets(k, kind, touched)}
            for b in touched:
                if self._fs.exists(self._Path(f"{target}/{BUCKET}={b}")):
                    piece = f"/{run.removeprefix('data/')}" if kind in added else ""
                    parts[f"{kind}/{b}{piece}"] = f"{run}/{kind}/{BUCKET}={b}"
            schemas[kind] = StructType([f for f in df.schema.fields if f.name != BUCKET]).json()
        commit = Commit((prev.number + 1) if prev else 1, parts, {**(meta or {}), "schemas": schemas})
        self._write_commit(commit)
        return commit

    def bucket_folders(self, kind: str, buckets: list[int]) -> list[str]:
        commit = self.latest()
        if commit is None:
            return []
        return [f"{self.path}/{folder}" for k, folder in commit.parts.items() if _of_buckets(k, kind, buckets)]


def _of_buckets(part: str, kind: str, buckets: Collection[int]) -> bool:
    """Whether a part, named ``kind/bucket`` or ``kind/bucket/piece``, is of
    one of the buckets."""
    name, bucket, *_ = part.split("/")
    return name == kind and int(bucket) in buckets


def bucket_of(keys: list[str], buckets: int):
    """Bucket column of a row: a stable hash of the key columns."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
