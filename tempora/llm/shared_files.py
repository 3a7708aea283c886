"""Intermediate tables in the folder that all executors share.

An expensive or repeatedly used result is written once and read back. The
written files cut the lineage and survive the loss of executors. They stay in
the session's checkpoint folder, whose owner decides how long to keep them.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``; where none is set, a new temporary folder on a
    single machine and an error on a cluster, whose machines could not share it."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tempora-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def settled(df: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once, written to the shared folder and read back."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
