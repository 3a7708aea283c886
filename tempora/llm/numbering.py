"""Row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 200_000


def numbered(df: DataFrame, keys: Sequence[str], by: Sequence[str], into: str = "rank") -> DataFrame:
    """``df`` with ``into``: 0, 1, 2, ... within each combination of the
    (non-null) ``keys``, in an order that depends on the columns ``by`` only.

    The rows of a group are dealt to hash buckets, which are numbered each on
    its own and then moved behind the buckets before them, so no task gets a
    whole large group. ``df`` is read three times and should be a stored table.
    """
    buckets = df.count() // ROWS_PER_BUCKET + 1
    spread = df.withColumn("_bucket", F.pmod(F.xxhash64(*by), F.lit(buckets)))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spread.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    bases = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(F.xxhash64(*by, F.lit("order")), *by)
    ranked = spread.withColumn(into, F.row_number().over(within) - 1).join(bases, [*keys, "_bucket"])
    return ranked.withColumn(into, F.col(into) + F.col("_base")).drop("_bucket", "_base")
