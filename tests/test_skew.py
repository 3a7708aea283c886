"""A user with very many versions is spread over several tasks."""

from pyspark.sql import functions as F

from tempora.operators.enrich import attach_dimension
from tempora.operators.sequence import chunked


def test_hot_user_spreads_over_partitions(spark):
    hot = spark.range(1, 20_001).select(F.lit("eu").alias("region"), F.lit(100042).cast("long").alias("user_id"), F.col("id").alias("version"))
    parts = chunked(hot, ["region", "user_id"], "version", chunk_size=1000, partitions=8)
    sizes = [n for n in parts.rdd.glom().map(len).collect() if n]
    assert len(sizes) >= 4
    assert max(sizes) <= 0.5 * 20_000


def test_rows_without_id_are_spread_over_the_tasks(spark):
    log = spark.range(4000).select(F.lit("eu").alias("region"), F.when(F.col("id") % 100 == 0, 1).cast("long").alias("occupation_id"), "id")
    dim = spark.createDataFrame([("eu", 1, "student")], "region string, id long, name string")
    kept = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = attach_dimension(log, dim, {"region": "region", "occupation_id": "id"}, {"name": "name"})
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert found.where("name = 'student'").count() == 40 and sum(sizes) == 4000
        assert max(sizes) < 4000 / 4
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
