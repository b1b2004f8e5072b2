"""Work on a topic is shared by all tasks, whatever its files and partitions, and short tables stay in few files."""

from __future__ import annotations

from pyspark.sql import functions as F

from shiftlens.operators.ranking import number_rows
from shiftlens.plans import stream


def _messages(spark, first, last):
    return spark.range(first, last).select(F.lit("t").alias("topic"), F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"))


def test_short_tables_are_numbered_in_few_files(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        rows = number_rows(spark.range(3000).withColumn("v", -F.col("id")), ["v"])
        assert len(rows.inputFiles()) < 30
        assert rows.where("seq <> 3000 - id").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_messages_are_dealt_out_before_they_are_decoded(spark, sf0001):
    plan = stream.decoded(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate") < plan.index("RepartitionByExpression")
