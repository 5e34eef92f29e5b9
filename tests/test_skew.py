"""A sender holding a third of all strikes is spread over many tasks, not gathered in one."""

import datetime as dt

import pyspark.sql.functions as F

from staffwatch.operators import strikes

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_hot_sender_strikes_are_numbered_across_tasks(spark):
    n, hot = 60_000, 5000424242  # made-up traffic: one account sends a third of it
    rows = spark.range(n).select(
        F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"),
        F.when(F.col("id") % 3 == 0, F.lit(hot)).otherwise(F.col("id") % 997 + 1).alias("emp_id"),
        F.timestamp_seconds(F.lit(int(START.timestamp())) + F.col("id") * 60).alias("strike_time"))
    saved = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = strikes.number_strikes(rows).withColumn("task", F.spark_partition_id())
        per_task = numbered.where(F.col("emp_id") == hot).groupBy("task").count().collect()
        hot_rows = sum(r["count"] for r in per_task)
        assert hot_rows == n // 3
        assert len(per_task) >= 4
        assert max(r["count"] for r in per_task) < hot_rows / 2
        nos = numbered.where(F.col("emp_id") == hot).agg(
            F.min("strike_no"), F.max("strike_no"), F.countDistinct("strike_no")).first()
        assert tuple(nos) == (1, n // 3, n // 3)
        monthly = strikes.monthly_counts(rows, START + dt.timedelta(days=60)).where(
            F.col("emp_id") == hot).first()
        assert monthly.status == "INACTIVE"
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", saved)
