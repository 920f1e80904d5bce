"""Helpers shared by the plans: table access and data-derived parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.session import prepare_session
from logweir.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, name)


def landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table whose JSON is parsed.  The session setting ``logweir.parse.partitions``
    deals its rows over that many tasks, for input in fewer row groups than there
    are cores.  By default, rows are parsed where they are read."""
    rows = table(spark, base_dir, name)
    partitions = spark.conf.get("logweir.parse.partitions", None)
    return rows.repartition(int(partitions)) if partitions else rows


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]


def latest_run_end(spark: SparkSession, base_dir: str):
    """End of the most recent planned run (start + planned seconds)."""
    runs = table(spark, base_dir, "runs")
    return scalar(runs.orderBy(F.col("started_at").desc(), F.col("run_id")).select(
        F.timestamp_micros(F.unix_micros("started_at")
                           + F.col("planned_seconds").cast("long") * F.lit(1_000_000))
        .alias("end")).limit(1))


def latest_generator_run(spark: SparkSession, base_dir: str) -> str | None:
    """Id of the most recent run of the built-in load generator."""
    runs = table(spark, base_dir, "runs")
    return scalar(runs.where(F.col("kind") == "generator")
                  .orderBy(F.col("started_at").desc(), F.col("run_id"))
                  .select("run_id").limit(1))


def latest_event_time(spark: SparkSession, base_dir: str):
    return scalar(table(spark, base_dir, "event_logs").agg(F.max("event_time")))


def latest_enqueue_time(spark: SparkSession, base_dir: str):
    return scalar(table(spark, base_dir, "envelopes").agg(F.max("enqueued_at")))
