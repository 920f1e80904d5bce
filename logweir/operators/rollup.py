"""A daily summary of the stored table that ingest runs keep current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions import epoch_date, fold, on_days

SUMMARY_SCHEMA = ("event_date date, source string, level string, rows long, partition_keys long, "
                  "first_stored timestamp, last_stored timestamp")


def daily_summary(rows: DataFrame) -> DataFrame:
    """Stored rows per day of the event, source and level.  Sources and levels that
    compare equal share a group, labelled by its least spelling."""
    # Counted by exact spelling first: few groups are left to be sorted for their least spelling.
    exact = (rows.groupBy(epoch_date("event_time").alias("event_date"), "source", "level", "partition_key")
             .agg(F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first"), F.max("created_at").alias("last")))
    return (exact.groupBy("event_date", fold("source"), fold("level"))
            .agg(F.min("source").alias("source"), F.min("level").alias("level"),
                 F.sum("n").alias("rows"), F.count_distinct("partition_key").alias("partition_keys"),
                 F.min("first").alias("first_stored"), F.max("last").alias("last_stored"))
            .select("event_date", "source", "level", "rows", "partition_keys", "first_stored", "last_stored"))


def write_summary(rows: DataFrame, path: str) -> None:
    """Summarise the stored ``rows`` as a table with a folder for each day."""
    daily_summary(rows).write.partitionBy("event_date").parquet(path)


def update_summary(stored: DataFrame, added: DataFrame, path: str) -> None:
    """Bring the summary up to date after ``added`` rows joined the ``stored`` table.

    Only days with added rows are summarised anew and replaced.  Late events change
    their own, older day.
    """
    changed = stored.where(on_days("event_time", added))
    (daily_summary(changed).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(path))


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    columns = ("event_date", "source", "level", "rows", "partition_keys", "first_stored", "last_stored")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).select(*columns)
