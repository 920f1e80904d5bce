"""Latency percentiles over days, from one small summary for each source and day.

A summary is a KLL sketch of a day's latencies.  Sketches merge without losing
accuracy, so the percentiles of any range of days come from the summaries alone.
They lie in a folder for each day, and an update writes only the days with new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions import epoch_date, fold, on_days
from logweir.operators.reports import PERCENTILES, with_latencies

# Ranks are off by about 0.25 % of the rows.  Up to this many values are kept as they are.
SKETCH_SIZE = 2000
SUMMARY_SCHEMA = "source_key string, source string, events long, latencies binary, stored_date date"
_GRID = 1000


def daily_latencies(logs: DataFrame) -> DataFrame:
    """One row per source group and UTC day of insert, with a sketch of end-to-end ms."""
    return (with_latencies(logs).groupBy(fold("source").alias("source_key"), epoch_date("created_at").alias("stored_date"))
            .agg(F.min("source").alias("source"), F.count(F.lit(1)).alias("events"),
                 F.kll_sketch_agg_bigint("e2e_ms", F.lit(SKETCH_SIZE)).alias("latencies")))


def write_days(logs: DataFrame, path: str) -> None:
    """Summarise ``logs``, which hold whole days, and replace the summaries of those days."""
    (daily_latencies(logs).repartition("stored_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("stored_date").parquet(path))


def update_days(stored: DataFrame, added: DataFrame, path: str) -> None:
    """Bring the summaries up to date after ``added`` rows joined the ``stored`` table,
    of which only the days with added rows are read."""
    write_days(stored.where(on_days("created_at", added)), path)


def rolling_percentiles(spark: SparkSession, path: str, days: int = 7) -> DataFrame:
    """Per source group and day with rows: events and P50, P95 and P99 of end-to-end ms of
    that day and the ``days - 1`` before it."""
    kept = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    covering = kept.withColumn("stored_date", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(days - 1)), lambda n: F.date_add("stored_date", n))))
    merged = (covering.join(kept.select("source_key", "stored_date"), ["source_key", "stored_date"], "left_semi")
              .groupBy("source_key", "stored_date")
              .agg(F.min("source").alias("source"), F.sum("events").alias("events"),
                   F.kll_merge_agg_bigint("latencies").alias("latencies")))
    # Sketches take constant ranks only.  A fine grid of them holds one for each row of a
    # small group, and one near enough for a large group.
    grid = F.kll_sketch_get_quantile_bigint("latencies", F.lit([(i + 0.5) / _GRID for i in range(_GRID)]))

    def at(p: float):
        rank = F.round(F.lit(p) * (F.col("events") - 1))
        return F.col("grid")[F.floor(_GRID * (rank + 0.5) / F.col("events")).cast("int")]

    return merged.withColumn("grid", grid).select(
        "source", "stored_date", "events", *(at(p).alias(f"p{round(100 * p)}_ms") for p in PERCENTILES))
