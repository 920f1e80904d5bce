"""Past alerts on the pipeline's health: slow stores, failing requests, full partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.operators.delivery import HOT_UTILISATION_PCT, partition_seconds, utilisation_pct
from logweir.operators.reports import with_latencies

MAX_LATENCY_MS = 2000.0
MAX_ERROR_PCT = 1.0


def _per_minute(rows: DataFrame, clock: str, rule: str, value, limit: float) -> DataFrame:
    return (rows.groupBy(F.date_trunc("minute", clock).alias("minute")).agg(value.alias("value"))
            .where(F.col("value") > limit).select(F.lit(rule).alias("rule"), "minute", "value"))


def alert_history(logs: DataFrame, samples: DataFrame, env: DataFrame) -> DataFrame:
    """One row per alert: an unbroken sequence of minutes in which a rule's value is
    above its limit.  Minutes without data end an alert.

    ``latency``      mean time from event to store, by insert time
    ``errors``       share of client requests that failed, by send time
    ``utilisation``  the fullest partition in the fullest second, by enqueue time
    """
    failed = F.lit(100.0) * F.count_if(~F.col("ok")) / F.count(F.lit(1))
    load = partition_seconds(env).withColumn("_util", utilisation_pct("_e", "_b"))
    above = (_per_minute(with_latencies(logs), "created_at", "latency", F.avg("e2e_ms"), MAX_LATENCY_MS)
             .unionByName(_per_minute(samples, "started_at", "errors", failed, MAX_ERROR_PCT))
             .unionByName(_per_minute(load, "_s", "utilisation", F.max("_util"), HOT_UTILISATION_PCT)))
    # At most one row per rule and minute is left.  Within an alert, minutes and
    # their ranks rise together.
    minute_no = F.call_function("div", F.unix_seconds("minute"), F.lit(60))
    rank = F.row_number().over(Window.partitionBy("rule").orderBy("minute"))
    return (above.withColumn("_alert", minute_no - rank).groupBy("rule", "_alert")
            .agg(F.min("minute").alias("started_at"),
                 (F.max("minute") + F.expr("INTERVAL 1 MINUTE")).alias("ended_at"),
                 F.count(F.lit(1)).alias("minutes"), F.max("value").alias("worst"))
            .drop("_alert"))
