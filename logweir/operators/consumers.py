"""How the consumer instances keep up, from their processing attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions import int_div, millis_between


def finishing_attempts(deliveries: DataFrame) -> DataFrame:
    """Per delivery batch: the attempt that finished first, and all attempts."""
    ended = F.when(F.col("finished_at").isNotNull(),
                   F.struct("finished_at", "attempt_id", "consumer_id", "started_at"))
    return (deliveries.groupBy("batch_id").agg(F.min(ended).alias("_a"), F.count(F.lit(1)).alias("attempts"))
            .select("batch_id", "attempts", "_a.finished_at", "_a.consumer_id", "_a.started_at"))


def consumer_scaling(envelopes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per minute in which batches finished: active consumers, events and log lag."""
    batches = envelopes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("enqueued_at").alias("timed"),
        F.sum(F.unix_millis("enqueued_at")).alias("sum_ms"), F.min("enqueued_at").alias("oldest"))
    ended = finishing_attempts(deliveries).where(F.col("finished_at").isNotNull())
    lag = F.col("timed") * F.unix_millis("finished_at") - F.col("sum_ms")
    return (batches.join(ended, "batch_id")
            .groupBy(F.date_trunc("minute", "finished_at").alias("minute")).agg(
                F.count(F.lit(1)).alias("batches"), F.count_distinct("consumer_id").alias("active_consumers"),
                F.sum("n").alias("events"), F.sum(lag).alias("_lag"), F.sum("timed").alias("_timed"),
                F.max(millis_between("oldest", "finished_at")).alias("max_lag_ms"))
            .select("minute", "batches", "active_consumers", "events",
                    (F.col("events") / F.col("active_consumers")).alias("events_per_consumer"),
                    int_div("_lag", "_timed").alias("avg_lag_ms"), "max_lag_ms"))


def ingest_throughput_report(metrics: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery batch of ``metrics`` (see ``store.batch_metrics``): its attempts,
    duration and rates, with the overall rate of the consumer that finished it."""
    rows = metrics.join(finishing_attempts(deliveries), "batch_id", "left").withColumn(
        "duration_ms", millis_between("started_at", "finished_at"))

    def rate(count, duration):
        return F.when(duration > 0, count * F.lit(1000.0) / duration)

    consumers = (rows.where(F.col("consumer_id").isNotNull()).groupBy("consumer_id")
                 .agg(F.sum("persisted").alias("p"), F.sum("duration_ms").alias("d"))
                 .select("consumer_id", rate(F.col("p"), F.col("d")).alias("consumer_per_sec")))
    return rows.join(consumers, "consumer_id", "left").select(
        "batch_id", "consumer_id", "started_at", F.coalesce("attempts", F.lit(0)).alias("attempts"),
        "received", "persisted", "duplicates", "poison", "duration_ms",
        rate(F.col("received"), F.col("duration_ms")).alias("received_per_sec"),
        rate(F.col("persisted"), F.col("duration_ms")).alias("persisted_per_sec"), "consumer_per_sec")
