"""Audits of the delivered log: poison, redelivery, reconciliation, lag, load.

All of them are per log partition, built from partial aggregations so a hot
partition key or a heavily redelivered batch is combined on each task before
any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import as_datetime
from logweir.functions import epoch_date, fold, is_blank, micros_floor, millis_between, \
    truncated_mean

# Capacity of one log partition.
PARTITION_EVENTS_PER_SEC = 1000
PARTITION_BYTES_PER_SEC = 1_000_000
HOT_UTILISATION_PCT = 80.0
# Sizing headroom: 20% above the peak.
HEADROOM_NUM, HEADROOM_DEN = 6, 5


def poison_summary(classified: DataFrame) -> DataFrame:
    """Poison rows per (partition, reason) and their share of the partition's rows."""
    grouped = classified.groupBy("partition_id", "poison_reason").agg(
        F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("partition_id"))
    return (grouped.withColumn("share_pct", F.lit(100.0) * F.col("rows") / total)
            .where(F.col("poison_reason").isNotNull())
            .select("partition_id", "poison_reason", "rows", "share_pct"))


def delivery_reconciliation(classified: DataFrame, stored: DataFrame) -> DataFrame:
    """Per partition: distinct delivered keys, how many reached the store, how
    many are missing.  Keys fold case and trailing spaces."""
    partitions = classified.select("partition_id").distinct()
    delivered = (classified.where(F.col("poison_reason").isNull())
                 .select("partition_id", fold("event_key").alias("_k")).distinct())
    stored_keys = (stored.select(fold("event_key").alias("_k"))
                   .where(F.col("_k").isNotNull()).distinct()
                   .withColumn("_stored", F.lit(True)))
    counts = (delivered.join(stored_keys, "_k", "left")
              .groupBy("partition_id")
              .agg(F.count(F.lit(1)).alias("delivered_keys"),
                   F.count_if(F.col("_stored").isNotNull()).alias("stored_keys")))
    return (partitions.join(counts, "partition_id", "left")
            .select("partition_id",
                    F.coalesce("delivered_keys", F.lit(0)).alias("delivered_keys"),
                    F.coalesce("stored_keys", F.lit(0)).alias("stored_keys"))
            .withColumn("missing_keys", F.col("delivered_keys") - F.col("stored_keys")))


def partition_lag(classified: DataFrame, stored: DataFrame) -> DataFrame:
    """Per partition: stored rows reached by its delivered keys and their
    log-to-store lag (integer mean and maximum, ms)."""
    delivered = (classified.where(F.col("poison_reason").isNull())
                 .select("partition_id", fold("event_key").alias("_k")).distinct())
    rows = (stored.select("row_id", fold("event_key").alias("_k"),
                          millis_between("enqueued_at", "created_at").alias("_lag"))
            .where(F.col("_k").isNotNull()))
    pairs = delivered.join(rows, "_k").select("partition_id", "row_id", "_lag").distinct()
    return pairs.groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        truncated_mean("_lag").alias("avg_lag_ms"),
        F.max("_lag").alias("max_lag_ms"))


def redelivery_audit(env: DataFrame) -> DataFrame:
    """Per partition: rows delivered, distinct messages, messages delivered in
    more than one batch, exact repeat rows, and bodies retried under more than
    one sequence number."""
    # Bodies are compared by digest, so that only short rows are shuffled.
    short = env.withColumns({"_blank": is_blank("body"), "body": F.sha2("body", 256)})
    whole = short.groupBy(*short.columns).agg(F.count(F.lit(1)).alias("_n"))
    rows = whole.groupBy("partition_id").agg(
        F.sum("_n").alias("delivered_rows"), F.count(F.lit(1)).alias("_distinct_rows"))
    per_message = (whole.select("partition_id", "sequence_number", "batch_id").distinct()
                   .groupBy("partition_id", "sequence_number")
                   .agg(F.count(F.lit(1)).alias("_batches")))
    messages = per_message.groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_batches") > 1).alias("redelivered_messages"))
    retried = (whole.where(~F.col("_blank"))
               .select("partition_id", "body", "sequence_number").distinct()
               .groupBy("partition_id", "body").agg(F.count(F.lit(1)).alias("_seqs"))
               .groupBy("partition_id")
               .agg(F.count_if(F.col("_seqs") > 1).alias("retried_bodies")))
    return (rows.join(messages, "partition_id", "left")
            .join(retried, "partition_id", "left")
            .select("partition_id", "delivered_rows",
                    F.coalesce("messages", F.lit(0)).alias("messages"),
                    F.coalesce("redelivered_messages", F.lit(0)).alias("redelivered_messages"),
                    (F.col("delivered_rows") - F.col("_distinct_rows")).alias("exact_repeat_rows"),
                    F.coalesce("retried_bodies", F.lit(0)).alias("retried_bodies")))


def _ceil_div(a, b: int):
    return F.call_function("div", a + F.lit(b - 1), F.lit(b))


def partition_seconds(env: DataFrame) -> DataFrame:
    """Events ``_e`` and bytes ``_b`` per partition and whole second ``_s`` of enqueue
    time.  A message counts once, at its first delivery, however often it came."""
    messages = env.groupBy("partition_id", "sequence_number").agg(
        F.min(F.struct("enqueued_at", F.octet_length("body").alias("bytes"))).alias("_m"))
    return (messages.select("partition_id", micros_floor("_m.enqueued_at", 1).alias("_s"),
                            F.col("_m.bytes").alias("bytes"))
            .groupBy("partition_id", "_s")
            .agg(F.count(F.lit(1)).alias("_e"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("_b")))


def utilisation_pct(events: str, size: str):
    """Load of a partition in one second, in percent of its capacity."""
    return F.lit(100.0) * F.greatest(F.col(events) / F.lit(float(PARTITION_EVENTS_PER_SEC)),
                                     F.col(size) / F.lit(float(PARTITION_BYTES_PER_SEC)))


def partition_load(env: DataFrame) -> DataFrame:
    """Per partition: peak events/s and bytes/s against partition capacity,
    utilisation, hot flag, and the partitions needed with 20% headroom."""
    per_second = partition_seconds(env)
    per_partition = per_second.groupBy("partition_id").agg(
        F.max("_e").alias("peak_events_per_sec"), F.max("_b").alias("peak_bytes_per_sec"))
    overall = (per_second.groupBy("_s").agg(F.sum("_e").alias("_e"), F.sum("_b").alias("_b"))
               .agg(F.max("_e").alias("_pe"), F.max("_b").alias("_pb")))
    needed = overall.select(
        F.greatest(_ceil_div(F.col("_pe") * HEADROOM_NUM, HEADROOM_DEN * PARTITION_EVENTS_PER_SEC),
                   _ceil_div(F.col("_pb") * HEADROOM_NUM, HEADROOM_DEN * PARTITION_BYTES_PER_SEC))
        .cast("int").alias("partitions_needed"), F.lit(1).alias("_one"))
    util = utilisation_pct("peak_events_per_sec", "peak_bytes_per_sec")
    return (per_partition.withColumn("_one", F.lit(1))
            .join(F.broadcast(needed), "_one", "left")
            .select("partition_id", "peak_events_per_sec", "peak_bytes_per_sec",
                    util.alias("utilisation_pct"),
                    (util > F.lit(HOT_UTILISATION_PCT)).alias("hot"), "partitions_needed"))


def fallback_key_collisions(classified: DataFrame) -> DataFrame:
    """Messages without an id whose key, made of their log position, also occurs in
    another partition.  The store keeps one of them (``kept``) and drops the rest
    as duplicates; ``full_key`` names the partition too and is never shared."""
    messages = (classified.where(F.col("poison_reason").isNull() & ~F.col("has_id"))
                .groupBy(fold("event_key").alias("_k"), "partition_id", "sequence_number")
                .agg(F.min("event_key").alias("event_key"), F.min("enqueued_at").alias("_t")))
    order = F.struct("_t", "partition_id", "sequence_number")
    shared = (messages.groupBy("_k")
              .agg(F.count_distinct("partition_id").alias("partitions"), F.min(order).alias("_first"))
              .where(F.col("partitions") > 1))
    return messages.join(shared, "_k").select(
        "event_key", "partition_id", "sequence_number", "partitions",
        (order == F.col("_first")).alias("kept"),
        F.concat_ws("_", F.lit("log"), "partition_id", "sequence_number").alias("full_key"))


def replay_from(env: DataFrame, since) -> DataFrame:
    """Envelopes enqueued at or after ``since`` (start of a replay without a
    checkpoint); earlier ones are never read."""
    return env.where(F.col("enqueued_at") >= F.lit(since).cast("timestamp"))


def retention_cutoff(now, days: int = 1):
    return as_datetime(now) - dt.timedelta(days=days)


def apply_retention(env: DataFrame, now, days: int = 1) -> DataFrame:
    """Envelopes enqueued at or after ``now - days``; later ones are kept too.

    On an archive partitioned by ``enqueued_date`` the date bound prunes the
    expired date folders before any file is opened.
    """
    cutoff = retention_cutoff(now, days)
    kept = env
    if "enqueued_date" in env.columns:
        kept = kept.where(F.col("enqueued_date") >= epoch_date(F.lit(cutoff)))
    return kept.where(F.col("enqueued_at") >= F.lit(cutoff))
