"""Routing events to log partitions: by key, round-robin, and the resulting load.

Key routing sends equal keys to the same partition (so their order is kept):
the first 8 hex digits of the key's MD5, read as an unsigned integer, modulo
the partition count.  Keyless events are spread round-robin in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import md5_partition
from logweir.operators.ordinal import with_ordinal

DEFAULT_PARTITIONS = 24


def route_by_key(logs: DataFrame, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Per row: its partition from the exact partition key (null without one)."""
    return logs.select("row_id", "partition_key",
                       md5_partition("partition_key", n).alias("partition"))


def route_round_robin(logs: DataFrame, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Keyless rows in arrival order (insert time, then row id): ordinal and
    ``ordinal mod n``.  The ordinal is computed without a single-task window."""
    keyless = logs.where(F.col("partition_key").isNull()).select("row_id", "created_at")
    numbered = with_ordinal(keyless, ["created_at", "row_id"])
    return numbered.select("row_id", "ordinal",
                           F.pmod(F.col("ordinal"), F.lit(int(n))).cast("int").alias("partition"))


def key_routing_balance(logs: DataFrame, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Load of each of the ``n`` partitions if keyed rows were routed by key.

    Rows are counted per key first (partial aggregation absorbs a hot key),
    so the per-partition step sees one row per key.
    """
    spark = logs.sparkSession
    per_key = (logs.where(F.col("partition_key").isNotNull())
               .groupBy("partition_key").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("partition", md5_partition("partition_key", n)))
    per_part = per_key.groupBy("partition").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("partition_key"))).alias("_top"))
    partitions = spark.range(int(n)).select(F.col("id").cast("int").alias("partition"))
    filled = partitions.join(per_part, "partition", "left").select(
        "partition", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
        F.col("_top.partition_key").alias("top_key"))
    total = F.sum("rows").over(Window.partitionBy())
    return filled.select("partition", "rows", "distinct_keys",
                         F.try_divide(F.lit(100.0) * F.col("rows"), total).alias("share_pct"),
                         "top_key")
