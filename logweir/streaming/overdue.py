"""Messages that aren't stored in time, watched on the log and the store at once.

Both streams are put together by key, and the state of a key is its first delivery and
its first stored row.  So the result doesn't depend on which stream is ahead.  States
lie on disk, one small row for each key that either stream has shown; they stay as long
as the watch runs, because a message that is never stored stays overdue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logweir.functions import fold
from logweir.operators import decode as D
from logweir.session import with_settings
from logweir.streaming import monitor, sinks
from logweir.streaming.batches import ROCKSDB

LIMIT = dt.timedelta(minutes=10)
OVERDUE = T.StructType([
    T.StructField("event_key", T.StringType()), T.StructField("partition_id", T.IntegerType()),
    T.StructField("sequence_number", T.LongType()), T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()), T.StructField("status", T.StringType())])
_KEYED = T.StructType([T.StructField("folded_key", T.StringType()), *OVERDUE.fields])


def delivery_status(envelopes: DataFrame, stored: DataFrame, limit: dt.timedelta = LIMIT) -> DataFrame:
    """Each key's first delivery and first stored row.  ``status`` is ``missing`` or
    ``late`` for overdue keys, else null.  Takes streams and plain tables."""
    delivered = F.struct("enqueued_at", "partition_id", "sequence_number", "event_key")
    log = (D.classify_envelopes(envelopes, "1970-01-01 00:00:00").where(F.col("poison_reason").isNull())
           .select(fold("event_key").alias("folded_key"), delivered.alias("first"),
                   F.lit(None).cast("timestamp").alias("created_at")))
    store = (stored.where(F.col("event_key").isNotNull())
             .select(fold("event_key").alias("folded_key"),
                     F.lit(None).cast(log.schema["first"].dataType).alias("first"), "created_at"))
    due = F.col("enqueued_at") + F.lit(limit)
    return (log.unionByName(store).groupBy("folded_key")
            .agg(F.min("first").alias("first"), F.min("created_at").alias("created_at"))
            .select("folded_key", "first.*", "created_at")
            .withColumn("status", F.when(F.col("enqueued_at").isNull(), None)
                        .when(F.col("created_at").isNull(), "missing")
                        .when(F.col("created_at") > due, "late"))
            .select(*_KEYED.names))


def start_overdue_watch(envelopes: DataFrame, stored: DataFrame, root: str, checkpoint: str,
                        limit: dt.timedelta = LIMIT, available_now: bool = True) -> StreamingQuery:
    """Watch two streams; every micro-batch writes the keys whose state changed."""
    with with_settings(envelopes.sparkSession, ROCKSDB):
        return monitor.start_window_sink(delivery_status(envelopes, stored, limit), root, checkpoint,
                                         available_now)


def read_overdue(spark: SparkSession, root: str) -> DataFrame:
    """The messages overdue by now, also while the watch runs."""
    return (sinks.latest_per_key(spark, root, _KEYED, "folded_key")
            .where(F.col("status").isNotNull()).select(*OVERDUE.names))
