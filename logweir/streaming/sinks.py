"""Landed files that streams read, and idempotent micro-batch sinks.

Spark replays a micro-batch after a failure with the same epoch id and the
same input.  Writing each epoch to its own folder, in overwrite mode, makes
the replay replace the first attempt instead of adding to it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.sources.stored import new_run_name, path_exists


def land(rows: DataFrame, path: str, key: str) -> None:
    """Land ``rows`` as files for a stream: one for each shuffle partition of the session,
    so their number doesn't grow with the rows.  Rows with the same ``key`` share a file."""
    files = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.repartition(files, key).write.mode("append").parquet(path)


def files_per_trigger(spark: SparkSession, path: str, micro_batches: int) -> int:
    """How many of the landed files at ``path`` make one of ``micro_batches`` equal parts."""
    return max(1, math.ceil(len(spark.read.parquet(path).inputFiles()) / micro_batches))


def stream_key(spark: SparkSession, checkpoint: str) -> str:
    """Name of the stream behind ``checkpoint``; later streams sort after earlier ones.

    The name is made on the first start and kept inside the checkpoint.  So every
    restart reuses it, and a checkpoint that was lost and made anew at the same
    path gets another name, whose output never replaces the earlier stream's.
    """
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/stream-name")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(marker):
        stream = fs.open(marker)
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
        finally:
            stream.close()
    name = new_run_name()
    out = fs.create(marker, False)
    try:
        out.write(bytearray(name.encode("utf-8")))
    finally:
        out.close()
    return name


def epoch_path(root: str, query_id: str, epoch_id: int) -> str:
    return f"{root.rstrip('/')}/query={query_id}/epoch={epoch_id}"


def write_epoch(df: DataFrame, root: str, query_id: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(epoch_path(root, query_id, epoch_id))


def read_epochs(spark: SparkSession, root: str, schema, exclude: str | None = None) -> DataFrame:
    """Everything written under ``root`` except the epoch folder ``exclude``."""
    from pyspark.sql import types as T
    full = T.StructType(list(schema.fields) + [T.StructField("query", T.StringType()),
                                               T.StructField("epoch", T.LongType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full).drop("query", "epoch")
    df = spark.read.schema(full).option("basePath", root).parquet(root)
    if exclude is not None:
        q, e = exclude
        df = df.where(~((F.col("query") == q) & (F.col("epoch") == e)))
    return df.drop("query", "epoch")


def latest_per_key(spark: SparkSession, root: str, schema, key: str) -> DataFrame:
    """For update-mode outputs: each key's row of the latest stream's latest epoch."""
    from pyspark.sql import types as T
    full = T.StructType(list(schema.fields) + [T.StructField("query", T.StringType()),
                                               T.StructField("epoch", T.LongType())])
    df = spark.read.schema(full).option("basePath", root).parquet(root)
    cols = [f.name for f in schema.fields]
    return (df.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct("query", "epoch")).alias("_r"))
            .select("_r.*"))
