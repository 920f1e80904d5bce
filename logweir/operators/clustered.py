"""The stored table in an order that lookups can use.

Each version of the table lies sorted by folded source and event time, in files that
each cover one stretch of that order.  A list of the stretches is kept beside it:

    <root>/v=<n>/            the rows, with ``source_key``, the folded source
    <root>/files/v=<n>/      file, rows, and the first and last place in the order

A lookup picks the files whose stretch can match from the list and opens only those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweir import schemas
from logweir.functions import fold
from logweir.functions.clock import as_datetime
from logweir.operators.reports import filter_logs
from logweir.sources.files import list_versions, write_new_version

CLUSTERED = T.StructType([T.StructField("source_key", T.StringType()), *schemas.EVENT_LOGS.fields])
FILES_SCHEMA = ("file string, rows long, first_source string, first_event_time timestamp, "
                "last_source string, last_event_time timestamp")
# Lookups that match more files than this read the whole version, filtered.
MOST_PICKED = 10_000


def write_clustered(logs: DataFrame, root: str, max_rows: int = 100_000) -> str:
    """Write ``logs`` as the next version, in files of at most ``max_rows`` rows; returns its path."""
    order = ["source_key", "event_time", "row_id"]
    ordered = (logs.select(fold("source").alias("source_key"), *schemas.STORED_COLUMNS)
               .repartitionByRange(*order).sortWithinPartitions(*order))
    path = write_new_version(ordered, root, maxRecordsPerFile=max_rows)
    place = F.struct("source_key", "event_time")
    stretches = (logs.sparkSession.read.schema(CLUSTERED).parquet(path)
                 .groupBy(F.col("_metadata.file_name").alias("file"))
                 .agg(F.count(F.lit(1)).alias("rows"), F.min(place).alias("first"), F.max(place).alias("last")))
    (stretches.select("file", "rows", F.col("first.source_key").alias("first_source"),
                      F.col("first.event_time").alias("first_event_time"),
                      F.col("last.source_key").alias("last_source"), F.col("last.event_time").alias("last_event_time"))
     .write.parquet(f"{root}/files/{path.rsplit('/', 1)[1]}"))
    return path


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """The files of the latest version and the stretch that each covers."""
    return spark.read.schema(FILES_SCHEMA).parquet(f"{root}/files/v={list_versions(spark, f'{root}/files')[-1]}")


def _may_hold(source: Column | None, after) -> Column:
    """Whether a file can hold rows of ``source`` (any, if None) with event time after ``after``."""
    recent = F.lit(True) if after is None else F.col("last_event_time") > F.lit(after)
    if source is None:
        return recent | (F.col("first_source") < F.col("last_source"))
    return (F.col("first_source") <= source) & (
        (F.col("last_source") > source) | ((F.col("last_source") == source) & recent))


def filter_clustered(spark: SparkSession, root: str, sources=None, now=None, lookback=None) -> DataFrame:
    """The rows of ``reports.filter_logs``, read from the files of the latest version that can match."""
    after = None if lookback is None else as_datetime(now) - lookback
    keys = None if sources is None else [fold(F.lit(s)) for s in ([sources] if isinstance(sources, str) else sources)]
    wanted = [_may_hold(k, after) for k in keys or [None]]
    picked = read_files(spark, root).where(reduce(lambda a, b: a | b, wanted)).select("file").limit(MOST_PICKED + 1)
    names = [row.file for row in picked.collect()]
    version = f"{root}/v={list_versions(spark, f'{root}/files')[-1]}"
    if not names:
        return spark.createDataFrame([], schemas.EVENT_LOGS)
    paths = [version] if len(names) > MOST_PICKED else [f"{version}/{name}" for name in names]
    rows = spark.read.schema(CLUSTERED).parquet(*paths)
    if keys is not None:
        rows = rows.where(F.col("source_key").isin(keys))
    return filter_logs(rows, sources, now, lookback).select(*schemas.STORED_COLUMNS)
