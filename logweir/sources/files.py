"""Folder layouts: the partitioned envelope archive and versioned tables.

The archive has a folder for each run, partitioned by log partition and enqueue
date.  A repeated run rewrites its own folder.  Readers keep, for each delivery
batch, the rows of the latest run or stream that archived it, so archiving a
batch again replaces all of its rows, also where the new rows lie in other
partitions.  Rewritten tables go to a new version folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweir import schemas
from logweir.functions import epoch_date
from logweir.session import work_dir
from logweir.sources.stored import run_key

ARCHIVE_PARTITIONS = ["partition_id", "enqueued_date"]
ARCHIVE_SCHEMA = T.StructType(
    [f for f in schemas.ENVELOPES.fields if f.name not in ARCHIVE_PARTITIONS]
    + [T.StructField("run", T.StringType()),
       T.StructField("partition_id", T.IntegerType()),
       T.StructField("enqueued_date", T.DateType())])
ARCHIVE_COLUMNS = schemas.ENVELOPE_COLUMNS + ["enqueued_date"]


def write_archive(env: DataFrame, path: str, run: str | None = None) -> None:
    """Keep raw envelopes by log partition and UTC enqueue date.  ``run`` names the
    run (see ``sources.stored.run_key``); by default it is a new one."""
    rows = env.withColumn("enqueued_date", epoch_date("enqueued_at"))
    (rows.write.mode("overwrite").partitionBy(*ARCHIVE_PARTITIONS)
     .parquet(f"{path.rstrip('/')}/run={run or run_key()}"))


def archived_runs(spark: SparkSession, path: str) -> DataFrame:
    """Every archived row, with the ``name`` that the epochs of one stream share."""
    return (spark.read.schema(ARCHIVE_SCHEMA).option("basePath", path).parquet(path)
            .withColumn("name", F.regexp_replace("run", "-[0-9]+$", "")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive with every envelope column plus ``enqueued_date``."""
    rows = archived_runs(spark, path)
    latest = rows.groupBy(F.col("batch_id").alias("_batch")).agg(F.max("name").alias("_name"))
    return rows.join(latest, F.col("batch_id").eqNullSafe(F.col("_batch"))
                     & (F.col("name") == F.col("_name"))).select(*ARCHIVE_COLUMNS)


def keep_since(env: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Archive envelopes by enqueue date, then drop the dates that ended before ``cutoff``.

    The archive is a new managed table of this run, in a catalog database under the
    shared folder, so the catalog removes the folders of dropped dates itself.  Returns
    the archived rows, including those of the cutoff's date from before it.
    """
    spark = env.sparkSession
    database = f"kept_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{work_dir(spark, 'kept', database)}'")
    log = f"{database}.envelopes"
    (env.withColumn("enqueued_date", epoch_date("enqueued_at"))
     .write.format("parquet").partitionBy("enqueued_date").saveAsTable(log))
    dates = [row.partition.split("=")[1] for row in spark.sql(f"SHOW PARTITIONS {log}").collect()]
    first = f"{cutoff.astimezone(dt.timezone.utc):%Y-%m-%d}"
    expired = ", ".join(f"PARTITION (enqueued_date = '{date}')" for date in dates if date < first)
    if expired:
        spark.sql(f"ALTER TABLE {log} DROP {expired}")
    return spark.table(log)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers present under a versioned table root."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            out.append(int(name[2:]))
    return sorted(out)


def write_new_version(df: DataFrame, root: str, **options) -> str:
    """Write ``df`` as the next version of the table at ``root``, with Parquet writer
    ``options``; returns its path."""
    spark = df.sparkSession
    versions = list_versions(spark, root)
    path = f"{root.rstrip('/')}/v={versions[-1] + 1 if versions else 1}"
    df.write.mode("errorifexists").options(**options).parquet(path)
    return path
