"""The stored table on disk, shared by batch runs and streams.

    <path>/run=<key>/created_date=<date>/    the rows that one run appended

``run`` and ``created_date`` are plain partition columns.  Repeating a run, as a
replayed micro-batch does, overwrites its folder.  A write that broke off may leave
some of a run's rows; they hold keys like all others, so later runs add only the rest.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweir import schemas
from logweir.functions import epoch_date

STORE_SCHEMA = T.StructType(schemas.EVENT_LOGS.fields + [
    T.StructField("run", T.StringType()), T.StructField("created_date", T.DateType())])


def new_run_name() -> str:
    """A name for a run or a stream that sorts after the names made before."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def run_key(name: str | None = None, epoch: int = 0) -> str:
    """Key of one run: its name (a new one by default) and the epoch of a stream."""
    return f"{name or new_run_name()}-{int(epoch):012d}"


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def written_runs(spark: SparkSession, path: str) -> dict[str, int]:
    """Keys of the runs under ``path``, with the time they finished (0 if they broke off)."""
    fs, folders = _file_system(spark, f"{path}/run=*")
    runs = {f.getPath().getName(): 0 for f in fs.globStatus(folders) or []}
    _, markers = _file_system(spark, f"{path}/run=*/_SUCCESS")
    runs |= {m.getPath().getParent().getName(): m.getModificationTime() for m in fs.globStatus(markers) or []}
    return {name.removeprefix("run="): finished for name, finished in runs.items()}


def read_runs_of_store(spark: SparkSession, path: str) -> DataFrame:
    """All appended rows, with ``run`` and ``created_date``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def read_store(spark: SparkSession, path: str, without: str | None = None) -> DataFrame:
    """All appended rows, but for those of the run ``without``."""
    rows = read_runs_of_store(spark, path)
    return (rows.where(F.col("run") != without) if without else rows).select(*schemas.STORED_COLUMNS)


def write_store(rows: DataFrame, path: str, run: str) -> None:
    """Append ``rows`` as one run.  The tasks that hold the rows write them."""
    (rows.withColumn("created_date", epoch_date("created_at")).write.mode("overwrite")
     .partitionBy("created_date").parquet(f"{path}/run={run}"))
