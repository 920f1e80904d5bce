"""A lasting index of stored keys, so that ingest needn't read the stored table.

    <path>/run=<key>/    the keys that one run of the stored table added

An entry has the key's spelling on its first stored row, that row's id, and the date
folder that holds it.  The files are sorted by a hash of the folded key and carry a
Bloom filter of it.  A run looks its keys up by that hash: Parquet skips row groups
whose filter lacks them all, and pages whose range does.

The stored table is written first.  If a run breaks off before its keys are
indexed, ``refresh`` adds them before the next run decides which keys are new.  A
run adds a file or so; after very many small runs, build a new index from the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions import epoch_date, fold
from logweir.session import PROBED_KEYS
from logweir.sources.stored import read_runs_of_store, run_key, written_runs

BASE_RUN = "base"
ROW_GROUP_BYTES = 8 << 20
_ENTRY = "event_key string, row_id long, created_date date, key_hash long, run string"


def _key_hash() -> Column:
    return F.xxhash64(fold("event_key"))


def _write(entries: DataFrame, path: str, run: str) -> None:
    (entries.repartitionByRange("key_hash").sortWithinPartitions("key_hash").write.mode("overwrite")
     .option("parquet.bloom.filter.enabled#key_hash", "true")
     .option("parquet.bloom.filter.adaptive.enabled", "true")
     .option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{path}/run={run}"))


def add_run(rows: DataFrame, path: str, run: str) -> None:
    """Index the keys of stored ``rows``.  Each key's first row counts.

    Grouping sorts a task's rows, so they are first dealt over tasks, however large the files are."""
    first = F.min(F.struct("row_id", "event_key", epoch_date("created_at").alias("created_date")))
    keyed = rows.where(F.col("event_key").isNotNull()).select("row_id", "event_key", "created_at")
    _write(keyed.repartition("row_id").groupBy(fold("event_key").alias("_k"))
           .agg(first.alias("first")).select("first.event_key", "first.row_id", "first.created_date")
           .withColumn("key_hash", _key_hash()), path, run)


def refresh(spark: SparkSession, base: DataFrame, store_path: str, path: str) -> None:
    """Index the base table, if that was never done, and all runs not indexed since
    they were written.  Usually there are none."""
    indexed = {run: done for run, done in written_runs(spark, path).items() if done}
    if BASE_RUN not in indexed:
        add_run(base, path, BASE_RUN)
    for run, finished in sorted(written_runs(spark, store_path).items()):
        if indexed.get(run, -1) < finished:
            add_run(read_runs_of_store(spark, store_path).where(F.col("run") == run), path, run)


def read_index(spark: SparkSession, path: str, without: str | None = None) -> DataFrame:
    """All entries, but for those of the run ``without``."""
    entries = spark.read.schema(_ENTRY).parquet(path)
    return entries.where(F.col("run") != without) if without else entries


def entries_for(records: DataFrame, path: str, without: str | None = None) -> DataFrame:
    """The entries that may hold keys of ``records``.

    Up to ``PROBED_KEYS`` keys are looked up in the files.  More of them would touch
    most row groups anyway, so then the index is scanned and joined.
    """
    index = read_index(records.sparkSession, path, without)
    keys = records.select(_key_hash().alias("key_hash")).distinct()
    few = [row.key_hash for row in keys.limit(PROBED_KEYS + 1).collect()]
    if len(few) <= PROBED_KEYS:
        return index.where(F.col("key_hash").isin(few))
    return index.join(keys, "key_hash", "left_semi")
