"""Erasing everything that was logged under one partition key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logweir import schemas
from logweir.functions import fold
from logweir.operators.decode import classify_envelopes
from logweir.sources.files import write_new_version


def logged_under(key: str) -> Column:
    """Whether a classified envelope (see ``decode.classify_envelopes``) belongs to ``key``.

    It does if the log or its body names the key.  A body that can't be decoded belongs
    to it if the key's text stands anywhere in it, as a repair might store it later.
    """
    wanted = fold(F.lit(key))
    return ((fold("envelope_partition_key") == wanted) | (fold("partition_key") == wanted)
            | (F.col("poison_reason").isNotNull() & F.contains(F.lower("body"), wanted)))


def write_rest(rows: DataFrame, erased: Column, root: str, columns: list[str]) -> tuple[int, int]:
    """Write the ``columns`` of all rows that aren't ``erased`` as a new version under ``root``.

    Returns how many rows there were and how many were erased, counted during the write.
    """
    counts = Observation()
    marked = rows.withColumn("_erased", F.coalesce(erased, F.lit(False))).observe(
        counts, F.count(F.lit(1)).alias("before"), F.count_if("_erased").alias("removed"))
    write_new_version(marked.where(~F.col("_erased")).select(*columns), root)
    return counts.get["before"], counts.get["removed"]


def erase_partition_key(event_logs: DataFrame, legacy_logs: DataFrame, envelopes: DataFrame, key: str,
                        root: str) -> DataFrame:
    """Write both stored tables and the log without the rows of ``key``, each under ``root/<table>``.

    Keys compare ignoring case and trailing spaces.  ``root`` should be a new folder, so
    that no earlier version with erased rows lies beside the new one.  Returns the rows
    that each table had and lost.
    """
    if not key.strip():
        raise ValueError("the key to erase must not be blank")
    own = fold("partition_key") == fold(F.lit(key))
    classified = (classify_envelopes(envelopes, "1970-01-01 00:00:00")
                  .withColumn("_of_key", logged_under(key))
                  .drop("partition_key").withColumnRenamed("envelope_partition_key", "partition_key")
                  .select(*schemas.ENVELOPE_COLUMNS, "_of_key"))
    tables = {"event_logs": (event_logs, own), "legacy_logs": (legacy_logs, own),
              "envelopes": (classified, F.col("_of_key"))}
    found = [(name, *write_rest(rows, erased, f"{root}/{name}", schemas.TABLES[name].names))
             for name, (rows, erased) in tables.items()]
    return event_logs.sparkSession.createDataFrame(found, "table_name string, rows_before long, rows_removed long")
