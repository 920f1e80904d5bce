"""The key-unique stored table: deduplicate, insert if absent, stamp, migrate.

The stored table keeps one row per business key, keys comparing ignoring case
and trailing spaces.  The first stored row wins for ever: a later record with
a stored key is dropped, never merged.  Parquet has no unique index, so the
check is a Spark job: records and stored keys are unioned and grouped by the
folded key once.  The grouping aggregates partially on every task, so a key
delivered millions of times (a hot key, a redelivered batch) is collapsed
before the shuffle and never gathers its copies in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir import schemas
from logweir.functions import fold
from logweir.operators.ordinal import with_ordinal

# Earliest delivery first: enqueue time, then log partition, then sequence.
DELIVERY_ORDER = ["enqueued_at", "partition_id", "sequence_number"]
RECORD_COLUMNS = ["event_key", "source", "level", "message", "partition_key", "event_time",
                  "enqueued_at", "sequence_number"]


def _survivor_struct() -> F.Column:
    fields = DELIVERY_ORDER + [c for c in RECORD_COLUMNS if c not in DELIVERY_ORDER]
    return F.struct(*[F.col(c) for c in fields + ["batch_id"]])


def _folded_keys(rows: DataFrame) -> DataFrame:
    return rows.select(fold("event_key").alias("_k")).where(F.col("_k").isNotNull())


def stored_among(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows whose key is among ``records``.  The keys of a small delivery go to the
    tasks that read the stored table, whose rows then need no shuffle."""
    keys = _folded_keys(records).distinct()
    return stored.select("event_key").join(keys, fold("event_key") == F.col("_k"), "left_semi")


def key_outcomes(records: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per folded key seen in ``records``: whether it is already
    stored, the first delivery batch carrying it, and its earliest delivery."""
    recs = records.select(fold("event_key").alias("_k"), _survivor_struct().alias("_r"),
                          F.col("batch_id").alias("_batch"), F.lit(False).alias("_stored"))
    keys = _folded_keys(stored).select(
        "_k", F.lit(None).cast(recs.schema["_r"].dataType).alias("_r"),
        F.lit(None).cast("long").alias("_batch"), F.lit(True).alias("_stored"))
    return (recs.unionByName(keys).groupBy("_k")
            .agg(F.max("_stored").alias("stored"), F.min("_r").alias("first"),
                 F.min("_batch").alias("first_batch"))
            .where(F.col("first").isNotNull()))


def insert_if_absent(records: DataFrame, stored: DataFrame,
                     outcomes: DataFrame | None = None) -> DataFrame:
    """Records whose key is new: deduplicated to the earliest delivery, and
    absent from the stored table."""
    if outcomes is None:
        outcomes = key_outcomes(records, stored_among(records, stored))
    return outcomes.where(~F.col("stored")).select("first.*").drop("batch_id")


def max_row_id(stored: DataFrame) -> int:
    value = stored.agg(F.max("row_id")).first()[0]
    return int(value) if value is not None else 0


def stamp_rows(new_records: DataFrame, now, start_id: int) -> DataFrame:
    """Give new rows increasing ids above ``start_id`` (earliest delivery
    first) and the insert time ``now``."""
    numbered = with_ordinal(new_records, DELIVERY_ORDER + ["event_key"], "_ord")
    return numbered.select(
        (F.lit(int(start_id) + 1) + F.col("_ord")).alias("row_id"),
        "event_key", "source", "level", "message", "partition_key", "event_time",
        "enqueued_at", F.lit(now).cast("timestamp").alias("created_at"), "sequence_number")


def batch_metrics(classified: DataFrame, stored: DataFrame,
                  outcomes: DataFrame | None = None) -> DataFrame:
    """Per delivery batch: received, persisted, duplicates, poison.

    Batches count as if processed in batch-id order against the stored table
    plus what earlier batches appended: a key is persisted by the first batch
    carrying it, unless it was stored before; every other copy is a duplicate.
    ``outcomes`` (from :func:`key_outcomes`) is reused when the caller has it.
    """
    per_batch = classified.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("poison_reason").isNotNull()).alias("poison"))
    if outcomes is None:
        # Only the first batch and the stored flag are needed: fixed-width
        # values, so the grouping runs as a hash aggregate.
        good = classified.where(F.col("poison_reason").isNull())
        recs = good.select(fold("event_key").alias("_k"), F.col("batch_id").alias("_batch"),
                           F.lit(False).alias("_stored"))
        keys = _folded_keys(stored).select(
            "_k", F.lit(None).cast("long").alias("_batch"), F.lit(True).alias("_stored"))
        outcomes = (recs.unionByName(keys).groupBy("_k")
                    .agg(F.max("_stored").alias("stored"),
                         F.min("_batch").alias("first_batch"))
                    .where(F.col("first_batch").isNotNull()))
    firsts = (outcomes.where(~F.col("stored"))
              .groupBy(F.col("first_batch").alias("batch_id"))
              .agg(F.count(F.lit(1)).alias("persisted")))
    return (per_batch.join(firsts, "batch_id", "left")
            .select("batch_id", "received",
                    F.coalesce("persisted", F.lit(0)).alias("persisted"), "poison")
            .select("batch_id", "received", "persisted",
                    (F.col("received") - F.col("persisted") - F.col("poison")).alias("duplicates"),
                    "poison"))


def compact_duplicates(logs: DataFrame) -> DataFrame:
    """One row per folded key, the one with the least row id, unchanged; rows
    without a key are all kept."""
    cols = schemas.STORED_COLUMNS
    keyed = (logs.where(F.col("event_key").isNotNull())
             .groupBy(fold("event_key").alias("_k"))
             .agg(F.min(F.struct(*[F.col(c) for c in cols])).alias("_r"))
             .select("_r.*"))
    return keyed.unionByName(logs.where(F.col("event_key").isNull()).select(*cols))


def legacy_key(row_id) -> F.Column:
    return F.concat(F.lit("legacy_"), F.col(row_id).cast("string"))


def backfill_legacy_keys(logs: DataFrame) -> DataFrame:
    """Rows without a business key get ``legacy_{row_id}``; safe to re-run."""
    return logs.withColumn("event_key", F.coalesce(F.col("event_key"), legacy_key("row_id"))) \
        .select(*schemas.STORED_COLUMNS)


def upgrade_schema(legacy: DataFrame) -> DataFrame:
    """Bring rows of the older store to the current schema: add the key (kept
    when present), enqueue time and sequence number."""
    add = {}
    if "event_key" not in legacy.columns:
        add["event_key"] = F.lit(None).cast("string")
    if "enqueued_at" not in legacy.columns:
        add["enqueued_at"] = F.lit(None).cast("timestamp")
    if "sequence_number" not in legacy.columns:
        add["sequence_number"] = F.lit(None).cast("long")
    return backfill_legacy_keys(legacy.withColumns(add) if add else legacy)


def constraint_violations(logs: DataFrame) -> DataFrame:
    """Stored rows that break the table's rules: a required column is null, or
    key, source, level or partition key is longer than its limit in UTF-16
    units.  One row per broken rule per stored row."""
    from logweir.functions import utf16_units
    rules = [
        ("event_key_too_long", utf16_units("event_key") > schemas.KEY_MAX),
        ("source_too_long", utf16_units("source") > schemas.SOURCE_MAX),
        ("level_too_long", utf16_units("level") > schemas.LEVEL_MAX),
        ("partition_key_too_long", utf16_units("partition_key") > schemas.PARTITION_KEY_MAX),
    ] + [(f"{c}_null", F.col(c).isNull())
         for c in ("event_key", "source", "level", "message", "event_time", "created_at")]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return (logs.select("row_id", F.explode(F.filter(flags, lambda x: x.isNotNull()))
                        .alias("violation")))


def duplicate_rows(logs: DataFrame) -> DataFrame:
    """Every stored row whose key (case and trailing spaces ignored) is stored
    more than once, with ``copy_no``: its place among the copies by row id (1
    is the row that should have won) and ``copies``.

    The place is the row's rank in the global (key, row id) order minus the
    rank of its key's first row, so a key with a great many copies is
    numbered by many tasks rather than one.
    """
    keyed = logs.where(F.col("event_key").isNotNull()).select(
        "row_id", "event_key", "source", "created_at", "sequence_number",
        fold("event_key").alias("_k"))
    counts = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("copies"),
                                     F.min("row_id").alias("_first_id"))
    repeated = keyed.join(counts.where(F.col("copies") > 1), "_k")
    numbered = with_ordinal(repeated, ["_k", "row_id"], "_ord")
    firsts = numbered.groupBy("_k").agg(F.min("_ord").alias("_first"))
    return (numbered.join(firsts, "_k")
            .select("row_id", "event_key", "source", "created_at", "sequence_number",
                    (F.col("_ord") - F.col("_first") + F.lit(1)).alias("copy_no"), "copies"))
