import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweir import schemas
from logweir.operators import decode as D
from logweir.operators import store as S
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

NOW = dt.datetime(2026, 3, 1)


def _tables(spark, folder):
    base = sf_dir(folder)
    env = spark.read.schema(schemas.ENVELOPES).parquet(f"{base}/envelopes.parquet")
    logs = spark.read.schema(schemas.EVENT_LOGS).parquet(f"{base}/event_logs.parquet")
    return env, logs


def test_earliest_delivery_wins_and_stored_keys_are_kept(spark):
    # Made-up deliveries of keys "a" (three spellings), "b" and an already stored "c".
    rows = [
        ('{"Id":"a","Message":"late"}', 1, None, 5, 50, dt.datetime(2026, 2, 1, 0, 0, 2), "x", 2),
        ('{"Id":"A","Message":"first"}', 1, None, 4, 40, dt.datetime(2026, 2, 1, 0, 0, 1), "x", 1),
        ('{"Id":"a ","Message":"tie"}', 2, None, 4, 40, dt.datetime(2026, 2, 1, 0, 0, 1), "x", 1),
        ('{"Id":"b"}', 3, None, 1, 10, dt.datetime(2026, 2, 1), "x", 3),
        ('{"Id":"C "}', 3, None, 2, 20, dt.datetime(2026, 2, 1), "x", 3),
    ]
    env = spark.createDataFrame(rows, schemas.ENVELOPES)
    stored = spark.createDataFrame(
        [(7, "c", "s", "INFO", "m", None, NOW, None, NOW, None)], schemas.EVENT_LOGS)
    c = D.classify_envelopes(env, NOW)
    fresh = {r.event_key: r for r in S.insert_if_absent(D.records_of(c), stored).collect()}
    assert set(fresh) == {"A", "b"}
    assert fresh["A"].message == "first"
    m = {r.batch_id: r for r in S.batch_metrics(c, stored).collect()}
    assert (m[1].received, m[1].persisted, m[1].duplicates) == (2, 1, 1)
    assert (m[2].persisted, m[2].duplicates) == (0, 1)
    assert (m[3].persisted, m[3].duplicates) == (1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compaction_is_idempotent(spark, folder):
    _, logs = _tables(spark, folder)
    once = S.compact_duplicates(logs)
    twice = S.compact_duplicates(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0
    keyed = once.where(F.col("event_key").isNotNull())
    assert keyed.count() == keyed.select(F.lower(F.rtrim("event_key"))).distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_and_upgrade_rerun_unchanged(spark, folder):
    _, logs = _tables(spark, folder)
    once = S.backfill_legacy_keys(logs)
    assert once.exceptAll(S.backfill_legacy_keys(once)).count() == 0
    legacy = spark.read.schema(schemas.LEGACY_LOGS).parquet(f"{sf_dir(folder)}/legacy_logs.parquet")
    up = S.upgrade_schema(legacy)
    assert up.columns == schemas.STORED_COLUMNS
    assert up.exceptAll(S.upgrade_schema(up)).count() == 0


def test_constraint_violations_flags_made_up_rows(spark):
    # Made-up stored rows: one clean, one with an over-long source and a null level.
    now = dt.datetime(2026, 2, 2)
    rows = [(1, "a", "s", "INFO", "m", None, now, None, now, None),
            (2, "b", "x" * 101, None, "m", "\U0001F680" * 50, now, None, now, None),
            (3, "c", "s", "INFO", "m", "\U0001F680" * 51, now, None, now, None),
            (4, None, "s", "INFO", "m", None, now, None, now, None)]
    df = spark.createDataFrame(rows, schemas.EVENT_LOGS)
    got = sorted((r.row_id, r.violation) for r in S.constraint_violations(df).collect())
    assert got == [(2, "level_null"), (2, "source_too_long"), (3, "partition_key_too_long"), (4, "event_key_null")]


def _keys(df):
    return sorted(r[0] for r in df.select(F.lower(F.rtrim("event_key"))).collect())
