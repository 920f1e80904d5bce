import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logweir.operators import decode as D
from logweir.operators import delivery as V
from logweir.plans import delivery as P
from logweir.schemas import ENVELOPES
from logweir.sources import files
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

CASES = [
    ("redelivery_audit", P.REDELIVERY_AUDIT_SQL),
    ("partition_load", P.PARTITION_LOAD_SQL),
    ("replay_from", P.REPLAY_FROM_SQL),
    ("archive_envelopes", P.ARCHIVE_ENVELOPES_SQL),
    ("apply_retention", P.APPLY_RETENTION_SQL),
    ("consumer_scaling", P.CONSUMER_SCALING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_delivery_matches_sql(spark, folder, name, sql):
    base = sf_dir(folder)
    assert_same(getattr(P, name)(spark, base), duck(base), sql)


def test_archive_twice_does_not_double(spark, tmp_path):
    env = spark.read.schema(ENVELOPES).parquet(f"{sf_dir('sf0.001')}/envelopes.parquet")
    path = str(tmp_path / "archive")
    files.write_archive(env, path)
    files.write_archive(env.where(F.col("batch_id") == F.lit(1)), path)
    assert files.read_archive(spark, path).count() == env.count()


def test_a_corrected_batch_leaves_no_old_rows(spark, tmp_path):
    env = spark.read.schema(ENVELOPES).parquet(f"{sf_dir('sf0.001')}/envelopes.parquet")
    path, batch = str(tmp_path / "archive"), env.agg(F.min("batch_id")).first()[0]
    files.write_archive(env, path)
    # Made-up correction: fewer rows, all enqueued on another day.
    fixed = (env.where(F.col("batch_id") == batch).limit(2)
             .withColumn("enqueued_at", F.col("enqueued_at") + F.expr("INTERVAL 3 DAYS")))
    files.write_archive(fixed, path)
    rows = files.read_archive(spark, path)
    assert rows.where(F.col("batch_id") == batch).count() == fixed.count()
    assert rows.where(F.col("batch_id") != batch).count() == env.where(F.col("batch_id") != batch).count()


def _brute_classified(spark, folder):
    env = spark.read.schema(ENVELOPES).parquet(f"{sf_dir(folder)}/envelopes.parquet")
    return env, D.classify_envelopes(env, dt.datetime(2026, 3, 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_poison_summary_and_quarantine_agree(spark, folder):
    env, c = _brute_classified(spark, folder)
    summary = {(r.partition_id, r.poison_reason): r.rows
               for r in V.poison_summary(c).collect()}
    poison = D.poison_of(c)
    counted = {(r.partition_id, r.poison_reason): r["count"]
               for r in poison.groupBy("partition_id", "poison_reason").count().collect()}
    assert summary == counted
    totals = {r.partition_id: r["count"] for r in env.groupBy("partition_id").count().collect()}
    for r in V.poison_summary(c).collect():
        assert abs(r.share_pct - 100.0 * r.rows / totals[r.partition_id]) < 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_and_lag_by_brute_force(spark, folder):
    env, c = _brute_classified(spark, folder)
    stored = spark.read.parquet(f"{sf_dir(folder)}/event_logs.parquet")
    recs = [(r.partition_id, r.event_key.rstrip(" ").lower())
            for r in c.where("poison_reason IS NULL").select("partition_id", "event_key").collect()]
    parts = {r.partition_id for r in env.select("partition_id").distinct().collect()}
    srows = stored.select("row_id", "event_key", "enqueued_at", "created_at").collect()
    by_key = {}
    for r in srows:
        if r.event_key is not None:
            by_key.setdefault(r.event_key.rstrip(" ").lower(), []).append(r)
    delivered = {}
    for p, k in recs:
        delivered.setdefault(p, set()).add(k)
    want = {p: (len(delivered.get(p, ())), sum(1 for k in delivered.get(p, ()) if k in by_key))
            for p in parts}
    got = {r.partition_id: (r.delivered_keys, r.stored_keys)
           for r in V.delivery_reconciliation(c, stored).collect()}
    assert got == want

    def ms(t):
        return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) // 1000

    lag_want = {}
    for p, keys in delivered.items():
        rows = {r.row_id: r for k in keys for r in by_key.get(k, [])}
        if not rows:
            continue
        lags = [ms(r.created_at) - ms(r.enqueued_at) for r in rows.values()
                if r.enqueued_at is not None]
        avg = None if not lags else int(sum(lags) / len(lags)) if abs(sum(lags)) < 2 ** 52 else None
        if lags:
            s, n = sum(lags), len(lags)
            avg = abs(s) // n * (1 if s >= 0 else -1)
        lag_want[p] = (len(rows), avg, max(lags) if lags else None)
    lag_got = {r.partition_id: (r.stored_rows, r.avg_lag_ms, r.max_lag_ms)
               for r in V.partition_lag(c, stored).collect()}
    assert lag_got == lag_want


def test_retention_removes_the_folders_of_expired_dates(spark):
    env = spark.read.schema(ENVELOPES).parquet(f"{sf_dir('sf0.001')}/envelopes.parquet")
    cutoff = dt.datetime(2026, 2, 20, 12, tzinfo=dt.timezone.utc)
    kept = files.keep_since(env, cutoff)
    folder = os.path.dirname(os.path.dirname(kept.inputFiles()[0].removeprefix("file:")))
    dates = {name.split("=")[1] for name in os.listdir(folder) if "=" in name}
    enqueued = {str(r[0]) for r in env.select(F.to_date("enqueued_at")).distinct().collect()}
    assert dates == {d for d in enqueued if d >= "2026-02-20"} < enqueued
    assert kept.count() == env.where("enqueued_at >= '2026-02-20'").count()
