"""The stored table on disk, its key index, and the jobs that build on them."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logweir import schemas
from logweir.functions import cut_utf16, fold
from logweir.operators import alerts, key_index
from logweir.operators import decode as D
from logweir.operators import delivery as V
from logweir.plans import reports
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

NOW = dt.datetime(2026, 3, 1)


def _tables(spark, folder="sf0.001"):
    return [spark.read.schema(schemas.TABLES[t]).parquet(f"{sf_dir(folder)}/{t}.parquet")
            for t in ("envelopes", "event_logs")]


def _envelopes(spark, *rows):
    """Made-up envelopes from (body, partition, sequence number, offset)."""
    return spark.createDataFrame(
        [(body, p, None, n, at, dt.datetime(2026, 2, 1, 0, 0, p), "x", p) for body, p, n, at in rows],
        schemas.ENVELOPES)


def _entries(df):
    return {(r.event_key, r.row_id, r.created_date) for r in df.collect()}


def _rows_scanned(df):
    """Runs ``df`` and counts the rows that its scan took from the files."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_a_small_delivery_reads_few_row_groups_of_the_index(spark, tmp_path, monkeypatch):
    env, logs = _tables(spark, "sf0.01")
    monkeypatch.setattr(key_index, "ROW_GROUP_BYTES", 16384)
    path = str(tmp_path / "keys")
    key_index.add_run(logs, path, key_index.BASE_RUN)
    entries = key_index.read_index(spark, path)
    known = logs.where("event_key IS NOT NULL").orderBy("row_id").select("event_key").limit(2)
    unknown = spark.range(5).select(F.concat(F.lit("not stored "), "id").alias("event_key"))
    found = key_index.entries_for(known.union(unknown), path)
    assert sorted(r[0] for r in found.select(fold("event_key")).collect()) == sorted(
        r[0] for r in known.select(fold("event_key")).collect())
    assert _rows_scanned(found) < entries.count() / 4
    assert _rows_scanned(key_index.entries_for(unknown, path)) < entries.count() / 20

    # More keys than are looked up one by one are joined, with the same result.
    monkeypatch.setattr(key_index, "PROBED_KEYS", 3)
    assert _entries(key_index.entries_for(known.union(unknown), path)) == _entries(found)


def test_cut_text_splits_no_pair(spark):
    texts = ["abcd", "abc", "ab\U0001F680", "\U0001F680\U0001F680", "a\U0001F680b", "é€xy", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(cut_utf16("t", 3)).collect()]
    assert got == ["abc", "abc", "ab", "\U0001F680", "a\U0001F680", "é€x", "", None]


def test_shared_fallback_keys_keep_one_message(spark):
    env = _envelopes(spark, ("{}", 2, 7, 70), ("{}", 1, 7, 70), ("{}", 1, 7, 70), ("{}", 3, 8, 70),
                     ('{"Id":"none_8_70"}', 4, 1, 1))
    got = V.fallback_key_collisions(D.classify_envelopes(env, NOW)).orderBy("partition_id").collect()
    assert [(r.event_key, r.partition_id, r.partitions, r.kept) for r in got] == [
        ("none_7_70", 1, 2, True), ("none_7_70", 2, 2, False)]
    assert len({r.full_key for r in got}) == 2


def test_alerts_match_sql(spark):
    base = sf_dir("sf0.01")
    assert_same(reports.alert_history(spark, base), duck(base), reports.ALERT_HISTORY_SQL)


def test_a_quiet_minute_ends_an_alert(spark):
    start = dt.datetime(2026, 2, 2)
    sent = [(minute, ok) for minute in (0, 1, 3) for ok in (True, False)] + [(4, True)]
    samples = spark.createDataFrame(
        [("r", i, start + dt.timedelta(minutes=m, seconds=5), 10, 1, ok) for i, (m, ok) in enumerate(sent)],
        schemas.TABLES["samples"])
    env, logs = (spark.createDataFrame([], schemas.TABLES[t]) for t in ("envelopes", "event_logs"))
    got = alerts.alert_history(logs, samples, env).orderBy("started_at").collect()
    assert [(r.rule, r.started_at.minute, r.ended_at.minute, r.minutes, r.worst) for r in got] == [
        ("errors", 0, 2, 2, 50.0), ("errors", 3, 4, 1, 50.0)]
