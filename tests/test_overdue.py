import datetime as dt

import pytest

from logweir import schemas
from logweir.operators import decode as D
from logweir.plans import streams as P
from logweir.streaming import overdue as O
from tests.conftest import sf_dir


def _plain(spark, base, limit=dt.timedelta(minutes=10)):
    """The overdue messages, worked out row by row."""
    def fold(key):
        return key.rstrip(" ").lower()

    first, stored = {}, {}
    env = spark.read.schema(schemas.ENVELOPES).parquet(f"{base}/envelopes.parquet")
    for r in D.decode_envelopes(env, "2026-03-01 00:00:00").where("poison_reason IS NULL").collect():
        row = (r.enqueued_at, r.partition_id, r.sequence_number, r.event_key)
        first[fold(r.event_key)] = min(row, first.get(fold(r.event_key), row))
    for r in spark.read.parquet(f"{base}/event_logs.parquet").where("event_key IS NOT NULL").collect():
        stored[fold(r.event_key)] = min(r.created_at, stored.get(fold(r.event_key), r.created_at))
    found = []
    for key, (enqueued, partition, sequence, shown) in first.items():
        created = stored.get(key)
        if created is None or created > enqueued + limit:
            found.append((shown, partition, sequence, enqueued, created, "late" if created else "missing"))
    return sorted(found, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_overdue_messages_match_a_plain_search(spark, folder):
    got = sorted(map(tuple, P.overdue_messages(spark, sf_dir(folder)).collect()), key=str)
    assert got == _plain(spark, sf_dir(folder)) and got


def test_a_message_is_withdrawn_once_it_turns_out_stored(spark, tmp_path):
    at = dt.datetime(2026, 2, 2, 12)
    # Made-up deliveries of two events, and the stored row of one of them.
    log = [(f'{{"Id":"{key}","Message":"m"}}', 0, None, i, i, at, "c", 1) for i, key in enumerate("ab")]
    stored = [(1, "A ", "s", "INFO", "m", None, at, at, at + dt.timedelta(minutes=1), 0)]

    def watch():
        streams = [spark.readStream.schema(schema).parquet(str(tmp_path / name))
                   for name, schema in (("log", schemas.ENVELOPES), ("stored", schemas.EVENT_LOGS))]
        O.start_overdue_watch(*streams, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
        return {r.event_key: r.status for r in O.read_overdue(spark, str(tmp_path / "out")).collect()}

    spark.createDataFrame(log, schemas.ENVELOPES).write.parquet(str(tmp_path / "log"))
    (tmp_path / "stored").mkdir()
    assert watch() == {"a": "missing", "b": "missing"}
    spark.createDataFrame(stored, schemas.EVENT_LOGS).write.mode("append").parquet(str(tmp_path / "stored"))
    assert watch() == {"b": "missing"}
