import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from logweir.operators.decode import decode_envelopes
from logweir.schemas import ENVELOPES
from tests import brute
from tests.conftest import sf_dir

NOW = dt.datetime(2026, 3, 1)


def _env(spark, rows):
    full = [(b, 3, pk, 7, 900, dt.datetime(2026, 2, 1), "c", 1) for b, pk in rows]
    return spark.createDataFrame(full, ENVELOPES)


EDGE = [
    ('{"Id":"a","Source":"s","Message":"m"}', "pk", ("a", "s", "INFO", "m", "pk", NOW, None)),
    ('{"id":"a","Id":"b"}', "pk", ("a", "Unknown", "INFO", "", "pk", NOW, None)),
    ('{"id":null,"Id":"b"}', "pk", "blank_id"),
    ('{"id":" "}', "pk", "blank_id"),
    ('{}', "pk", ("pk_7_900", "Unknown", "INFO", "", "pk", NOW, None)),
    ('{"ID":"b"}', None, ("none_7_900", "Unknown", "INFO", "", None, NOW, None)),
    ('{"id":"a","source":null,"Source":"s"}', "pk", ("a", "Unknown", "INFO", "", "pk", NOW, None)),
    ('{"id":"a","source":""}', "pk", ("a", "", "INFO", "", "pk", NOW, None)),
    ('{"id":"a","partitionKey":null}', "pk", ("a", "Unknown", "INFO", "", None, NOW, None)),
    ('{"id":"a","timestamp":"2026-02-13T12:00:00+02:00"}', "pk",
     ("a", "Unknown", "INFO", "", "pk", dt.datetime(2026, 2, 13, 10), None)),
    ('{"id":"a","timestamp":5}', "pk", ("a", "Unknown", "INFO", "", "pk", NOW, None)),
    ('{"id":"a","timestamp":"junk"}', "pk", ("a", "Unknown", "INFO", "", "pk", NOW, None)),
    ('{"id":"a","id":"b"}', "pk", ("b", "Unknown", "INFO", "", "pk", NOW, None)),
    ("", "pk", "blank_body"),
    ("\t", "pk", "blank_body"),
    (" 　", "pk", "blank_body"),
    ('{"id":"a",}', "pk", "malformed_json"),
    ("{'id':'a'}", "pk", "malformed_json"),
    ('{"id":"a"} x', "pk", "malformed_json"),
    ('{"id":"a"}] x', "pk", "malformed_json"),
    ('{"id":5}', "pk", "wrong_type"),
    ("[1]", "pk", "wrong_type"),
    ("null", "pk", "wrong_type"),
    ('{"id":"a","Source":"' + "x" * 101 + '"}', "pk", "too_long"),
    ('{"id":"a","Source":"' + "x" * 100 + '"}', "pk", ("a", "x" * 100, "INFO", "", "pk", NOW, None)),
    # 51 UTF-16 units from 26 characters outside the basic plane: too long a level.
    ('{"id":"a","level":"' + "\U0001F680" * 25 + 'x"}', "pk", "too_long"),
    ('{"id":"a","timestamp":"02/13/2026 10:00:00"}', "pk",
     ("a", "Unknown", "INFO", "", "pk", dt.datetime(2026, 2, 13, 10), None)),
    ('{"id":"a","timestamp":"31/31/2026 99:00"}', "pk", ("a", "Unknown", "INFO", "", "pk", NOW, None)),
]


def test_edge_envelopes(spark):
    env = _env(spark, [(b, pk) for b, pk, _ in EDGE])
    out = decode_envelopes(env, NOW).collect()
    assert len(out) == len(EDGE)
    by_body = {}
    for (body, _, want), row in zip(EDGE, out):
        if isinstance(want, str):
            assert row.poison_reason == want, body
            assert row.event_key is None and row.event_time is None
        else:
            got = (row.event_key, row.source, row.level, row.message, row.partition_key,
                   row.event_time, row.poison_reason)
            assert got == want, body
        by_body[body] = row


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_brute_force(spark, folder):
    path = f"{sf_dir(folder)}/envelopes.parquet"
    env = spark.read.schema(ENVELOPES).parquet(path)
    got = decode_envelopes(env.withColumn("log_offset", F.col("log_offset")), NOW)
    got_rows = sorted(
        (tuple(r) for r in got.select(
            "partition_id", "sequence_number", "batch_id", "event_key", "source", "level",
            "message", "partition_key", "event_time", "poison_reason").collect()),
        key=repr)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    raw = con.execute(
        "SELECT body, partition_id, partition_key, sequence_number, log_offset, batch_id "
        f"FROM read_parquet('{path}')").fetchall()
    want = []
    for body, pid, pk, seq, off, batch in raw:
        rec, reason = brute.decode(body, pk, seq, off, NOW)
        if rec is None:
            want.append((pid, seq, batch, None, None, None, None, None, None, reason))
        else:
            want.append((pid, seq, batch, rec["event_key"], rec["source"], rec["level"],
                         rec["message"], rec["partition_key"], rec["event_time"], None))
    want.sort(key=repr)
    assert len(got_rows) == len(want)
    for g, w in zip(got_rows, want):
        assert g == w
