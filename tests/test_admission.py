import datetime as dt
import hashlib
import json

import duckdb
import pytest
from logweir.operators import batching as B
from logweir.operators.decode import decode_envelopes
from logweir.schemas import ENVELOPES, REQUESTS
from tests.conftest import sf_dir


def _requests(folder):
    path = f"{sf_dir(folder)}/requests.parquet"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return path, con.execute(
        f"SELECT request_id, producer_id, endpoint, received_at, body FROM read_parquet('{path}')"
    ).fetchall()


def _guid(request_id, pos):
    h = hashlib.md5(f"event\x1f{request_id}\x1f{pos}".encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def test_packing_edges(spark):
    def run(sizes, cap):
        rows = [("c", dt.datetime(2026, 2, 2, 0, 0, 0, i), 1, i, "x" * s)
                for i, s in enumerate(sizes)]
        df = spark.createDataFrame(rows, "correlation_id string, event_time timestamp, "
                                         "request_id long, pos int, body string")
        out = sorted(B.pack_by_bytes(df, cap).collect(), key=lambda r: r.pos)
        return [r.send_no for r in out], [r.oversize for r in out]

    assert run([4, 11, 4], 10) == ([0, None, 0], [False, True, False])
    assert run([6, 6, 6], 10) == ([0, 1, 2], [False, False, False])
    assert run([5, 5, 5], 10) == ([0, 0, 1], [False, False, False])


def test_batches_close_at_size(spark):
    t0 = dt.datetime(2026, 2, 2, 0, 0, 0)
    rows = [(i, 0, 7, t0 + dt.timedelta(microseconds=i)) for i in range(1001)]
    df = spark.createDataFrame(rows, "request_id long, pos int, producer_id int, "
                                     "event_time timestamp")
    out = B.assign_batches(df, 500, 100)
    sizes = sorted(r["count"] for r in out.groupBy("correlation_id").count().collect())
    assert sizes == [1, 500, 500]
    assert out.select("batch_no").distinct().count() == 3


def test_publish_outcomes_count_only_what_was_sent(spark):
    # Made-up sends: two of batch a with one oversize event, one of batch b.
    packed = spark.createDataFrame([("a", 1, False), ("a", 1, False), ("a", 2, True), ("b", 1, False)],
                                   "correlation_id string, send_no int, oversize boolean")
    assert sorted(map(tuple, B.publish_outcomes(packed).collect())) == [("a", 3, 2, 1, 2), ("b", 1, 1, 0, 1)]
