"""Property tests: random bodies and sizes, checked against plain-Python rules."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logweir import schemas
from logweir.operators import batching as B
from logweir.operators.decode import decode_envelopes
from tests import brute

NOW = dt.datetime(2026, 3, 1)
KEYS = ["id", "Id", "ID", "source", "Source", "level", "Level", "message", "Message",
        "partitionKey", "PartitionKey", "timestamp", "Timestamp", "Metadata", "other"]
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8) | st.sampled_from(
    ["", " ", "\t", " ", "x" * 101, "\U0001F680" * 30, "2026-02-13T12:00:00+02:00",
     "02/13/2026 10:00:00", "2026-02-13", "junk", "31/31/2026 99:00"])
VALUE = st.one_of(TEXT, st.none(), st.integers(-5, 5), st.booleans(),
                  st.just({"x": 1}), st.just([1, 2]))
OBJ = st.dictionaries(st.sampled_from(KEYS), VALUE, max_size=7)


@st.composite
def body(draw):
    doc = json.dumps(draw(OBJ), ensure_ascii=draw(st.booleans()))
    how = draw(st.sampled_from(["plain", "plain", "plain", "trail", "cut", "quote", "dup", "array"]))
    if how == "trail":
        return doc + " x"
    if how == "cut":
        return doc[: max(0, len(doc) - 2)]
    if how == "quote":
        return doc.replace('"', "'")
    if how == "dup" and len(doc) > 2:
        return doc[:-1] + (", " if doc != "{}" else "") + '"id": "dup"}'
    if how == "array":
        return "[" + doc + "]"
    return doc


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(body(), st.sampled_from([None, "pk"])), min_size=1, max_size=40))
def test_decoder_agrees_with_rules(spark, rows):
    env = spark.createDataFrame(
        [(b, 1, pk, i, 100 + i, NOW, "c", 1) for i, (b, pk) in enumerate(rows)], schemas.ENVELOPES)
    got = sorted(decode_envelopes(env, NOW).collect(), key=lambda r: r.sequence_number)
    for i, ((b, pk), r) in enumerate(zip(rows, got)):
        rec, reason = brute.decode(b, pk, i, 100 + i, NOW)
        assert r.poison_reason == reason, b
        if rec is not None:
            assert (r.event_key, r.source, r.level, r.message, r.partition_key, r.event_time) == (
                rec["event_key"], rec["source"], rec["level"], rec["message"],
                rec["partition_key"], rec["event_time"]), b


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.integers(1, 30), min_size=1, max_size=25), min_size=1, max_size=6),
       st.integers(5, 40))
def test_packing_keeps_order_and_cap(spark, batches, cap):
    rows = []
    for b, sizes in enumerate(batches):
        for i, s in enumerate(sizes):
            rows.append((f"c{b}", NOW + dt.timedelta(microseconds=i), b, i, "x" * s))
    df = spark.createDataFrame(rows, "correlation_id string, event_time timestamp, "
                                     "request_id long, pos int, body string")
    got = {}
    for r in B.pack_by_bytes(df, cap).collect():
        got.setdefault(r.correlation_id, {})[r.pos] = r.send_no
    for b, sizes in enumerate(batches):
        sends = [got[f"c{b}"][i] for i in range(len(sizes))]
        assert sends == brute.pack(sizes, cap)
        labelled = [x for x in sends if x is not None]
        assert labelled == sorted(labelled)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "A", "a ", "b", "B  ", "c"]),
                          st.integers(0, 3)), min_size=1, max_size=30))
def test_ingesting_twice_equals_once(spark, deliveries):
    from logweir.operators import decode as D
    from logweir.operators import store as S
    env = spark.createDataFrame(
        [(json.dumps({"Id": k}), 1, None, i, i, NOW + dt.timedelta(seconds=t), "c", t)
         for i, (k, t) in enumerate(deliveries)], schemas.ENVELOPES)
    stored = spark.createDataFrame([], schemas.EVENT_LOGS)
    c = D.classify_envelopes(env, NOW)
    first = S.insert_if_absent(D.records_of(c), stored)
    keys = {k.rstrip(" ").lower() for k, _ in deliveries}
    assert first.count() == len(keys)
    stamped = S.stamp_rows(first, NOW, 0)
    again = S.insert_if_absent(D.records_of(c), stored.unionByName(stamped))
    assert again.count() == 0
    m = S.batch_metrics(c, stored).collect()
    assert sum(r.persisted for r in m) == len(keys)
    assert all(r.received == r.persisted + r.duplicates + r.poison for r in m)
