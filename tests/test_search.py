"""Word search, erasure and reader positions."""

import datetime as dt

import pytest
from logweir.operators import erasure, search
from logweir.plans import streams
from logweir.plans.common import table
from logweir.streaming import positions
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck


def test_words_are_found_whole_in_any_order_and_case(spark, tmp_path):
    # Made-up messages; two of them share a row id.
    texts = ["Invoice rejected", "invoices rejected", "re-jected invoice", None, "", "Été 2026: INVOICE, rejected!",
             "x" * 50_000 + " invoice rejected", "only invoice", "only rejected"]
    ids = [1, 2, 3, 4, 5, 6, 7, 8, 8]
    at = dt.datetime(2026, 2, 3)
    rows = spark.createDataFrame([(i, at, "s", "INFO", t) for i, t in zip(ids, texts)],
                                 "row_id long, event_time timestamp, source string, level string, message string")
    root = str(tmp_path / "index")
    search.index_rows(rows.where("row_id < 5"), root)
    search.index_rows(rows.where("row_id >= 5"), root)

    def found(text):
        return [r.row_id for r in search.search_messages(spark, root, text).collect()]

    assert found("rejected invoice") == found("INVOICE rejected, invoice") == [1, 6, 7]
    assert found("ÉTÉ") == found("2026") == [6]
    assert found("ete") == found("-- !") == found("") == []


def test_a_blank_key_is_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="blank"):
        erasure.erase_partition_key(None, None, None, " ", str(tmp_path))


def _plain_positions(env, stops):
    """Positions worked out message by message."""
    first = {}
    for r in env.select("partition_id", "sequence_number", "enqueued_at").collect():
        times = first.setdefault((r.partition_id, r.sequence_number), [])
        if r.enqueued_at is not None:
            times.append(r.enqueued_at)
    found = {}
    for reader, stop in stops.items():
        for partition in {p for p, _ in first}:
            own = [(s, min(t) if t else None) for (p, s), t in first.items() if p == partition]
            read = [s for s, t in own if stop is None or t is not None and t < stop.replace(tzinfo=None)]
            waits = [t for s, t in own if not (stop is None or t is not None and t < stop.replace(tzinfo=None))]
            found[reader, partition] = (len(read), max((s for s in read if s is not None), default=None), len(waits),
                                        min((t for t in waits if t is not None), default=None))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_positions_match_a_plain_count(spark, folder):
    got = {(r.reader, r.partition_id): tuple(r[2:]) for r in streams.reader_positions(spark, sf_dir(folder)).collect()}
    assert got == _plain_positions(table(spark, sf_dir(folder), "envelopes"), streams.STOPS)


def test_a_stopped_reader_goes_on_from_its_own_position(spark, tmp_path):
    env, root = table(spark, sf_dir("sf0.001"), "envelopes"), str(tmp_path / "log")
    positions.read_until(env, root, {"a": None, "b": dt.datetime(2026, 2, 21, tzinfo=dt.timezone.utc)})
    before = {(r.reader, r.partition_id): r for r in positions.reader_positions(spark, root, ["a", "b"]).collect()}
    assert any(r.waiting for r in before.values())
    seen = []
    positions.start_reader(spark, root, "b", lambda batch: seen.append(batch.count())).awaitTermination()
    after = {(r.reader, r.partition_id): r for r in positions.reader_positions(spark, root, ["a", "b"]).collect()}
    assert sum(seen) == sum(r.waiting for r in before.values())
    for (reader, partition), row in after.items():
        assert row.waiting == 0 and row.messages_read == after["a", partition].messages_read
        assert reader != "a" or row == before[reader, partition]
