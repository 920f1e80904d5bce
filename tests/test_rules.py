"""The semantic rules every report relies on, on small tables built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from logweir import schemas
from logweir.operators import delivery as V
from logweir.operators import reports as R

T0 = dt.datetime(2026, 2, 2, 0, 0, 0)


def _logs(spark, rows):
    """rows: (row_id, source, event_time, enqueued_at, created_at)."""
    full = [(rid, f"k{rid}", src, "INFO", "m", None, et, eq, ca, None)
            for rid, src, et, eq, ca in rows]
    return spark.createDataFrame(full, schemas.EVENT_LOGS)


def test_spans_count_boundaries_crossed(spark):
    a = T0 + dt.timedelta(microseconds=999_900)
    b = T0 + dt.timedelta(seconds=1, microseconds=100)
    df = _logs(spark, [(1, "s", a, a, b)])
    r = R.event_latencies(df).first()
    assert r.e2e_ms == 1
    assert R.latency_summary(df).first().wall_clock_seconds == 1


def test_integer_means_truncate_toward_zero(spark):
    pos = _logs(spark, [(1, "s", T0, None, T0 + dt.timedelta(milliseconds=1)),
                        (2, "s", T0, None, T0 + dt.timedelta(milliseconds=2))])
    neg = _logs(spark, [(1, "s", T0, None, T0 - dt.timedelta(milliseconds=3)),
                        (2, "s", T0, None, T0 - dt.timedelta(milliseconds=4))])
    assert R.latency_summary(pos).first().avg_e2e_ms == 1
    assert R.latency_summary(neg).first().avg_e2e_ms == -3


def test_zero_span_gives_null_rate(spark):
    df = _logs(spark, [(i, "s", T0, T0, T0) for i in range(5)])
    assert R.ingest_summary(df).first().avg_events_per_sec is None
    assert R.latency_summary(df).first().effective_events_per_sec is None


def test_effective_rate_rounds_half_up(spark):
    # 1 event over 8 s is 0.125/s: 0.1 to one decimal; 5 events over 4 s is 1.25: 1.3.
    one = _logs(spark, [(1, "s", T0, None, T0 + dt.timedelta(seconds=8))])
    five = _logs(spark, [(i, "s", T0, None, T0 + dt.timedelta(seconds=4)) for i in range(5)])
    assert str(R.latency_summary(one).first().effective_events_per_sec) == "0.1"
    assert str(R.latency_summary(five).first().effective_events_per_sec) == "1.3"


def test_buckets_align_to_2000(spark):
    t = dt.datetime(2026, 2, 2, 0, 0, 17, 500_000)
    df = _logs(spark, [(1, "s", t, t, t)])
    for seconds, start in [(10, dt.datetime(2026, 2, 2, 0, 0, 10)),
                           (7, None)]:
        got = R.throughput_buckets(df, seconds=seconds).first().bucket_start
        epoch = dt.datetime(2000, 1, 1)
        if start is None:
            offset = (t - epoch).total_seconds() // seconds * seconds
            start = epoch + dt.timedelta(seconds=offset)
        assert got == start


def test_sources_fold_case_and_trailing_spaces(spark):
    df = _logs(spark, [(1, "Burst", T0, T0, T0), (2, "burst  ", T0, T0, T0),
                       (3, "BURST", T0, T0, T0), (4, " burst", T0, T0, T0)])
    got = {r.source: r.event_count for r in R.ingest_by_source(df).collect()}
    assert got == {"BURST": 3, " burst": 1}
    assert R.ingest_summary(df, sources=["burst"]).first().total_events == 3


def test_run_8_published_rates(spark):
    # 4,204,000 rows enqueued over 122 s and stored over 229 s.
    n = 4_204_000
    t0 = F.lit(T0)
    df = spark.range(n).select(
        F.col("id").alias("row_id"), F.lit("k").alias("event_key"), F.lit("spike").alias("source"),
        F.lit("INFO").alias("level"), F.lit("m").alias("message"),
        F.lit(None).cast("string").alias("partition_key"), t0.alias("event_time"),
        (t0 + F.make_interval(secs=(F.col("id") % 123).cast("decimal(18,6)"))).alias("enqueued_at"),
        (t0 + F.make_interval(secs=(F.col("id") % 230).cast("decimal(18,6)"))).alias("created_at"),
        F.lit(None).cast("long").alias("sequence_number"))
    r = R.run_profile(df).first()
    assert (r.enqueue_span_s, r.insert_span_s, r.drain_s) == (122, 229, 107)
    assert round(r.in_rate) == 34_459 and round(r.stored_rate) == 18_358


def test_run_6_peak_minute(spark):
    # Rows stored per minute 947,435; 1,700,105; 1,165,598.
    counts = [947_435, 1_700_105, 1_165_598]
    frames = [spark.range(c).select(F.lit(T0 + dt.timedelta(minutes=i, seconds=5)).alias("created_at"))
              for i, c in enumerate(counts)]
    df = frames[0].unionByName(frames[1]).unionByName(frames[2])
    logs = df.select(F.lit(1).cast("long").alias("row_id"), F.lit("k").alias("event_key"),
                     F.lit("s").alias("source"), F.lit("INFO").alias("level"),
                     F.lit("m").alias("message"), F.lit(None).cast("string").alias("partition_key"),
                     F.col("created_at").alias("event_time"), F.col("created_at").alias("enqueued_at"),
                     "created_at", F.lit(None).cast("long").alias("sequence_number"))
    per_minute = R.lag_per_minute(logs).collect()
    assert sum(r.rows for r in per_minute) == 3_813_138
    assert int(max(r.rows_per_sec for r in per_minute)) == 28_335


def test_partitions_needed_for_20k_events_of_1kb(spark):
    # 20,000 made-up messages of 1,000 bytes enqueued within one second over 24 partitions.
    df = spark.range(20_000).select(
        F.repeat(F.lit("x"), 1000).alias("body"), (F.col("id") % 24).cast("int").alias("partition_id"),
        F.lit(None).cast("string").alias("partition_key"), F.col("id").alias("sequence_number"),
        F.col("id").alias("log_offset"), F.lit(T0).alias("enqueued_at"),
        F.lit("c").alias("correlation_id"), F.lit(1).cast("long").alias("batch_id"))
    rows = V.partition_load(df).collect()
    assert {r.partitions_needed for r in rows} == {24}
    # About 834 events/s per partition: 83% of a partition, above the 80% mark.
    assert all(r.hot and 83 < r.utilisation_pct < 84 for r in rows)


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, parts):
    from tests.conftest import sf_dir
    logs = spark.read.schema(schemas.EVENT_LOGS).parquet(f"{sf_dir('odd')}/event_logs.parquet")
    base = R.latency_by_source(logs).collect()
    other = R.latency_by_source(logs.repartition(parts)).collect()
    key = lambda r: r.source
    assert sorted(base, key=key) == sorted(other, key=key)


def test_iso_forms_of_event_times(spark):
    from pyspark.sql import functions as F
    from logweir.operators.decode import ISO_PATTERN, iso_normalized
    forms = {
        "2026-02-03": "2026-02-03 00:00:00", "2026-02-03T04:05Z": "2026-02-03 04:05:00",
        "2026-02-03T04:05:06+02": "2026-02-03 02:05:06", "2026-02-03T04:05:06-0130": "2026-02-03 05:35:06",
        "20260203T040506Z": "2026-02-03 04:05:06", "2026-02-03T04:05:06,25": "2026-02-03 04:05:06.25",
        "2026-02-03T04:05:06.123456789012+00:00": "2026-02-03 04:05:06.123456", "2026-02-30": None,
        "2026-02-03 04:05": None, "12": None,
    }
    text = F.col("text")
    rows = spark.createDataFrame([(f,) for f in forms], "text string").select("text", F.when(
        text.rlike(ISO_PATTERN), iso_normalized(text)).try_cast("timestamp").cast("string").alias("time")).collect()
    assert {r.text: r.time for r in rows} == forms


def test_text_times_are_utc_in_any_local_zone():
    import datetime as dt
    from logweir.functions.clock import as_datetime
    assert as_datetime("2026-02-03 04:05:06") == dt.datetime(2026, 2, 3, 4, 5, 6, tzinfo=dt.timezone.utc)
