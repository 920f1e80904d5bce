"""From landed requests to the log and on to the stored table."""

import datetime as dt
from logweir.plans import delivery
from tests.conftest import sf_dir

NOW = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_throughput_report_has_every_delivery_batch(spark):
    base = sf_dir("sf0.01")
    report = delivery.ingest_throughput_report(spark, base).collect()
    envelopes = spark.read.parquet(f"{base}/envelopes.parquet")
    assert sum(r.received for r in report) == envelopes.count()
    assert len(report) == envelopes.select("batch_id").distinct().count()
    assert all(r.consumer_id is None or r.attempts > 0 for r in report)
