"""The clustered table, daily latency summaries and partition key sketches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweir import schemas
from logweir.operators import clustered, latency_days
from logweir.operators import reports as R
from tests.conftest import sf_dir
from tests.oracle import duck


def _logs(spark, folder="sf0.01"):
    return spark.read.schema(schemas.EVENT_LOGS).parquet(f"{sf_dir(folder)}/event_logs.parquet")


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_clustered_lookups_open_few_files(spark, tmp_path):
    logs, root = _logs(spark), str(tmp_path / "t")
    clustered.write_clustered(logs, root, max_rows=300)
    files = sorted(clustered.read_files(spark, root).collect(),
                   key=lambda r: (r.first_source, r.first_event_time, r.last_source, r.last_event_time))
    assert sum(f.rows for f in files) == logs.count() and max(f.rows for f in files) <= 300
    for a, b in zip(files, files[1:]):
        assert (a.last_source, a.last_event_time) <= (b.first_source, b.first_event_time)
    now = logs.agg(F.max("event_time")).first()[0]
    for sources, lookback in ((["API "], None), (["burst-batch", "api"], dt.timedelta(days=3)),
                              (None, dt.timedelta(hours=6)), (["no such source"], None), ("Unknown", dt.timedelta(0))):
        got = clustered.filter_clustered(spark, root, sources, now, lookback)
        want = R.filter_logs(logs, sources, now, lookback)
        assert _sorted(got) == _sorted(want)
        if sources is not None:
            assert len(got.inputFiles()) < len(files) / 2


def test_clustering_an_empty_table(spark, tmp_path):
    clustered.write_clustered(_logs(spark).limit(0), str(tmp_path / "t"))
    assert clustered.read_files(spark, str(tmp_path / "t")).count() == 0
    assert clustered.filter_clustered(spark, str(tmp_path / "t"), ["a"]).count() == 0


def test_an_update_writes_only_days_with_new_rows(spark, tmp_path):
    logs, path = _logs(spark), tmp_path / "days"
    day = dt.date(2026, 2, 10)
    late = (F.to_date("created_at") == F.lit(day)) & (F.col("row_id") % 2 == 0)
    latency_days.write_days(logs.where(~late), str(path))
    before = {f: f.stat().st_mtime_ns for f in path.glob("stored_date=*/*.parquet")}
    latency_days.update_days(logs, logs.where(late), str(path))
    after = {f: f.stat().st_mtime_ns for f in path.glob("stored_date=*/*.parquet")}
    assert {f.parent.name for f in before.keys() ^ after.keys()} == {f"stored_date={day}"}
    summaries = spark.read.schema(latency_days.SUMMARY_SCHEMA).parquet(str(path))
    assert summaries.agg(F.sum("events")).first()[0] == logs.count()
