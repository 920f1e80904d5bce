"""Run bottlenecks and tier sizing against plain loops over the rows."""

import datetime as dt

import pytest

from logweir import schemas
from logweir.operators import decode as D
from logweir.operators import sizing
from logweir.plans.common import table


def _ms(time):
    return int((time - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1))


def _runs_of(runs, source, event_time):
    return [r.run_id for r in runs if source.rstrip(" ").lower() in {s.rstrip(" ").lower() for s in r.sources}
            and r.started_at <= event_time <= r.started_at + dt.timedelta(seconds=r.planned_seconds)]


def test_runs_without_rows(spark):
    runs = spark.createDataFrame([("r", "steady", dt.datetime(2026, 2, 3), 60, ["a"], 1, 1, None)], schemas.RUNS)
    logs = spark.createDataFrame([], schemas.EVENT_LOGS)
    log = D.classify_envelopes(spark.createDataFrame([], schemas.ENVELOPES), "2026-02-03 00:00:00")
    assert sizing.store_sizing(logs, runs).count() == 0
    found = sizing.run_bottlenecks(log, spark.createDataFrame([], schemas.DELIVERIES), runs).collect()
    assert [tuple(r) for r in found] == [("r", 0, None, None, None, None, None)]
