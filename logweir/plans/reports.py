"""Report plans over the stored table, each with its DuckDB statement.

Parameters: reports that take ``sources`` run over every row (no run filter);
``run_summary`` reports the most recent generator run; ``pending_events``
looks at the end of the most recent run; ``filter_logs`` keeps six hours
before the latest event time; ``lookup_logs`` fetches level ``Error``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import alerts
from logweir.operators import reports as R
from logweir.plans.common import (
    latest_event_time, latest_generator_run, latest_run_end, table,
)

# DuckDB spellings of the shared rules: spans count boundaries crossed,
# comparisons fold case and trailing spaces.
def _ms(a: str, b: str) -> str:
    return f"(epoch_us({b}) // 1000 - epoch_us({a}) // 1000)"


def _sec(a: str, b: str) -> str:
    return f"(epoch_us({b}) // 1000000 - epoch_us({a}) // 1000000)"


def _floor(ts: str, seconds: int, origin_us: int = 0) -> str:
    width = seconds * 1_000_000
    return f"({ts} - to_microseconds((epoch_us({ts}) - {origin_us}) % {width}))"


def _tmean(x: str) -> str:
    return f"CAST(sum({x}) // nullif(count({x}), 0) AS BIGINT)"


_E2E = _ms("event_time", "created_at")
_PROD = _ms("event_time", "enqueued_at")
_CONS = _ms("enqueued_at", "created_at")
_Y2K_US = 946_684_800_000_000


def baseline_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in the stored table before a run."""
    return R.baseline_count(table(spark, base_dir, "event_logs"))


BASELINE_COUNT_SQL = "SELECT count(*) AS baseline_count FROM event_logs"


def ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events accepted: count, first/last event time, span and rate."""
    return R.ingest_summary(table(spark, base_dir, "event_logs"))


INGEST_SUMMARY_SQL = f"""
SELECT total_events, first_event, last_event, duration_sec,
       CASE WHEN duration_sec <> 0 THEN total_events / duration_sec END AS avg_events_per_sec
FROM (SELECT count(*) AS total_events, min(event_time) AS first_event,
             max(event_time) AS last_event,
             {_sec('min(event_time)', 'max(event_time)')} AS duration_sec
      FROM event_logs)
"""


def ingest_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source group: count, first/last event time, span and rate."""
    return R.ingest_by_source(table(spark, base_dir, "event_logs"))


INGEST_BY_SOURCE_SQL = f"""
SELECT source, event_count, first_event, last_event, duration_sec,
       CASE WHEN duration_sec <> 0 THEN event_count / duration_sec END AS evt_per_sec
FROM (SELECT min(source) AS source, count(*) AS event_count,
             min(event_time) AS first_event, max(event_time) AS last_event,
             {_sec('min(event_time)', 'max(event_time)')} AS duration_sec
      FROM event_logs GROUP BY lower(rtrim(source)))
"""


def landing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows stored: count, first/last insert time and span."""
    return R.landing_summary(table(spark, base_dir, "event_logs"))


LANDING_SUMMARY_SQL = f"""
SELECT count(*) AS total_events, min(created_at) AS first_insert,
       max(created_at) AS last_insert,
       {_sec('min(created_at)', 'max(created_at)')} AS drain_duration_seconds
FROM event_logs
"""


def landing_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source group: stored rows, first and last insert time."""
    return R.landing_by_source(table(spark, base_dir, "event_logs"))


LANDING_BY_SOURCE_SQL = """
SELECT min(source) AS source, count(*) AS event_count,
       min(created_at) AS first_insert, max(created_at) AS last_insert
FROM event_logs GROUP BY lower(rtrim(source))
"""


def throughput_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per 10-second bucket of insert time, with the rate per second."""
    return R.throughput_buckets(table(spark, base_dir, "event_logs"), seconds=10,
                                clock="created_at")


THROUGHPUT_BUCKETS_SQL = f"""
SELECT {_floor('created_at', 10, _Y2K_US)} AS bucket_start, count(*) AS events,
       count(*) / 10.0::DOUBLE AS events_per_sec
FROM event_logs WHERE created_at IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def throughput_per_second(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows stored in each whole second."""
    return R.throughput_per_second(table(spark, base_dir, "event_logs"))


THROUGHPUT_PER_SECOND_SQL = f"""
SELECT {_floor('created_at', 1)} AS second_start, count(*) AS events_inserted
FROM event_logs WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def duplicate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total rows, distinct business keys and surplus rows."""
    return R.duplicate_audit(table(spark, base_dir, "event_logs"))


DUPLICATE_AUDIT_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT lower(rtrim(event_key))) AS unique_events,
       count(*) - count(DISTINCT lower(rtrim(event_key))) AS duplicate_rows
FROM event_logs
"""


def duplicate_key_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business keys stored on more than one row."""
    return R.duplicate_key_count(table(spark, base_dir, "event_logs"))


DUPLICATE_KEY_COUNT_SQL = """
SELECT count(*) FILTER (WHERE n > 1) AS duplicate_count
FROM (SELECT count(*) AS n FROM event_logs GROUP BY lower(rtrim(event_key)))
"""


def latency_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-to-end latency summary with legs, wall-clock span and effective rate."""
    return R.latency_summary(table(spark, base_dir, "event_logs"))


LATENCY_SUMMARY_SQL = f"""
SELECT total_events, avg_e2e_ms, min_e2e_ms, max_e2e_ms, avg_producer_ms, avg_consumer_ms,
       first_event_created, last_event_inserted, wall_clock_seconds,
       CASE WHEN wall_clock_seconds > 0
            THEN CAST(((20 * total_events + wall_clock_seconds) // (2 * wall_clock_seconds)) * 0.1
                      AS DECIMAL(10,1))
            WHEN wall_clock_seconds < 0
            THEN CAST(-((20 * total_events - wall_clock_seconds) // (-2 * wall_clock_seconds)) * 0.1
                      AS DECIMAL(10,1)) END AS effective_events_per_sec
FROM (SELECT count(*) AS total_events, {_tmean(_E2E)} AS avg_e2e_ms,
             min({_E2E}) AS min_e2e_ms, max({_E2E}) AS max_e2e_ms,
             {_tmean(_PROD)} AS avg_producer_ms, {_tmean(_CONS)} AS avg_consumer_ms,
             min(event_time) AS first_event_created, max(created_at) AS last_event_inserted,
             {_sec('min(event_time)', 'max(created_at)')} AS wall_clock_seconds
      FROM event_logs)
"""


def latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interpolated P50/P95/P99 of end-to-end ms over all rows."""
    return R.latency_percentiles(table(spark, base_dir, "event_logs"))


LATENCY_PERCENTILES_SQL = f"""
SELECT quantile_cont({_E2E}, 0.5) AS p50_e2e_ms, quantile_cont({_E2E}, 0.95) AS p95_e2e_ms,
       quantile_cont({_E2E}, 0.99) AS p99_e2e_ms
FROM event_logs HAVING count(*) > 0
"""


def latency_sample_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample size, average and interpolated percentiles over stored rows."""
    return R.latency_sample_report(table(spark, base_dir, "event_logs"))


LATENCY_SAMPLE_REPORT_SQL = f"""
SELECT count(*) AS sample_size, {_tmean(_E2E)} AS avg_e2e_latency_ms,
       quantile_cont({_E2E}, 0.5) AS p50_e2e_ms, quantile_cont({_E2E}, 0.95) AS p95_e2e_ms,
       quantile_cont({_E2E}, 0.99) AS p99_e2e_ms
FROM event_logs WHERE created_at IS NOT NULL
"""


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, average end-to-end ms and wall-clock seconds of the latest generator run."""
    run_id = latest_generator_run(spark, base_dir)
    return R.run_summary(table(spark, base_dir, "event_logs"), run_id)


RUN_SUMMARY_SQL = f"""
WITH r AS (SELECT run_id FROM runs WHERE kind = 'generator'
           ORDER BY started_at DESC, run_id LIMIT 1)
SELECT (SELECT run_id FROM r) AS run_id, count(*) AS total_events,
       {_tmean(_E2E)} AS avg_e2e_ms,
       {_sec('min(event_time)', 'max(created_at)')} AS wall_clock_seconds
FROM event_logs WHERE lower(rtrim(source)) = (SELECT lower(rtrim(run_id)) FROM r)
"""


def drain_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert span and drain beyond a 150-second test, over all rows."""
    return R.drain_estimate(table(spark, base_dir, "event_logs"), test_seconds=150)


DRAIN_ESTIMATE_SQL = f"""
SELECT first_insert, last_insert, total_seconds,
       CASE WHEN total_seconds IS NOT NULL THEN greatest(total_seconds - 150, 0) END
         AS estimated_drain_seconds
FROM (SELECT min(created_at) AS first_insert, max(created_at) AS last_insert,
             {_sec('min(created_at)', 'max(created_at)')} AS total_seconds FROM event_logs)
"""


def latency_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source group: latency summary, legs and interpolated percentiles."""
    return R.latency_by_source(table(spark, base_dir, "event_logs"))


LATENCY_BY_SOURCE_SQL = f"""
SELECT min(source) AS source, count(*) AS events, {_tmean(_E2E)} AS avg_ms,
       min({_E2E}) AS min_ms, max({_E2E}) AS max_ms,
       {_tmean(_PROD)} AS avg_producer_ms, {_tmean(_CONS)} AS avg_consumer_ms,
       {_sec('min(event_time)', 'max(created_at)')} AS wall_s,
       quantile_cont({_E2E}, 0.5) AS p50, quantile_cont({_E2E}, 0.95) AS p95,
       quantile_cont({_E2E}, 0.99) AS p99
FROM event_logs GROUP BY lower(rtrim(source))
"""


def event_latencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored row: end-to-end, producer and consumer milliseconds."""
    return R.event_latencies(table(spark, base_dir, "event_logs"))


EVENT_LATENCIES_SQL = f"""
SELECT row_id, {_E2E} AS e2e_ms, {_PROD} AS producer_ms, {_CONS} AS consumer_ms
FROM event_logs
"""

FILTER_LOOKBACK = dt.timedelta(hours=6)


def filter_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with event time in the six hours before the latest event time."""
    now = latest_event_time(spark, base_dir)
    return R.filter_logs(table(spark, base_dir, "event_logs"), sources=None, now=now,
                         lookback=FILTER_LOOKBACK)


FILTER_LOGS_SQL = """
SELECT * FROM event_logs
WHERE event_time > (SELECT max(event_time) FROM event_logs) - INTERVAL 6 HOUR
"""


def lookup_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of level Error (any case), newest first."""
    return R.lookup_logs(table(spark, base_dir, "event_logs"), level="Error")


LOOKUP_LOGS_SQL = """
SELECT * FROM event_logs WHERE lower(rtrim(level)) = 'error'
ORDER BY event_time DESC, row_id
"""


def latest_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 newest stored events."""
    return R.latest_logs(table(spark, base_dir, "event_logs"), n=100)


LATEST_LOGS_SQL = """
SELECT * FROM event_logs ORDER BY event_time DESC, row_id LIMIT 100
"""


def pending_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events accepted but not yet in the log at the end of the latest run."""
    as_of = latest_run_end(spark, base_dir)
    return R.pending_events(table(spark, base_dir, "event_logs"), as_of)


PENDING_EVENTS_SQL = """
WITH t AS (SELECT started_at + to_seconds(planned_seconds) AS as_of FROM runs
           ORDER BY started_at DESC, run_id LIMIT 1)
SELECT (SELECT as_of FROM t) AS as_of,
       count(*) FILTER (WHERE event_time <= (SELECT as_of FROM t)
                        AND (enqueued_at IS NULL OR enqueued_at > (SELECT as_of FROM t)))
         AS pending
FROM event_logs
"""


def level_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows per source group and level group."""
    return R.level_breakdown(table(spark, base_dir, "event_logs"))


LEVEL_BREAKDOWN_SQL = """
SELECT min(source) AS source, min(level) AS level, count(*) AS rows
FROM event_logs GROUP BY lower(rtrim(source)), lower(rtrim(level))
"""


def source_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each source group's percentage of stored rows."""
    return R.source_share(table(spark, base_dir, "event_logs"))


SOURCE_SHARE_SQL = """
SELECT min(source) AS source, count(*) AS rows,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM event_logs) AS share_pct
FROM event_logs GROUP BY lower(rtrim(source))
"""


def message_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored messages grouped by their first line without its numbers and ids."""
    return R.message_patterns(table(spark, base_dir, "event_logs"))


MESSAGE_PATTERNS_SQL = """
SELECT regexp_replace(regexp_extract(message, '^[^\\n\\r]*'), '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern,
       count(*) AS rows, count(*) FILTER (lower(rtrim(level)) = 'error') AS error_rows,
       count(DISTINCT lower(rtrim(source))) AS sources, min(event_time) AS first_seen,
       max(event_time) AS last_seen, arg_min(message, row_id) AS example
FROM event_logs GROUP BY 1
"""


def lag_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute of insert time: rows, rate, and log-to-store lag."""
    return R.lag_per_minute(table(spark, base_dir, "event_logs"), clock="created_at")


LAG_PER_MINUTE_SQL = f"""
SELECT {_floor('created_at', 60)} AS minute, count(*) AS rows,
       count(*) / 60.0::DOUBLE AS rows_per_sec, {_tmean(_CONS)} AS avg_lag_ms,
       max({_CONS}) AS max_lag_ms
FROM event_logs WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def run_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak second/minute, spans, rates, drain and distinct keys over all rows."""
    return R.run_profile(table(spark, base_dir, "event_logs"))


RUN_PROFILE_SQL = f"""
WITH s AS (SELECT {_floor('created_at', 1)} AS sec, count(*) AS n FROM event_logs
           WHERE created_at IS NOT NULL GROUP BY 1),
     m AS (SELECT {_floor('sec', 60)} AS mi, sum(n) AS n FROM s GROUP BY 1),
     t AS (SELECT count(*) AS rows,
                  {_sec('min(enqueued_at)', 'max(enqueued_at)')} AS enq,
                  {_sec('min(created_at)', 'max(created_at)')} AS ins,
                  count(DISTINCT partition_key) AS dk FROM event_logs)
SELECT rows, (SELECT max(n) FROM s) AS peak_second,
       CAST((SELECT max(n) FROM m) AS BIGINT) AS peak_minute,
       enq AS enqueue_span_s, ins AS insert_span_s,
       CASE WHEN enq <> 0 THEN rows / enq END AS in_rate,
       CASE WHEN ins <> 0 THEN rows / ins END AS stored_rate,
       ins - enq AS drain_s, dk AS distinct_partition_keys
FROM t
"""


def backlog_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backlog (enqueued minus stored, cumulated) per 60-second bucket."""
    return R.backlog_over_time(table(spark, base_dir, "event_logs"), seconds=60)


BACKLOG_OVER_TIME_SQL = f"""
WITH r AS (SELECT * FROM event_logs WHERE enqueued_at IS NOT NULL),
     u AS (SELECT {_floor('enqueued_at', 60)} AS b, 1 AS e, 0 AS s FROM r
           UNION ALL
           SELECT {_floor('created_at', 60)} AS b, 0 AS e, 1 AS s FROM r
           WHERE created_at IS NOT NULL),
     g AS (SELECT b, CAST(sum(e) AS BIGINT) AS enqueued, CAST(sum(s) AS BIGINT) AS stored
           FROM u GROUP BY b)
SELECT b AS bucket_start, enqueued, stored,
       CAST(sum(enqueued - stored) OVER (ORDER BY b ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS backlog
FROM g ORDER BY b
"""


def partition_key_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partition keys ranked by stored volume."""
    return R.partition_key_skew(table(spark, base_dir, "event_logs"))


PARTITION_KEY_SKEW_SQL = """
SELECT partition_key, count(*) AS rows,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM event_logs) AS share_pct,
       rank() OVER (ORDER BY count(*) DESC) AS rank
FROM event_logs GROUP BY partition_key
"""


def approx_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source group: approximate P50/P95/P99 of end-to-end ms."""
    return R.approx_latency_percentiles(table(spark, base_dir, "event_logs"))


def approx_distinct_partition_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source group: estimated distinct partition keys."""
    return R.approx_distinct_partition_keys(table(spark, base_dir, "event_logs"))


def alert_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every past alert on latency, request errors and partition utilisation."""
    return alerts.alert_history(*(table(spark, base_dir, name) for name in ("event_logs", "samples", "envelopes")))


ALERT_HISTORY_SQL = """
WITH msg AS (SELECT partition_id, arg_min(enqueued_at, enqueued_at) AS t,
                    arg_min(octet_length(encode(body)), enqueued_at) AS bytes
             FROM envelopes GROUP BY partition_id, sequence_number),
     sec AS (SELECT partition_id, date_trunc('second', t) AS s,
                    100.0::DOUBLE * greatest(count(*) / 1000.0::DOUBLE, sum(bytes) / 1000000.0::DOUBLE) AS u
             FROM msg GROUP BY 1, 2),
     v AS (SELECT 'latency' AS rule, date_trunc('minute', created_at) AS m, 2000 AS most,
                  avg(epoch_us(created_at) // 1000 - epoch_us(event_time) // 1000) AS value
           FROM event_logs GROUP BY 2
           UNION ALL SELECT 'errors', date_trunc('minute', started_at), 1,
                  100.0::DOUBLE * count(*) FILTER (WHERE NOT ok) / count(*) FROM samples GROUP BY 2
           UNION ALL SELECT 'utilisation', date_trunc('minute', s), 80, max(u) FROM sec GROUP BY 2),
     i AS (SELECT rule, m, value, epoch_us(m) // 60000000
                  - row_number() OVER (PARTITION BY rule ORDER BY m) AS island
           FROM v WHERE value > most)
SELECT rule, min(m) AS started_at, max(m) + INTERVAL 1 MINUTE AS ended_at, count(*) AS minutes,
       max(value) AS worst
FROM i GROUP BY rule, island
"""
