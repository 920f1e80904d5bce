"""Plans over the delivered log: decoding, poison, audits, replay, retention, archive.

Parameters: ``now`` for decoding is the latest enqueue time in the log;
``replay_from`` starts at the start of the most recent run; retention keeps one
day before the latest enqueue time.  Writing plans use fresh folders under the
session's checkpoint root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators import consumers as C
from logweir.operators import decode as D
from logweir.operators import delivery as V
from logweir.plans.common import landed, latest_enqueue_time, scalar, table
from logweir.session import work_dir
from logweir.sources import files
from logweir.sources.stored import run_key


def _classified(spark: SparkSession, base_dir: str) -> DataFrame:
    now = latest_enqueue_time(spark, base_dir)
    return D.classify_envelopes(landed(spark, base_dir, "envelopes"), now)


def decode_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every envelope decoded to a record or a poison reason."""
    now = latest_enqueue_time(spark, base_dir)
    return D.decode_envelopes(landed(spark, base_dir, "envelopes"), now)


def poison_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Poison envelopes per partition and reason, with their share."""
    return V.poison_summary(_classified(spark, base_dir))


def poison_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every poison envelope to the quarantine, with the per-batch counts
    that key it by delivery batch, then read the quarantine back."""
    from logweir.operators import ingest as I
    from logweir.operators import store as S
    targets = I.IngestTargets.under(work_dir(spark, "quarantine", fresh=True))
    classified = _classified(spark, base_dir)
    key = run_key()
    I.write_run(D.poison_of(classified), targets.quarantine, key)
    I.write_run(S.batch_metrics(classified, table(spark, base_dir, "event_logs")).coalesce(1),
                targets.metrics, key)
    return I.read_quarantine(spark, targets)


def delivery_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: delivered keys, those stored, those missing."""
    return V.delivery_reconciliation(_classified(spark, base_dir),
                                     table(spark, base_dir, "event_logs"))


def partition_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: log-to-store lag of its delivered events that were stored."""
    return V.partition_lag(_classified(spark, base_dir), table(spark, base_dir, "event_logs"))


def redelivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: redelivered messages, exact repeats and producer retries."""
    return V.redelivery_audit(table(spark, base_dir, "envelopes"))


REDELIVERY_AUDIT_SQL = """
WITH w AS (SELECT partition_id, count(*) AS delivered_rows FROM envelopes GROUP BY 1),
     d AS (SELECT partition_id, count(*) AS distinct_rows
           FROM (SELECT DISTINCT * FROM envelopes) GROUP BY 1),
     m AS (SELECT partition_id, count(*) AS messages,
                  count(*) FILTER (WHERE nb > 1) AS redelivered_messages
           FROM (SELECT partition_id, sequence_number, count(DISTINCT batch_id) AS nb
                 FROM envelopes GROUP BY 1, 2) GROUP BY 1),
     r AS (SELECT partition_id, count(*) FILTER (WHERE ns > 1) AS retried_bodies
           FROM (SELECT partition_id, body, count(DISTINCT sequence_number) AS ns
                 FROM envelopes
                 WHERE body IS NOT NULL AND NOT regexp_matches(body,
                   '^[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*$')
                 GROUP BY 1, 2) GROUP BY 1)
SELECT w.partition_id, w.delivered_rows, coalesce(m.messages, 0) AS messages,
       coalesce(m.redelivered_messages, 0) AS redelivered_messages,
       w.delivered_rows - d.distinct_rows AS exact_repeat_rows,
       coalesce(r.retried_bodies, 0) AS retried_bodies
FROM w JOIN d USING (partition_id) LEFT JOIN m USING (partition_id)
     LEFT JOIN r USING (partition_id)
"""


def partition_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: peak rates against capacity, hot flag, partitions needed."""
    return V.partition_load(table(spark, base_dir, "envelopes"))


PARTITION_LOAD_SQL = """
WITH msg AS (SELECT partition_id, sequence_number, arg_min(enqueued_at, enqueued_at) AS t,
                    arg_min(octet_length(encode(body)), enqueued_at) AS bytes
             FROM envelopes GROUP BY 1, 2),
     ps AS (SELECT partition_id, t - to_microseconds(epoch_us(t) % 1000000) AS s,
                   count(*) AS e, coalesce(sum(bytes), 0) AS b FROM msg GROUP BY 1, 2),
     pp AS (SELECT partition_id, max(e) AS pe, CAST(max(b) AS BIGINT) AS pb FROM ps GROUP BY 1),
     tot AS (SELECT max(e) AS pe, max(b) AS pb
             FROM (SELECT s, sum(e) AS e, sum(b) AS b FROM ps GROUP BY s))
SELECT partition_id, pe AS peak_events_per_sec, pb AS peak_bytes_per_sec,
       100.0::DOUBLE * greatest(pe / 1000.0::DOUBLE, pb / 1000000.0::DOUBLE) AS utilisation_pct,
       100.0::DOUBLE * greatest(pe / 1000.0::DOUBLE, pb / 1000000.0::DOUBLE) > 80 AS hot,
       CAST((SELECT greatest((pe * 6 + 4999) // 5000, (pb * 6 + 4999999) // 5000000) FROM tot)
            AS INTEGER) AS partitions_needed
FROM pp
"""


def consumer_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute: active consumer instances against event rate and log lag."""
    return C.consumer_scaling(table(spark, base_dir, "envelopes"), table(spark, base_dir, "deliveries"))


CONSUMER_SCALING_SQL = """
WITH a AS (SELECT batch_id, finished_at, consumer_id FROM deliveries WHERE finished_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY finished_at, attempt_id) = 1),
     e AS (SELECT a.*, epoch_us(finished_at) // 1000 - epoch_us(enqueued_at) // 1000 AS lag FROM envelopes JOIN a USING (batch_id))
SELECT date_trunc('minute', finished_at) AS minute, count(DISTINCT batch_id) AS batches,
       count(DISTINCT consumer_id) AS active_consumers, count(*) AS events,
       count(*) / count(DISTINCT consumer_id)::DOUBLE AS events_per_consumer,
       CAST(sum(lag) // count(*) AS BIGINT) AS avg_lag_ms, max(lag) AS max_lag_ms
FROM e GROUP BY 1
"""


def ingest_throughput_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery batch: its counts, attempts, duration and rates, by consumer."""
    from logweir.operators import store as S
    metrics = S.batch_metrics(_classified(spark, base_dir), table(spark, base_dir, "event_logs"))
    return C.ingest_throughput_report(metrics, table(spark, base_dir, "deliveries"))


def fallback_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages without an id that the store would take for copies of each other."""
    return V.fallback_key_collisions(_classified(spark, base_dir))


def _latest_run_start(spark: SparkSession, base_dir: str):
    runs = table(spark, base_dir, "runs")
    return scalar(runs.orderBy(F.col("started_at").desc(), F.col("run_id"))
                  .select("started_at").limit(1))


def replay_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelopes from the start of the most recent run onward."""
    return V.replay_from(table(spark, base_dir, "envelopes"), _latest_run_start(spark, base_dir))


REPLAY_FROM_SQL = """
SELECT * FROM envelopes
WHERE enqueued_at >= (SELECT started_at FROM runs ORDER BY started_at DESC, run_id LIMIT 1)
"""


def archive_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the log by partition and enqueue date; read it back."""
    path = work_dir(spark, "archive", fresh=True)
    files.write_archive(table(spark, base_dir, "envelopes"), path)
    return files.read_archive(spark, path)


ARCHIVE_ENVELOPES_SQL = """
SELECT *, CAST(enqueued_at AT TIME ZONE 'UTC' AS DATE) AS enqueued_date FROM envelopes
"""


def apply_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep one day of the log before its latest enqueue time; older dates are removed."""
    now = latest_enqueue_time(spark, base_dir)
    env = table(spark, base_dir, "envelopes")
    if now is None:
        return env
    kept = files.keep_since(env, V.retention_cutoff(now, days=1))
    return V.apply_retention(kept, now, days=1).select(*env.columns)


APPLY_RETENTION_SQL = """
SELECT * FROM envelopes
WHERE enqueued_at >= (SELECT max(enqueued_at) FROM envelopes) - INTERVAL 1 DAY
"""
