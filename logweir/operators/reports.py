"""Reports over the stored table.

Every report takes any (possibly pre-filtered) stored-table DataFrame.  The
ones scoped to a test run take ``sources``: labels matched against ``source``
ignoring case and trailing spaces (``None`` means every row).  Grouped reports
put sources that compare equal into one group, labelled by the least spelling.

All of them are single ``groupBy().agg()`` plans: Spark aggregates partially
on each task and shuffles only the partial results, so a source or key that
holds a large share of the rows does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import as_datetime
from logweir.functions import (
    fold, fold_in, micros_floor, millis_between, seconds_between, truncated_mean,
)
from logweir.functions.clock import Y2K_EPOCH_SECONDS

PERCENTILES = [0.5, 0.95, 0.99]
CLOCKS = ("created_at", "event_time", "enqueued_at")


def for_sources(logs: DataFrame, sources=None) -> DataFrame:
    """Rows whose source matches one of ``sources`` (all rows when ``None``)."""
    if sources is None:
        return logs
    return logs.where(fold_in("source", sources))


def with_latencies(logs: DataFrame) -> DataFrame:
    """Add ``e2e_ms``, ``producer_ms`` and ``consumer_ms``.

    End to end is event time to insert time; the producer leg ends and the
    consumer leg starts at the log's enqueue time, so both legs are null on
    rows without one.  Negative values (fast producer clocks) are kept.
    """
    return logs.withColumns({
        "e2e_ms": millis_between("event_time", "created_at"),
        "producer_ms": millis_between("event_time", "enqueued_at"),
        "consumer_ms": millis_between("enqueued_at", "created_at"),
    })


def event_latencies(logs: DataFrame) -> DataFrame:
    """Per stored row: row id and the three latencies in milliseconds."""
    return with_latencies(logs).select("row_id", "e2e_ms", "producer_ms", "consumer_ms")


def _rate(count: Column, span: Column) -> Column:
    return F.try_divide(count.cast("double"), span.cast("double"))


def _source_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_source_key", fold("source"))


def baseline_count(logs: DataFrame) -> DataFrame:
    """Row count before a run: every row, nulls and repeated keys included."""
    return logs.agg(F.count(F.lit(1)).alias("baseline_count"))


def ingest_summary(logs: DataFrame, sources=None) -> DataFrame:
    """Events accepted during a test: count, first/last event time, span, rate."""
    agg = for_sources(logs, sources).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"))
    span = seconds_between("first_event", "last_event")
    return agg.select(
        "total_events", "first_event", "last_event", span.alias("duration_sec"),
        F.when(span != 0, _rate(F.col("total_events"), span)).alias("avg_events_per_sec"))


def ingest_by_source(logs: DataFrame, sources=None) -> DataFrame:
    """Per source group: event count, first/last event time, span and rate."""
    agg = _source_group(for_sources(logs, sources)).groupBy("_source_key").agg(
        F.min("source").alias("source"),
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"))
    span = seconds_between("first_event", "last_event")
    return agg.select(
        "source", "event_count", "first_event", "last_event", span.alias("duration_sec"),
        F.when(span != 0, _rate(F.col("event_count"), span)).alias("evt_per_sec"))


def landing_summary(logs: DataFrame, sources=None) -> DataFrame:
    """Rows stored for a test: count, first/last insert time and the span."""
    agg = for_sources(logs, sources).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.min("created_at").alias("first_insert"),
        F.max("created_at").alias("last_insert"))
    return agg.select("total_events", "first_insert", "last_insert",
                      seconds_between("first_insert", "last_insert")
                      .alias("drain_duration_seconds"))


def landing_by_source(logs: DataFrame, sources=None) -> DataFrame:
    """Per source group: stored row count, first and last insert time."""
    return _source_group(for_sources(logs, sources)).groupBy("_source_key").agg(
        F.min("source").alias("source"),
        F.count(F.lit(1)).alias("event_count"),
        F.min("created_at").alias("first_insert"),
        F.max("created_at").alias("last_insert")).drop("_source_key")


def throughput_buckets(logs: DataFrame, sources=None, seconds: int = 10,
                       clock: str = "created_at") -> DataFrame:
    """Rows per fixed bucket of ``clock`` aligned to 2000-01-01 UTC, in time order.

    Empty buckets are absent; partial first and last buckets still divide by
    the full width.
    """
    if clock not in CLOCKS:
        raise ValueError(f"clock must be one of {CLOCKS}")
    rows = for_sources(logs, sources).where(F.col(clock).isNotNull())
    return (rows.groupBy(micros_floor(clock, seconds, Y2K_EPOCH_SECONDS).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("events"))
            .withColumn("events_per_sec", F.col("events") / F.lit(float(seconds)))
            .orderBy("bucket_start"))


def throughput_per_second(logs: DataFrame, sources=None) -> DataFrame:
    """Rows stored in each whole UTC second of insert time, in time order."""
    rows = for_sources(logs, sources).where(F.col("created_at").isNotNull())
    return (rows.groupBy(micros_floor("created_at", 1).alias("second_start"))
            .agg(F.count(F.lit(1)).alias("events_inserted"))
            .orderBy("second_start"))


def duplicate_audit(logs: DataFrame, sources=None) -> DataFrame:
    """Total rows, distinct business keys, and surplus rows (total - distinct).

    Keys compare ignoring case and trailing spaces; rows without a key count
    as surplus, so three rows of one key give a surplus of two.
    """
    agg = for_sources(logs, sources).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(fold("event_key")).alias("unique_events"))
    return agg.withColumn("duplicate_rows", F.col("total_rows") - F.col("unique_events"))


def duplicate_key_count(logs: DataFrame, sources=None) -> DataFrame:
    """Number of keys stored on more than one row (null keys form one group)."""
    per_key = (for_sources(logs, sources).groupBy(fold("event_key").alias("_k"))
               .agg(F.count(F.lit(1)).alias("_n")))
    return per_key.agg(F.count_if(F.col("_n") > 1).alias("duplicate_count"))


def effective_rate_1dp(count: Column, seconds: Column) -> Column:
    """``count / seconds`` rounded half up to one decimal, exactly, as decimal(10,1)."""
    s = seconds.cast("long")
    tenths = F.call_function("div", F.lit(20) * count.cast("long") + F.abs(s),
                             F.lit(2) * F.abs(s)) * F.signum(s).cast("long")
    return F.when(s != 0, (tenths.cast("decimal(18,0)") * F.lit(0.1).cast("decimal(1,1)"))
                  .cast("decimal(10,1)"))


def latency_summary(logs: DataFrame, sources=None) -> DataFrame:
    """One row of end-to-end latency for a run: count, average, extremes, legs,
    wall-clock span from first event to last insert, and effective rate."""
    agg = with_latencies(for_sources(logs, sources)).agg(
        F.count(F.lit(1)).alias("total_events"),
        truncated_mean("e2e_ms").alias("avg_e2e_ms"),
        F.min("e2e_ms").alias("min_e2e_ms"),
        F.max("e2e_ms").alias("max_e2e_ms"),
        truncated_mean("producer_ms").alias("avg_producer_ms"),
        truncated_mean("consumer_ms").alias("avg_consumer_ms"),
        F.min("event_time").alias("first_event_created"),
        F.max("created_at").alias("last_event_inserted"))
    wall = seconds_between("first_event_created", "last_event_inserted")
    return agg.select(
        "total_events", "avg_e2e_ms", "min_e2e_ms", "max_e2e_ms", "avg_producer_ms",
        "avg_consumer_ms", "first_event_created", "last_event_inserted",
        wall.alias("wall_clock_seconds"),
        effective_rate_1dp(F.col("total_events"), wall).alias("effective_events_per_sec"))


def _percentiles(col: str, probs=PERCENTILES) -> Column:
    # Exact, linearly interpolated; keeps one counter per distinct value.
    return F.percentile(F.col(col), F.array(*[F.lit(p) for p in probs]))


def latency_percentiles(logs: DataFrame, sources=None) -> DataFrame:
    """Interpolated P50/P95/P99 of end-to-end ms; no row when nothing matches."""
    agg = with_latencies(for_sources(logs, sources)).agg(
        F.count(F.lit(1)).alias("_n"), _percentiles("e2e_ms").alias("_p"))
    return agg.where(F.col("_n") > 0).select(
        F.col("_p")[0].alias("p50_e2e_ms"), F.col("_p")[1].alias("p95_e2e_ms"),
        F.col("_p")[2].alias("p99_e2e_ms"))


def latency_sample_report(logs: DataFrame, sources=None) -> DataFrame:
    """Sample size, truncated average and interpolated percentiles of end-to-end
    ms over rows with an insert time."""
    agg = (with_latencies(for_sources(logs, sources).where(F.col("created_at").isNotNull()))
           .agg(F.count(F.lit(1)).alias("sample_size"),
                truncated_mean("e2e_ms").alias("avg_e2e_latency_ms"),
                _percentiles("e2e_ms").alias("_p")))
    return agg.select("sample_size", "avg_e2e_latency_ms",
                      F.col("_p")[0].alias("p50_e2e_ms"), F.col("_p")[1].alias("p95_e2e_ms"),
                      F.col("_p")[2].alias("p99_e2e_ms"))


def run_summary(logs: DataFrame, run_id: str) -> DataFrame:
    """Count, truncated average end-to-end ms and wall-clock seconds of one run
    (rows whose source is the run id)."""
    agg = with_latencies(for_sources(logs, [run_id])).agg(
        F.count(F.lit(1)).alias("total_events"),
        truncated_mean("e2e_ms").alias("avg_e2e_ms"),
        F.min("event_time").alias("_first"), F.max("created_at").alias("_last"))
    return agg.select(F.lit(run_id).alias("run_id"), "total_events", "avg_e2e_ms",
                      seconds_between("_first", "_last").alias("wall_clock_seconds"))


def drain_estimate(logs: DataFrame, sources=None, test_seconds: int = 150) -> DataFrame:
    """First/last insert, their span, and the part of it beyond the planned test."""
    agg = for_sources(logs, sources).agg(F.min("created_at").alias("first_insert"),
                                         F.max("created_at").alias("last_insert"))
    span = seconds_between("first_insert", "last_insert")
    return agg.select(
        "first_insert", "last_insert", span.alias("total_seconds"),
        F.when(span.isNotNull(), F.greatest(span - F.lit(int(test_seconds)), F.lit(0)))
        .alias("estimated_drain_seconds"))


def latency_by_source(logs: DataFrame, sources=None) -> DataFrame:
    """Per source group: where the time goes between producer, log and store."""
    agg = _source_group(with_latencies(for_sources(logs, sources))).groupBy("_source_key").agg(
        F.min("source").alias("source"),
        F.count(F.lit(1)).alias("events"),
        truncated_mean("e2e_ms").alias("avg_ms"),
        F.min("e2e_ms").alias("min_ms"),
        F.max("e2e_ms").alias("max_ms"),
        truncated_mean("producer_ms").alias("avg_producer_ms"),
        truncated_mean("consumer_ms").alias("avg_consumer_ms"),
        F.min("event_time").alias("_first"), F.max("created_at").alias("_last"),
        _percentiles("e2e_ms").alias("_p"))
    return agg.select(
        "source", "events", "avg_ms", "min_ms", "max_ms", "avg_producer_ms", "avg_consumer_ms",
        seconds_between("_first", "_last").alias("wall_s"),
        F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"))


def approx_latency_percentiles(logs: DataFrame) -> DataFrame:
    """Per source group: row count and P50/P95/P99 of end-to-end ms, each a value
    that occurs, at the rank nearest to ``p * (n - 1)``.

    Ranks come from a histogram of the distinct latencies, so a source with very
    many rows is no larger than one with few.
    """
    hist = (_source_group(with_latencies(logs)).groupBy("_source_key", "e2e_ms")
            .agg(F.min("source").alias("source"), F.count(F.lit(1)).alias("_rows"))
            .withColumn("_c", F.when(F.col("e2e_ms").isNotNull(), F.col("_rows")).otherwise(0)))
    group = Window.partitionBy("_source_key")
    up_to = group.orderBy("e2e_ms").rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.select("*", F.sum("_c").over(up_to).alias("_cum"), F.sum("_c").over(group).alias("_n"))

    def at(p: float) -> Column:
        return F.min(F.when(F.col("_cum") > F.round(F.lit(p) * (F.col("_n") - 1)), F.col("e2e_ms")))

    p50, p95, p99 = (at(p) for p in PERCENTILES)
    return ranked.groupBy("_source_key").agg(
        F.min("source").alias("source"), F.sum("_rows").alias("events"), p50.alias("p50_ms"),
        p95.alias("p95_ms"), p99.alias("p99_ms")).drop("_source_key")


def approx_distinct_partition_keys(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source group: exact row count and a HyperLogLog++ estimate of the
    distinct non-null partition keys (relative standard deviation ``rsd``)."""
    return _source_group(logs).groupBy("_source_key").agg(
        F.min("source").alias("source"),
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("partition_key", rsd).alias("distinct_keys")).drop("_source_key")


def filter_logs(logs: DataFrame, sources=None, now=None, lookback=None,
                require_inserted: bool = False) -> DataFrame:
    """Rows of the given sources with event time strictly after ``now - lookback``.

    ``lookback`` is a ``datetime.timedelta`` (or ``None`` for no limit).
    """
    rows = for_sources(logs, sources)
    if lookback is not None:
        if now is None:
            raise ValueError("now is required with a lookback")
        # A literal bound, so the comparison reaches the Parquet scan.
        bound = as_datetime(now) - lookback
        rows = rows.where(F.col("event_time") > F.lit(bound))
    if require_inserted:
        rows = rows.where(F.col("created_at").isNotNull())
    return rows


def lookup_logs(logs: DataFrame, level: str | None = None,
                partition_key: str | None = None) -> DataFrame:
    """Rows by level and/or partition key (case and trailing spaces ignored),
    newest event first."""
    rows = logs
    if level is not None:
        rows = rows.where(fold_in("level", [level]))
    if partition_key is not None:
        rows = rows.where(fold_in("partition_key", [partition_key]))
    return rows.orderBy(F.col("event_time").desc(), F.col("row_id").asc())


def latest_logs(logs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` rows with the latest event time (ties: smaller row id first).

    Spark plans this as a per-task top-n followed by a merge of n rows per task.
    """
    return logs.orderBy(F.col("event_time").desc(), F.col("row_id").asc()).limit(int(n))


def pending_events(logs: DataFrame, as_of) -> DataFrame:
    """Events accepted at or before ``as_of`` and not yet in the log at that time."""
    t = F.lit(as_of).cast("timestamp")
    return logs.agg(
        F.count_if((F.col("event_time") <= t)
                   & (F.col("enqueued_at").isNull() | (F.col("enqueued_at") > t)))
        .alias("pending")).select(t.alias("as_of"), "pending")


def level_breakdown(logs: DataFrame) -> DataFrame:
    """Rows per (source group, level group); both fold case and trailing spaces."""
    return (logs.groupBy(fold("source").alias("_s"), fold("level").alias("_l"))
            .agg(F.min("source").alias("source"), F.min("level").alias("level"),
                 F.count(F.lit(1)).alias("rows"))
            .drop("_s", "_l"))


def source_share(logs: DataFrame) -> DataFrame:
    """Each source group's percentage of all stored rows."""
    grouped = _source_group(logs).groupBy("_source_key").agg(
        F.min("source").alias("source"), F.count(F.lit(1)).alias("rows"))
    total = logs.agg(F.count(F.lit(1)).alias("_all")).withColumn("_one", F.lit(1))
    return (grouped.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .select("source", "rows", (F.lit(100.0) * F.col("rows") / F.col("_all")).alias("share_pct")))


def message_patterns(logs: DataFrame) -> DataFrame:
    """First lines of messages with numbers and ids replaced by ``#``: how often
    each pattern was logged, how often as an error, by whom, when, and an example."""
    line = F.regexp_extract(F.coalesce("message", F.lit("")), r"^[^\n\r]*", 0)
    pattern = F.regexp_replace(line, "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", "#")
    by_source = logs.groupBy(pattern.alias("pattern"), fold("source").alias("_s")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(fold("level") == "error").alias("errors"),
        F.min("event_time").alias("first"), F.max("event_time").alias("last"),
        F.min(F.struct("row_id", "message")).alias("least"))
    return by_source.groupBy("pattern").agg(
        F.sum("n").alias("rows"), F.sum("errors").alias("error_rows"), F.count("_s").alias("sources"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.min("least")["message"].alias("example"))


def lag_per_minute(logs: DataFrame, sources=None, clock: str = "created_at") -> DataFrame:
    """Per minute of ``clock``: rows, rows/60, and log-to-store lag mean and max."""
    if clock not in ("created_at", "enqueued_at"):
        raise ValueError("clock must be created_at or enqueued_at")
    rows = for_sources(logs, sources).where(F.col(clock).isNotNull()).withColumn(
        "_lag", millis_between("enqueued_at", "created_at"))
    return (rows.groupBy(micros_floor(clock, 60).alias("minute"))
            .agg(F.count(F.lit(1)).alias("rows"), truncated_mean("_lag").alias("avg_lag_ms"),
                 F.max("_lag").alias("max_lag_ms"))
            .select("minute", "rows", (F.col("rows") / F.lit(60.0)).alias("rows_per_sec"),
                    "avg_lag_ms", "max_lag_ms")
            .orderBy("minute"))


def run_profile(logs: DataFrame, sources=None) -> DataFrame:
    """One-row profile: peak second and minute of inserts, enqueue and insert
    spans, incoming and stored rates, drain time and distinct partition keys.

    Peaks come from per-second counts, which are pre-aggregated on each task;
    the per-minute peak is rolled up from the per-second counts.
    """
    rows = for_sources(logs, sources)
    per_second = (rows.where(F.col("created_at").isNotNull())
                  .groupBy(micros_floor("created_at", 1).alias("_sec"))
                  .agg(F.count(F.lit(1)).alias("_n")))
    per_minute = per_second.groupBy(micros_floor("_sec", 60).alias("_min")).agg(
        F.sum("_n").alias("_n"))
    peaks_s = per_second.agg(F.max("_n").alias("peak_second"))
    peaks_m = per_minute.agg(F.max("_n").alias("peak_minute"))
    totals = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("enqueued_at").alias("_e0"), F.max("enqueued_at").alias("_e1"),
        F.min("created_at").alias("_c0"), F.max("created_at").alias("_c1"),
        F.count_distinct("partition_key").alias("distinct_partition_keys"))
    enq = seconds_between("_e0", "_e1")
    ins = seconds_between("_c0", "_c1")
    one = _side_by_side(totals, peaks_s, peaks_m)
    return one.select(
        "rows", "peak_second", "peak_minute", enq.alias("enqueue_span_s"),
        ins.alias("insert_span_s"),
        F.when(enq != 0, _rate(F.col("rows"), enq)).alias("in_rate"),
        F.when(ins != 0, _rate(F.col("rows"), ins)).alias("stored_rate"),
        (ins - enq).alias("drain_s"), "distinct_partition_keys")


def _side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Join one-row aggregates on a constant key (each side is exactly one row)."""
    out = None
    for df in one_row_frames:
        df = df.withColumn("_one", F.lit(1))
        out = df if out is None else out.join(F.broadcast(df), "_one", "left")
    return out.drop("_one")


def backlog_over_time(logs: DataFrame, sources=None, seconds: int = 60) -> DataFrame:
    """Events enqueued minus events stored, cumulated per bucket of ``seconds``.

    Each row contributes +1 to its enqueue bucket and -1 to its insert bucket;
    buckets are summed (pre-aggregated per task), then a running sum over the
    bucket series, which has one row per bucket, gives the backlog.
    """
    rows = for_sources(logs, sources).where(F.col("enqueued_at").isNotNull())
    enq = rows.select(micros_floor("enqueued_at", seconds).alias("bucket_start"),
                      F.lit(1).alias("_e"), F.lit(0).alias("_s"))
    sto = rows.where(F.col("created_at").isNotNull()).select(
        micros_floor("created_at", seconds).alias("bucket_start"),
        F.lit(0).alias("_e"), F.lit(1).alias("_s"))
    per_bucket = enq.unionByName(sto).groupBy("bucket_start").agg(
        F.sum("_e").cast("long").alias("enqueued"), F.sum("_s").cast("long").alias("stored"))
    running = Window.orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, 0)
    return (per_bucket.withColumn("backlog", F.sum(F.col("enqueued") - F.col("stored")).over(running))
            .orderBy("bucket_start"))


def partition_key_skew(logs: DataFrame) -> DataFrame:
    """Partition keys ranked by stored rows (exact keys; nulls form one row).

    The rank is 1 + the number of keys with more rows.  It is computed from the
    histogram of per-key counts (one row per distinct count, far fewer than
    keys) so that no step sorts every key in one task.  The join back to the
    keys is left to adaptive execution: it broadcasts the histogram when its
    measured size is small and otherwise splits skewed count values.
    """
    per_key = logs.groupBy("partition_key").agg(F.count(F.lit(1)).alias("rows"))
    hist = per_key.groupBy("rows").agg(F.count(F.lit(1)).alias("_keys"))
    above = Window.orderBy(F.col("rows").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranks = hist.select(
        "rows",
        (F.lit(1) + F.coalesce(F.sum("_keys").over(above), F.lit(0))).cast("long").alias("rank"),
        F.sum(F.col("rows") * F.col("_keys")).over(everything).alias("_total"))
    return per_key.join(ranks, "rows").select(
        "partition_key", "rows",
        (F.lit(100.0) * F.col("rows") / F.col("_total")).alias("share_pct"), "rank")
