"""What a single task or micro-batch gets doesn't follow how the input is filed or delivered."""

import datetime as dt

from pyspark.sql import functions as F

from logweir import schemas
from logweir.operators import key_index, rollup
from logweir.operators import store as S
from logweir.streaming import admission as SA
from logweir.streaming import ingest as SI

NOW = dt.datetime(2026, 3, 1)
ALL_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _largest_share(df):
    sizes = [r.n for r in df.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
    return max(sizes) / sum(sizes)


def _envelopes(spark, batches):
    # Made-up envelopes, one for each delivery batch.
    return spark.range(batches).select(
        F.format_string('{"Id":"made-up-%d"}', "id").alias("body"), F.lit(0).alias("partition_id"),
        F.lit(None).cast("string").alias("partition_key"), F.col("id").alias("sequence_number"),
        F.col("id").alias("log_offset"), F.lit(NOW).alias("enqueued_at"), F.lit("c").alias("correlation_id"),
        F.col("id").alias("batch_id"))


def _requests(spark, count):
    # Made-up requests that one API instance received.
    return spark.range(count).select(
        F.col("id").alias("request_id"), F.lit(1).alias("producer_id"), F.lit("single").alias("endpoint"),
        F.lit(NOW).alias("received_at"), F.lit('{"message": "made up"}').alias("body"))


def _logs(spark, count):
    # Made-up stored rows.
    rows = [(i, f"key-{i}", "API", "INFO", "made up", None, NOW, NOW, NOW, i) for i in range(count)]
    return spark.createDataFrame(rows, schemas.EVENT_LOGS)


def test_a_log_of_many_deliveries_lands_in_few_files(spark, tmp_path):
    SI.land_log(_envelopes(spark, 100), str(tmp_path / "log"))
    landed = spark.read.schema(schemas.ENVELOPES).parquet(str(tmp_path / "log"))
    assert landed.count() == 100
    assert 3 <= len(landed.inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_requests_of_one_instance_land_in_several_files(spark, tmp_path):
    SA.land_requests(_requests(spark, 100), str(tmp_path / "in"))
    landed = spark.read.schema(schemas.REQUESTS).parquet(str(tmp_path / "in"))
    assert landed.count() == 100 and len(landed.inputFiles()) > 1


def test_stored_rows_are_dealt_before_their_keys_are_indexed(spark, monkeypatch):
    written = []
    monkeypatch.setattr(key_index, "_write", lambda entries, path, run: written.append(entries))
    key_index.add_run(_logs(spark, 10), "", "")
    assert "hashpartitioning(row_id" in _plan(written[0])


def test_the_summary_sorts_groups_and_not_rows(spark):
    plan = _plan(rollup.daily_summary(_logs(spark, 10)))
    nearest_to_scan = [line for line in plan.splitlines() if "Aggregate" in line][-1]
    assert "HashAggregate" in nearest_to_scan


def test_only_stored_keys_among_the_records_are_grouped(spark):
    logs = _logs(spark, 10)
    records = logs.limit(5).withColumns({"partition_id": F.lit(0), "batch_id": F.lit(0).cast("long")})
    new = S.insert_if_absent(records, logs)
    assert "LeftSemi" in _plan(new) and new.count() == 0
