import datetime as dt
import os

from pyspark.sql import functions as F

from logweir import schemas
from logweir.operators.decode import decode_envelopes
from logweir.sources.landed import (
    envelopes_from_kafka, read_landed_request_stream,
)
from logweir.sources.tables import read_table
from tests.conftest import sf_dir


def _land(tmp_path, bodies):
    for rid, producer, endpoint, body in bodies:
        folder = tmp_path / f"producer_id={producer}" / f"endpoint={endpoint}"
        os.makedirs(folder, exist_ok=True)
        (folder / f"{rid}.json").write_text(body, encoding="utf-8")


def test_landed_request_files_as_a_stream(spark, tmp_path):
    # Made-up landed request bodies for the stream.
    _land(tmp_path / "in", [(i, i % 2, "single", f'{{"message":"m{i}"}}') for i in range(6)])
    stream = read_landed_request_stream(spark, str(tmp_path / "in"), max_files_per_trigger=2)
    q = (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
         .option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(r.request_id for r in got.collect()) == list(range(6))


def test_kafka_records_map_to_envelopes(spark):
    env = read_table(spark, sf_dir("sf0.001"), "envelopes")
    kafka = env.select(
        F.col("body").cast("binary").alias("value"), F.col("partition_key").cast("binary").alias("key"),
        F.lit("logs").alias("topic"), F.col("partition_id").alias("partition"),
        F.col("sequence_number").alias("offset"), F.col("enqueued_at").alias("timestamp"),
        F.array(F.struct(F.lit("correlation_id").alias("key"),
                         F.col("correlation_id").cast("binary").alias("value"))).alias("headers"))
    mapped = envelopes_from_kafka(kafka, 7)
    assert [(f.name, f.dataType) for f in mapped.schema.fields] == \
        [(f.name, f.dataType) for f in schemas.ENVELOPES.fields]
    now = dt.datetime(2026, 3, 1)
    a = decode_envelopes(mapped, now).select("event_key", "poison_reason")
    b = decode_envelopes(env.withColumn("log_offset", F.col("sequence_number")), now) \
        .select("event_key", "poison_reason")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert {r.batch_id for r in mapped.select("batch_id").distinct().collect()} == {7}
    assert mapped.where(F.col("correlation_id").isNull()).count() == 0
