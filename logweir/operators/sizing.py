"""Load-test runs as a guide to sizing: which stage holds messages up, and which
database tier would keep up at a target load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import millis_between
from logweir.operators.consumers import finishing_attempts
from logweir.operators.runs import run_rows

# Events that each database tier stores in a second.
TIER_RATES = {"P1": 2850, "S6": 7756, "P4": 15700, "BC6": 20151, "P6": 28335}
TARGET_RATE = 20_000
STAGES = ["publish", "wait", "retry", "work"]


def run_bottlenecks(classified: DataFrame, deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: the mean time of its messages in each stage, and the longest stage.

    ``publish`` lasts until the log has the message, ``wait`` until a consumer first
    takes its delivery batch, ``retry`` until the attempt that succeeds, and ``work``
    until that has stored the batch.  A message that was delivered again counts once,
    with the batch that finished first; one that was never finished doesn't count.
    """
    batches = (finishing_attempts(deliveries).where(F.col("finished_at").isNotNull())
               .join(deliveries.groupBy("batch_id").agg(F.min("started_at").alias("taken_at")), "batch_id"))
    good = classified.where(F.col("poison_reason").isNull()).select(
        "partition_id", "sequence_number", "batch_id", "enqueued_at", "event_time", "source")
    # Only the first finished delivery of each message leaves a task.
    first = F.min(F.struct("finished_at", "batch_id", "enqueued_at", "event_time", "source", "taken_at", "started_at"))
    messages = (good.join(batches, "batch_id").groupBy("partition_id", "sequence_number").agg(first.alias("m"))
                .select("m.*").withColumnRenamed("started_at", "attempted_at"))
    clocks = ["event_time", "enqueued_at", "taken_at", "attempted_at", "finished_at"]
    means = (run_rows(messages, runs).groupBy("run_id")
             .agg(F.count(F.lit(1)).alias("messages"),
                  *[F.avg(millis_between(a, b)).alias(f"avg_{stage}_ms")
                    for stage, a, b in zip(STAGES, clocks, clocks[1:], strict=False)]))
    columns = [f"avg_{stage}_ms" for stage in STAGES]
    longest = F.greatest(*columns)
    return runs.select("run_id").join(means, "run_id", "left").select(
        "run_id", F.coalesce("messages", F.lit(0)).alias("messages"), *columns,
        F.coalesce(*[F.when(F.col(c) == longest, stage) for c, stage in zip(columns, STAGES, strict=True)])
        .alias("bottleneck"))


def store_sizing(logs: DataFrame, runs: DataFrame, target: int = TARGET_RATE,
                 tiers: dict[str, int] | None = None) -> DataFrame:
    """Each run's arrivals, scaled to ``target`` events a second, against each tier's rate.

    The backlog never falls below zero, so at any second it is the largest surplus of
    arrivals over what the tier could store since some earlier second.  It rises only
    in seconds with arrivals, so the others needn't be listed.  A run's window holds
    one row for each of its seconds, however many events arrived.
    """
    rows = run_rows(logs.where(F.col("enqueued_at").isNotNull()).select("source", "event_time", "enqueued_at"), runs)
    # Seconds count from the start of the run, which keeps the sums small and exact.
    start = F.unix_seconds("started_at")
    seconds = (rows.groupBy("run_id", "planned_seconds", (F.unix_seconds("_end") - start).alias("end"),
                            (F.unix_seconds("enqueued_at") - start).alias("second"))
               .agg(F.count(F.lit(1)).alias("rows")))
    run = Window.partitionBy("run_id")
    upto = run.orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    weight = F.lit(float(target)) * F.col("planned_seconds") / F.sum("rows").over(run)
    arrived = seconds.select("run_id", "end", "second", "rows", weight.alias("weight"),
                             F.sum("rows").over(upto).alias("so_far"))
    choices = F.array(*[F.struct(F.lit(name).alias("tier"), F.lit(rate).cast("long").alias("rate"))
                        for name, rate in (tiers or TIER_RATES).items()])
    replayed = arrived.select("*", F.inline(choices))
    since = Window.partitionBy("run_id", "tier").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    lowest = F.min(F.col("weight") * (F.col("so_far") - F.col("rows")) - F.col("rate") * F.col("second")).over(since)
    surplus = F.col("weight") * F.col("so_far") - F.col("rate") * (F.col("second") + 1) - lowest
    backlog = replayed.withColumn("backlog", F.greatest(F.lit(0.0), surplus))
    # What is left at the end of the load, after the last arrivals before it.
    left = F.when(F.col("second") <= F.col("end"), F.col("backlog") - F.col("rate") * (F.col("end") - F.col("second")))
    return (backlog.groupBy("run_id", "tier", "rate")
            .agg(F.max("backlog").alias("max_backlog"),
                 F.max_by(left, F.when(left.isNotNull(), F.col("second"))).alias("left"))
            .select("run_id", "tier", "rate", "max_backlog", (F.col("max_backlog") / F.col("rate")).alias("max_wait_s"),
                    (F.greatest(F.lit(0.0), F.coalesce("left", F.lit(0.0))) / F.col("rate")).alias("drain_s")))
