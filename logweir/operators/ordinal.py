"""Dense, ordered row numbering without a single-task window.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned on the ordering, each partition is sorted, and each row's
number is its partition's starting offset plus its position in the partition.
The offsets come from per-partition counts: one small row per partition,
broadcast back.

The counts and the positions must see the same partitions, so the tagged rows
are checkpointed (to the shared checkpoint folder) before either is computed:
a recomputation could otherwise sample different range boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.session import checkpoint_root

_LOW_33_BITS = (1 << 33) - 1


def with_ordinal(df: DataFrame, order_by: list, name: str = "ordinal",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique column) for the
    numbering to be reproducible.
    """
    spark = df.sparkSession
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # Without an explicit count, adaptive execution may merge adjacent ranges
    # of a small input; merged partitions stay in range order.
    ranged = (df.repartitionByRange(num_partitions, *cols) if num_partitions
              else df.repartitionByRange(*cols)).sortWithinPartitions(*cols)
    checkpoint_root(spark)
    tagged = ranged.withColumns({
        "_pid": F.spark_partition_id(),
        "_pos": F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_33_BITS)),
    }).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    # One row per partition: the broadcast is bounded by the partition count.
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_pid", "_pos", "_offset"))
