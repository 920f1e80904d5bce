"""Near-duplicate documents by HyperMinHash, confirmed on whole shingle sets.

1. Each document becomes a set of five-word shingles and a HyperMinHash sketch.
   Documents with equal sets form one class, and one member stands for it.
2. Classes that agree in any band of registers are put in one cluster.
3. Within a cluster, similarity is estimated from the registers, corrected for
   accidental matches.  Clusters fall apart where no pair may reach the limit.
4. What is left is compared on the full sets.  The confirmed links give the
   groups of near-duplicates.

Clusters of any size are compared in blocks: a large one is dealt over several
blocks, and every two blocks meet in one task.  A task returns links that span
its groups, not all pairs, so a group of a million copies gives a million links.

With 32 bands of 7 registers, two sets of similarity 0.85 share no band four
times in a million, and are estimated as too different twice in a million.

Defined results: null text and text without words have an empty set, are linked
with nothing and are kept.  Repeated rows are copies of each other.  A null id
is kept, too, and has no component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.components import connected_components
from logweir.llm.shingles import (REGISTERS, bands_of, estimated_similarity, registers_of,
                                  shingle_set)
from logweir.session import work_dir

NODES_IN_BLOCK = 2000
SHINGLES_IN_BLOCK = 1_000_000

_SKETCH = ("doc_id long, text_hash long, n_shingles long, digest binary, registers binary, "
           "bands array<long>")


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.md5(shingles.tobytes()).digest()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, registers, bands = [], [], [], []
        for text in batch.column(2):
            found = shingle_set(text.as_py())
            own = registers_of(found) if len(found) else None
            sizes.append(len(found))
            digests.append(_digest(found) if len(found) else None)
            registers.append(own.tobytes() if len(found) else None)
            bands.append(bands_of(own) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "text_hash", "n_shingles", "digest", "registers", "bands"])


def _spanning_links(a: np.ndarray, b: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For links between positions ``a`` and ``b``: each linked node with its group's first."""
    label = np.arange(len(nodes))
    while True:
        lower = np.minimum(label[a], label[b])
        if np.array_equal(lower, label[a]) and np.array_equal(lower, label[b]):
            break
        np.minimum.at(label, a, lower)
        np.minimum.at(label, b, lower)
        label = label[label]
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return np.stack([nodes[moved], nodes[label[moved]]])


def _links_in_blocks(members: DataFrame, payload: str, weight: int, compare: Callable) -> DataFrame:
    """Links ``(a, b)`` between the ``members(cluster, node, weight, <payload>)`` of each cluster.

    ``compare(left, right)`` gets the payloads of two blocks, or of one block and
    itself, and returns a matrix of booleans.  A block has a total weight of
    about ``weight`` at most.
    """
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("weight") / weight).cast("int").alias("blocks"))
    dealt = (members.join(blocks, "cluster")
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "own", "node", *payload.split(", ")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for (_, i, j), group in groupby(rows, key=lambda r: r[:3]):
            group = list(group)
            left, right = ([r[4:] for r in group if r[3] == side] for side in (i, j))
            if i == j and len(left) < 2 or not left or not right:
                continue
            a, b = np.nonzero(compare([r[1:] for r in left], [r[1:] for r in right] if i != j else None))
            if i == j:
                a, b = a[a < b], b[a < b]
                found = _spanning_links(a, b, np.array([r[0] for r in left]))
            else:
                found = _spanning_links(a, b + len(left), np.array([r[0] for r in left + right]))
            if found.size:
                yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

    keys = ["cluster", "i", "j"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long")


def _may_be_similar(percent: int) -> Callable:
    share = percent / 100
    # Five standard deviations below the limit; fewer would lose more links than the bands do.
    least = share - 5 * np.sqrt(share * (1 - share) / REGISTERS)

    def compare(left, right):
        left, right = (None if side is None else np.stack([np.frombuffer(r[0], np.uint16) for r in side])
                       for side in (left, right))
        return estimated_similarity(left, left if right is None else right) >= least

    return compare


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of ``left`` shares with each set of ``right``."""
    sets = left + right
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    many = np.diff(np.append(first, len(values)))
    # Elements with the same owners, such as those of one passage, count as one column.
    marks = np.random.default_rng(1).integers(0, 2**64, len(sets), dtype=np.uint64)
    _, column, times = np.unique(np.add.reduceat(marks[owner], first), return_index=True, return_counts=True)
    column, times = column[many[column] > 1], times[many[column] > 1]
    counts = np.zeros((len(left), len(right)), np.float64)
    for at in range(0, len(column), 4096):
        part = column[at:at + 4096]
        has = np.zeros((len(sets), len(part)), np.float32)
        for k, c in enumerate(part):
            has[owner[first[c]:first[c] + many[c]], k] = 1
        counts += (has[:len(left)] * times[at:at + 4096].astype(np.float32)) @ has[len(left):].T
    return counts


def _are_similar(percent: int) -> Callable:
    def compare(left, right):
        def sets(side):
            # A repeated id may bring another text; only the one that was sketched counts.
            found = [shingle_set(text) for text, _ in side]
            return [f if _digest(f) == digest else f[:0] for f, (_, digest) in zip(found, side, strict=True)]

        left = sets(left)
        right = left if right is None else sets(right)
        if not sum(map(len, left)) or not sum(map(len, right)):
            return np.zeros((len(left), len(right)), bool)
        shared = shared_counts(left, right)
        union = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right]) - shared
        return (shared > 0) & (100 * shared >= percent * union)

    return compare


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets are at least ``percent`` per cent similar.

    For each row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id,
    kept, text_hash``.  The component is named by the smallest id that can be
    reached over links, and that document is kept.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")

    def stored(df: DataFrame) -> DataFrame:
        path = work_dir(spark, "near-duplicates", fresh=True)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    sketches = stored(texts.mapInArrow(_sketches, _SKETCH))
    classes = stored(
        sketches.where(F.col("doc_id").isNotNull() & F.col("digest").isNotNull()).groupBy("digest")
        .agg(F.min(F.struct("doc_id", "n_shingles", "registers", "bands")).alias("own"))
        .select(F.col("own.doc_id").alias("node"), "digest", "own.n_shingles", "own.registers", "own.bands"))

    in_bands = classes.select("node", F.explode("bands").alias("band"))
    shared = (in_bands.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
              .where("hub < last").select("band", "hub"))
    clusters = connected_components(in_bands.join(shared.hint("merge"), "band").where("node != hub")
                                    .select(F.col("node").alias("a"), F.col("hub").alias("b")))

    of_cluster = clusters.withColumnRenamed("component", "cluster")
    likely = connected_components(_links_in_blocks(
        of_cluster.join(classes.select("node", "registers"), "node").withColumn("weight", F.lit(1)),
        "registers", NODES_IN_BLOCK, _may_be_similar(percent)))

    candidates = likely.withColumnRenamed("component", "cluster").join(
        classes.select("node", "digest", (F.col("n_shingles") + SHINGLES_IN_BLOCK // NODES_IN_BLOCK)
                       .alias("weight")), "node")
    groups = connected_components(_links_in_blocks(
        texts.select(F.col("doc_id").alias("node"), "text").join(stored(candidates).hint("merge"), "node"),
        "text, digest", SHINGLES_IN_BLOCK, _are_similar(percent)))

    of_class = classes.select("node", "digest").join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", "text_hash", "digest").join(of_class, "digest", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"), "text_hash"))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group; of repeated rows, one stays."""
    found = near_duplicates(docs, percent)
    # Different texts may carry the same id, so a text's hash is part of its name here.
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    stay = (found.where("kept").groupBy(F.col("doc_id").alias("stay_id"),
                                        F.when(alone, F.col("text_hash")).alias("own_group"))
            .agg(F.min("text_hash").alias("stay_hash")).select("stay_id", "stay_hash"))
    rows = docs.alias("rows").join(
        stay.alias("stay"), F.col("rows.doc_id").eqNullSafe(F.col("stay.stay_id"))
        & (F.xxhash64("rows.text") == F.col("stay.stay_hash")), "left_semi")
    return rows.dropDuplicates(["doc_id", "text"])
