"""Nearest-neighbour search with randomly rotated one-bit codes.

Vectors are centred, rotated at random and kept as one sign bit for each
dimension, with two correction scalars: the distance to the centre, and the
inner product of the unit vector with its own code.  These give an unbiased
estimate of the inner product with a query and a bound on its error.  The
vectors whose smallest possible distance is within the tenth smallest possible
upper distance are reranked on the original vectors in double precision.

Vectors and queries are handled in blocks of bounded size, and every query
block meets every vector block.  Each pairing returns at most ``k`` rows for a
query, and those are merged in Spark.

Defined results: vectors that are null, zero, of another length than the most
of the table's, or that hold null or non-finite components take no part.  Rows
that repeat an id count once, at their smallest distance.  Equal distances are
ordered by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_IN_BLOCK = 8192
QUERIES_IN_BLOCK = 256
# In standard deviations of the estimate; 4 loses about one neighbour in 30,000.
ERROR_BOUND = 4.0
SEED = 7


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the vectors that can take part, as doubles."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (rows.select(F.col("vec_id").cast("long"), vector.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(finite & F.exists("embedding", lambda x: x != 0)))


def _rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _blocks(rows: int, size: int):
    """A task that packs rows into blocks: ids and vectors as two binaries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids = part.column(0).to_numpy()
                vectors = part.column(1).flatten().to_numpy().reshape(-1, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.astype("<i8").tobytes()], pa.binary()),
                     pa.array([vectors.astype("<f8").tobytes()], pa.binary())], names=["ids", "vectors"])

    return run


def encode(vectors: np.ndarray, centre: np.ndarray, rotation: np.ndarray):
    """``(codes, distance to the centre, inner product of unit vector and code)``."""
    turned = (vectors - centre) @ rotation
    norms = np.linalg.norm(turned, axis=1)
    unit = turned / np.where(norms > 0, norms, 1)[:, None]
    own = np.abs(unit).sum(axis=1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), norms, np.where(norms > 0, own, 1.0)


def _search(codes, norms, own, vectors, ids, queries, query_ids, centre, rotation, k):
    """Yields ``(query_id, ids, distances)`` of the ``k`` nearest in one block."""
    size = vectors.shape[1]
    bits = ((np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1) * 2.0 - 1
    turned = (queries - centre) @ rotation
    padded = np.zeros((len(queries), 8 * codes.shape[1]))
    padded[:, :size] = turned / np.sqrt(size)
    spread = np.sqrt(np.maximum(1 - own**2, 0)) / own / np.sqrt(max(size - 1, 1))
    columns = np.ascontiguousarray(codes.T)
    # Repeated ids take one place each, so the bound counts distinct ids.
    distinct, first = np.unique(ids, return_index=True)
    for query, query_id, flat, length in zip(queries, query_ids, padded, np.linalg.norm(turned, axis=1),
                                             strict=True):
        # A table for each byte of the code replaces eight multiplications by one look-up.
        table = flat.reshape(-1, 8) @ bits.T
        product = sum(t[c] for t, c in zip(table, columns, strict=True)) / own
        middle = norms**2 + length**2 - 2 * norms * product
        error = 2 * ERROR_BOUND * norms * length * spread
        other = ids != query_id
        upper = (middle + error)[first[distinct != query_id]]
        limit = np.partition(upper, k - 1)[k - 1] if len(upper) > k else np.inf
        near = np.flatnonzero(other & (middle - error <= limit + 1e-9))
        exact = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        order = np.lexsort((ids[near], exact))
        _, once = np.unique(ids[near][order], return_index=True)
        order = order[np.sort(once)[:k]]
        yield query_id, ids[near][order], exact[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are ignored.  A query
    never finds its own id.  Returns ``query_id, rank, vec_id, score``, where
    the score is the Euclidean distance.
    """
    spark = vectors.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    base, asked = usable_vectors(vectors), usable_vectors(queries)
    size = base.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return spark.createDataFrame([], result)
    size = size.n
    base, asked = (df.where(F.size("embedding") == size) for df in (base, asked))
    centre = np.array(base.agg(F.array(*(F.avg(F.col("embedding")[i]) for i in range(size)))).first()[0])

    blocks = "ids binary, vectors binary"
    left = base.mapInArrow(_blocks(VECTORS_IN_BLOCK, size), blocks)
    right = (asked.mapInArrow(_blocks(QUERIES_IN_BLOCK, size), blocks)
             .select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation, last, code = _rotation(size), None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["ids"] != last:  # one vector block usually meets many query blocks in turn
                    last = row["ids"]
                    ids = np.frombuffer(last, "<i8")
                    data = np.frombuffer(row["vectors"], "<f8").reshape(-1, size)
                    code = encode(data, centre, rotation)
                found = list(_search(*code, data, ids, np.frombuffer(row["queries"], "<f8").reshape(-1, size),
                                     np.frombuffer(row["query_ids"], "<i8"), centre, rotation, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
                     pa.array(np.concatenate([f[1] for f in found]), pa.int64()),
                     pa.array(np.concatenate([f[2] for f in found]), pa.float64())],
                    names=["query_id", "vec_id", "score"])

    # Blocks, not rows, are paired: each stands for thousands of rows.
    found = left.crossJoin(right).mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
