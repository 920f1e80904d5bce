"""Passages of benchmark items in documents, by a prefix-filtered join.

An item is cut in windows of consecutive words, and a window is a set of shingles of up
to five words.  A document holds a window only if it holds all of its shingles, so the
rarest one is enough to find every place where the window may stand:

1. Shingles of documents that may belong to an item are kept, with their places.  A bit
   table of fixed size tells which may, however many items there are.
2. The kept shingles are counted over all documents, and each window is joined by the
   one of its shingles that is rarest.
3. A place counts if the window fits in the document there and all of its shingles
   follow each other.

A third of the documents may hold the same passage.  Their rows are joined with one
row for each window, and then counted by document.

Defined results: null and empty texts have no words.  Repeated documents are separate
rows, repeated items count once, and an item without an id taints documents but isn't
listed.  Without items, no document is tainted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.shingles import WORDS as SHINGLE
from logweir.llm.shingles import shingle_hashes, word_hashes
from logweir.session import work_dir

WINDOW = 10
TABLE_BITS = 24

# Words are ASCII letters and digits and everything beyond ASCII.
_BREAKS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _stored(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "contamination", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode().lower(), _BREAKS)


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, width, shingles``: every ``window`` words of each item, or all of its words if
    it has fewer, as hashes of ``width`` words each."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, widths, shingles = [], [], []
            for item, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = _words(text)
                if not len(words):
                    continue
                width = min(SHINGLE, len(words))
                found = shingle_hashes(words, width).view(np.int64)
                size = min(window, len(words)) - width + 1
                for at in range(len(found) - size + 1):
                    ids.append(item)
                    widths.append(width)
                    shingles.append(found[at:at + size])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.string()), pa.array(widths, pa.int32()), pa.array(shingles, pa.list_(pa.int64()))],
                names=["item_id", "width", "shingles"])

    return (items.select(F.col("item_id").cast("string").alias("item_id"), "text")
            .mapInArrow(cut, "item_id string, width int, shingles array<long>").distinct())


def _bit_table(windows: DataFrame) -> np.ndarray:
    """One bit for each possible end of a hash, set if a shingle of ``windows`` has it."""
    bit = F.col("hash").bitwiseAND(F.lit(2**TABLE_BITS - 1))
    words = (windows.select(F.explode("shingles").alias("hash"))
             .groupBy(F.shiftright(bit, 6).alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(hash & 63 AS int)))").alias("bits")))
    table = np.zeros(2**TABLE_BITS // 64, np.uint64)
    for row in words.toLocalIterator():
        table[row["at"]] = np.int64(row["bits"]).view(np.uint64)
    return table


def _possible_shingles(docs: DataFrame, table: np.ndarray, widths: list[int]) -> DataFrame:
    """``row, doc_id, n_words, runs``: the shingles of each document that ``table`` has, as runs
    of neighbouring places."""
    schema = "row long, doc_id long, n_words long, runs array<struct<start int, shingles array<long>>>"
    run_type = pa.list_(pa.struct([("start", pa.int32()), ("shingles", pa.list_(pa.int64()))]))
    ends = np.uint64(2**TABLE_BITS - 1)

    def runs_in(words: np.ndarray) -> list[dict]:
        found = []
        for width in widths:
            hashes = shingle_hashes(words, width)
            end = hashes & ends
            at = np.flatnonzero(table[end >> np.uint64(6)] >> (end & np.uint64(63)) & np.uint64(1))
            for run in np.split(at, np.flatnonzero(np.diff(at) != 1) + 1) if len(at) else []:
                found.append({"start": int(run[0]), "shingles": hashes[run].view(np.int64).tolist()})
        return found

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs = [], []
            for text in batch.column(2):
                words = _words(text.as_py())
                sizes.append(len(words))
                runs.append(runs_in(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(runs, run_type)],
                names=["row", "doc_id", "n_words", "runs"])

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       "text").mapInArrow(find, schema)


def _with_neighbours(runs: DataFrame, reach: int) -> DataFrame:
    """Each shingle of each run with up to ``reach`` neighbours on both sides."""
    edge = F.array_repeat(F.lit(None).cast("long"), reach)
    places = F.transform(F.array(F.concat(edge, "run.shingles", edge)), lambda padded: F.transform(
        F.col("run.shingles"), lambda h, i: F.struct(
            h.alias("hash"), (F.col("run.start") + i).alias("at"),
            F.slice(padded, i + 1, 2 * reach + 1).alias("around"))))[0]
    return (runs.select("row", "n_words", F.explode("runs").alias("run"))
            .select("row", "n_words", F.explode(places).alias("p")).select("row", "n_words", "p.*"))


def _rarest(windows: DataFrame, found: DataFrame) -> DataFrame:
    """``hash, place, width, shingles``: each distinct window by its rarest shingle."""
    counts = (found.select(F.explode("runs.shingles").alias("run")).select(F.explode("run").alias("hash"))
              .groupBy("hash").agg(F.count("*").alias("n")))
    each = windows.select("width", "shingles").distinct().select(
        "width", "shingles", F.posexplode("shingles").alias("place", "hash"))
    # A window with a shingle that no document has stands nowhere.
    return (each.join(counts, "hash", "left").groupBy("width", "shingles")
            .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "hash", "place")).alias("least"))
            .where("least.n > 0").select("least.hash", "least.place", "width", "shingles"))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: ``doc_id, n_words, n_hit, spans, item_ids``.

    ``spans`` has the passages as ``start`` and ``end`` in words, ``n_hit`` is their total length,
    and ``item_ids`` lists the items of ``items(item_id, text)`` that have a window there.
    """
    windows = _stored(item_windows(items, window))
    widths = sorted(row.width for row in windows.select("width").distinct().collect())  # five at most
    found = _stored(_possible_shingles(docs, _bit_table(windows), widths))
    reach = max(window - SHINGLE, 0)
    start, size = F.col("at") - F.col("place"), F.size("shingles")
    end = start + size + F.col("width") - 1
    hits = _stored(
        _with_neighbours(found, reach).join(_stored(_rarest(windows, found)), "hash")
        .where((start >= 0) & (end <= F.col("n_words"))
               & (F.slice("around", reach + 1 - F.col("place"), size) == F.col("shingles")))
        .select("row", start.alias("start"), end.alias("end"), "width", "shingles"))

    in_order = Window.partitionBy("row").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = (hits.select("row", "start", "end").distinct()
             .withColumn("opens", F.when(F.col("start") <= before, 0).otherwise(1))
             .withColumn("span", F.sum("opens").over(in_order))
             .groupBy("row", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"),
                                 F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    listed = (hits.select("row", "width", "shingles").distinct().join(windows, ["width", "shingles"])
              .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return (found.select("row", "doc_id", "n_words").join(spans, "row", "left").join(listed, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
