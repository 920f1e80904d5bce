"""Spelling variants: words that differ by one letter from a far more common word.

Of two words with one inserted, deleted or replaced letter between them, the shorter
can be cut in pieces so that all but one piece are equal in both.  So each word gets
a key for every piece, made of all that stands around it, and only words with a common
key are compared.  They differ in the open piece alone, which has two letters or so,
and so a key has only as many words as an alphabet can fill that gap.

Within a task, words lie sorted by key.  The open pieces of a block of words fill a
padded matrix of code points.  Every two blocks with common keys are compared at once: two
pieces are one edit apart if their common beginning and ending together reach the
longer length minus one.

Defined results: null texts have no words, and a table without words has no variants.
Repeated rows count as often as they occur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log2, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.session import work_dir

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE = 10
PIECE, MOST_PIECES = 2, 16
BLOCK = 128
WORDS_IN_MEMORY = 200_000


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table, which is then read by several steps."""
    path = work_dir(df.sparkSession, "spelling", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: runs of Latin letters in the whole texts of ``docs(text)``, with A-Z lower-cased."""
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def totals():
            lowered = Counter()
            for word, n in found.items():
                lowered[word.encode().lower().decode()] += n
            return pa.RecordBatch.from_arrays(
                [pa.array(lowered.keys(), pa.string()), pa.array(lowered.values(), pa.int64())], names=["word", "n"])

        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(run.findall(text.as_py() or ""))
                if len(found) > WORDS_IN_MEMORY:
                    yield totals()
                    found = Counter()
        yield totals()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each row of ``left`` with each row of ``right``,
    padding included."""
    same = np.ones((len(left), len(right)), bool)
    length = np.zeros((len(left), len(right)), np.int32)
    for k in range(left.shape[1]):
        same &= left[:, k, None] == right[None, :, k]
        length += same
    return length


def _code_points(pieces: list[str]) -> np.ndarray:
    width = max(1, *map(len, pieces))
    return np.array(pieces, f"U{width}").view(np.uint32).reshape(len(pieces), width)


class _Block:
    """Neighbouring words in key order, as matrices of their open pieces."""

    def __init__(self, key: np.ndarray, rows: list[tuple]):
        pieces = [r["open"] for r in rows]
        self.key = key
        self.forward, self.backward = _code_points(pieces), _code_points([p[::-1] for p in pieces])
        self.length = np.array([len(p) for p in pieces])
        self.longer = np.array([r["longer"] for r in rows])
        self.first = np.array([r["piece"] == 0 for r in rows])

    def near(self, other: _Block) -> np.ndarray:
        width = max(self.forward.shape[1], other.forward.shape[1])

        def wide(matrix):
            return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))

        shorter = np.minimum(self.length[:, None], other.length)
        longest = np.maximum(self.length[:, None], other.length)
        prefix = np.minimum(_common(wide(self.forward), wide(other.forward)), shorter)
        suffix = np.minimum(_common(wide(self.backward), wide(other.backward)), shorter)
        # A letter added to a run of equal ones fits several pieces: the first one counts.
        counts_here = self.first[:, None] | (suffix < shorter)
        return ((self.key[:, None] == other.key) & ~(self.longer[:, None] & other.longer)
                & (prefix + suffix >= longest - 1) & counts_here)


def _compared(rows: list[dict]) -> pa.RecordBatch:
    """For whole groups of ``rows`` in order of key, falling count and word: how many near
    words each has in its group, and the most common one."""
    key = np.cumsum([True] + [a["key"] != b["key"] for a, b in zip(rows, rows[1:])])
    count, best = np.zeros(len(rows), np.int64), np.full(len(rows), len(rows))
    starts = range(0, len(rows), BLOCK)
    blocks = [_Block(key[at:at + BLOCK], rows[at:at + BLOCK]) for at in starts]
    for i, left in enumerate(blocks):
        for j in range(i, len(blocks)):
            right = blocks[j]
            if right.key[0] > left.key[-1]:
                break
            near = left.near(right)
            if i == j:
                np.fill_diagonal(near, False)
            sides = [(i, j, near)] if i == j else [(i, j, near), (j, i, near.T)]
            for own, other, found in sides:
                some = np.flatnonzero(found.any(axis=1))
                at = some + starts[own]
                count[at] += found[some].sum(axis=1)
                best[at] = np.minimum(best[at], starts[other] + found[some].argmax(axis=1))
    has = np.flatnonzero(count)
    return pa.RecordBatch.from_arrays(
        [pa.array([rows[i]["word"] for i in has], pa.string()), pa.array(count[has]),
         pa.array([rows[best[i]]["word"] for i in has], pa.string()),
         pa.array([rows[best[i]]["n"] for i in has], pa.int64())], names=["word", "n_near", "near", "near_n"])


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        rows += batch.to_pylist()
        whole = len(rows) - 1
        while whole and rows[whole - 1]["key"] == rows[-1]["key"]:
            whole -= 1
        if whole > BLOCK:
            yield _compared(rows[:whole])
            rows = rows[whole:]
    if rows:
        yield _compared(rows)


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n``: for words of ``counts(word, n)`` that have near
    ones, their number and the most common one (ties: the least)."""
    own = F.length("word")

    def keys(shorter, longer: bool):
        pieces = F.least(F.ceil(shorter / PIECE), F.lit(MOST_PIECES)).cast("int")

        def key(i):
            start, end = F.floor(shorter * i / pieces).cast("int"), F.floor(shorter * (i + 1) / pieces).cast("int")
            rest = shorter - end
            return F.struct(
                F.concat(shorter, F.lit(":"), i, F.lit(":"), F.substring("word", F.lit(1), start),
                         F.substring("word", own - rest + 1, rest)).alias("key"),
                F.substring("word", start + 1, own - rest - start).alias("open"),
                i.alias("piece"), F.lit(longer).alias("longer"))

        return F.when(shorter > 0, F.transform(F.sequence(F.lit(0), pieces - 1), key)).otherwise(F.array())

    keyed = counts.select("word", "n", F.explode(F.concat(keys(own, False), keys(own - 1, True))).alias("k"))
    found = (keyed.select("k.*", "word", "n").repartition("key")
             .sortWithinPartitions("key", F.desc("n"), "word")
             .mapInArrow(_compare_groups, "word string, n_near long, near string, near_n long"))
    return (found.groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
            .select("word", "n_near", "top.near", (-F.col("top.less")).alias("near_n")))


def spelling_variants(counts: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``counts(word, n)``.

    ``form`` is the most common near word, if it occurs at least ``dominance`` times as
    often.  ``root`` is the word at the end of the chain of forms, which is the word
    itself if it has no form.
    """
    counts = _stored(counts.select("word", "n"))
    judged = _stored(
        counts.join(near_words(counts), "word", "left")
        .withColumn("has_form", F.coalesce(F.col("near_n") >= dominance * F.col("n"), F.lit(False)))
        .select("word", F.when(F.col("has_form"), F.col("near")).alias("form"), "n",
                F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("has_form"), F.col("near_n")).alias("form_n")))
    roots = judged.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    # Counts rise by a factor at each step, which bounds the chains; following doubles.
    most, least = counts.agg(F.max("n"), F.min("n")).first()
    steps = int(log10(most / least) / log10(dominance) + 1e-9) if most else 0
    for _ in range(ceil(log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = _stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
