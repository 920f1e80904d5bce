"""Packing of tokenised documents into training sequences.

Best-fit decreasing places the longest pieces first, each in the fullest
sequence that still has room.  Only lengths matter to it, and there are at most
``capacity`` of them, so the packing is planned on the histogram of lengths:
sequences with the same room form runs, and a segment tree over the room left
finds the tightest fit in logarithmic time.  The plan does not grow with the
number of documents.  Spark then gives each piece its place: the n-th piece of
a length goes where the plan puts the n-th piece of that length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.session import work_dir

END_OF_DOCUMENT = 1
CACHED_BYTES, ENTRY_BYTES = 256 << 20, 200
BYTES_AT_ONCE = 8_000_000

_STOPS = list(".,;:!?")


class RoomTree:
    """Segment tree over the room left in open sequences."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.some = np.zeros(2 * self.size, dtype=bool)

    def mark(self, room: int, present: bool) -> None:
        at = room + self.size
        self.some[at] = present
        while at > 1:
            at //= 2
            self.some[at] = self.some[2 * at] or self.some[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest room of at least ``length`` that some sequence has."""
        at = length + self.size
        while not self.some[at]:
            while at % 2:  # a right child or the root: go up to a left child
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.some[2 * at] else 2 * at + 1
        return at - self.size


def plan_packing(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length.

    Each row covers a run of pieces of one length, ordinals ``first`` to
    ``first + pieces - 1``.  They go to the sequences from ``sequence`` on, one
    each, at ``offset``.
    """
    tree = RoomTree(capacity)
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, how many)
    opened, plan = 0, []
    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                # Each new sequence takes as many pieces of this length as it can.
                room, each = capacity, capacity // length
                run = (opened, -(-left // each))
                opened += run[1]
            else:
                run = runs[room].pop()
                if not runs[room]:
                    tree.mark(room, False)
                each = room // length
            first, many = run
            full = min(many, left // each)
            parts = [(first, full, each), (first + full, min(1, many - full), left - full * each)]
            if parts[1][2] == 0 or full == many:
                parts[1] = (first + full, 0, 0)
            used = 0
            for start, bins, per_bin in parts:
                for k in range(per_bin if bins else 0):
                    plan.append((length, done, bins, start, capacity - room + k * length))
                    done, left = done + bins, left - bins
                if bins:
                    used += bins
                    if rest := room - per_bin * length:
                        runs[rest].append((start, bins))
                        tree.mark(rest, True)
            if used < many:
                runs[room].append((first + used, many - used))
                tree.mark(room, True)
    return pd.DataFrame(plan, columns=["length", "first", "pieces", "sequence", "offset"])


class WordCodes:
    """The ids of words between blanks and line ends, as little-endian bytes.

    No token spans white space, or a letter and the stop behind it.  So each
    distinct word is encoded once, without its stop, and then looked up.
    Arrow tells words apart and puts their ids together, many texts at once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.normalizers import Sequence
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self._tokenizer = Tokenizer.from_file(path)
        # Words of A-Z need no more than lower case, and each is one word to the library, too.
        self._of_plain = Tokenizer.from_file(path)
        self._of_plain.normalizer, self._of_plain.pre_tokenizer = Sequence([]), WhitespaceSplit()
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # A word that stands between others and is one token, which marks where they end.
        mark = max((t for t in vocabulary if t.endswith("</w>") and t[:-4].isascii() and t[:-4].isalpha()), key=len)
        self._mark, self._mark_id = f" {mark[:-4]} ", vocabulary[mark]
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}
        self._size = 0

    def _encode(self, words: list[str]) -> None:
        # Many words are encoded as one text and told apart afterwards: words of
        # letters by their only word-end token, others by a mark between them.
        plain, other, mixed = [], [], []
        for word in words:
            (mixed if not word.isalpha() else plain if word.isascii() else other).append(word)
        for some in (plain, other, mixed):
            for at in range(0, len(some), 10_000):
                part = some[at:at + 10_000]
                text = (self._mark if some is mixed else " ").join(part)
                tokenizer, text = (self._of_plain, text.lower()) if some is plain else (self._tokenizer, text)
                ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
                if some is mixed:
                    marks = np.flatnonzero(ids == self._mark_id)
                    starts, ends = [0, *(marks + 1).tolist()], [*marks.tolist(), len(ids)]
                else:
                    ends = (np.flatnonzero(self._ends[ids]) + 1).tolist()
                    starts = [0, *ends[:-1]]
                if len(ends) == len(part):
                    data = ids.tobytes()
                    self._known.update(zip(part, (data[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)),
                                           strict=True))
        rest = [w for w in words if w not in self._known]
        for word, code in zip(rest, self._tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self._known[word] = np.array(code.ids, "<u4").tobytes()

    def _unknown(self, words: set[str]) -> set[str]:
        """The words still to be encoded; those met before the last change of caches are taken over."""
        new = words.difference(self._known)
        held = new & self._before.keys()
        self._known.update(zip(held, map(self._before.__getitem__, held), strict=True))
        return new - held

    def _ends_in_letter(self, word: str) -> bool:
        """Whether a stop behind ``word`` stands apart.  Lower-casing may add a mark that joins it."""
        last = word[-1:]
        return last.isalnum() and (last.isascii() or self._tokenizer.normalizer.normalize_str(last)[-1:].isalnum())

    def _parts(self, words: pa.StringArray) -> tuple[pa.StringArray, pa.StringArray]:
        """Words without the stop behind their last letter, and that stop.  Words of A-Z become small."""
        before, last = pc.utf8_slice_codeunits(words, -2, -1), pc.utf8_slice_codeunits(words, -1)
        letters = pa.array(filter(self._ends_in_letter, before.unique().to_pylist()), words.type)
        apart = pc.and_(pc.is_in(last, pa.array(_STOPS, words.type)), pc.is_in(before, letters))
        stems = pc.if_else(apart, pc.utf8_slice_codeunits(words, 0, -1), words)
        return (pc.if_else(pc.ascii_is_alpha(stems), pc.ascii_lower(stems), stems),
                pc.if_else(apart, last, pa.scalar("", words.type)))

    def _codes(self, words: list[str]) -> list[bytes]:
        """The ids of each of these distinct words."""
        if self._size > CACHED_BYTES // 2:
            self._before, self._known, self._size = self._known, {}, 0
        found = len(self._known)
        if new := self._unknown(set(words)):
            self._encode(list(new))
        # A word takes up to four bytes a letter, and its ids about as much.
        added = len(self._known) - found
        self._size += ENTRY_BYTES * added + 8 * sum(map(len, islice(reversed(self._known), added)))
        return list(map(self._known.__getitem__, words))

    def of(self, text: str) -> bytes:
        """The ids of a whole text."""
        return self.of_all(pa.array([text], pa.string()))[0]

    def of_all(self, texts: pa.StringArray) -> list[bytes]:
        """The ids of each whole text; null counts as empty.  Each distinct word of all texts is looked up once."""
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        parts = pa.concat_arrays(self._parts(words.dictionary)).dictionary_encode()
        known = self._codes(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        codes, many = pa.array(known, pa.large_binary()).take(parts.indices), len(words.dictionary)
        codes = pc.binary_join_element_wise(codes[:many], codes[many:], pa.scalar(b"", pa.large_binary()))
        # The ids of a text's words stand one behind the other, so a text's are one slice.
        _, offsets, ids = codes.take(words.indices).buffers()
        bounds = np.frombuffer(offsets, np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(ids or b"")
        return [bytes(data[start:end]) for start, end in pairwise(bounds)]


@lru_cache(maxsize=1)
def _word_codes(path: str) -> WordCodes:
    """Tasks that follow each other in one process share the words they have met."""
    return WordCodes(path)


def _encoded(batch: pa.RecordBatch, codes: WordCodes) -> Iterator[tuple[int | None, bytes]]:
    """Each document's id and token ids; texts are encoded by about ``BYTES_AT_ONCE``."""
    doc_ids, texts = batch.columns
    before = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(before // BYTES_AT_ONCE)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(texts)]):
        yield from zip(doc_ids[start:end].to_pylist(), codes.of_all(texts[start:end]), strict=True)


def _tokenised(path: str, capacity: int):
    """A task that turns documents into pieces of at most ``capacity`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        codes = _word_codes(path)
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in _encoded(batch, codes):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, start // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*rows), _PIECE_TYPES, strict=True)]
                if rows else [pa.array([], t) for t in _PIECE_TYPES], names=_PIECE_NAMES)

    return run


_PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
           "part int, nth long")
_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None,
                   capacity: int = 4096) -> DataFrame:
    """Pack every document of ``docs(doc_id, text)`` into sequences of ``capacity`` ids.

    A document is its ids followed by id 1.  Only documents longer than a
    sequence are cut.  Returns one row per piece: ``doc_id, piece, start,
    length, ids_crc32, sequence_id, offset``.  Null text counts as empty, so
    each row of ``docs`` has at least one piece; repeated rows are packed
    repeatedly, and an empty table gives no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    stored = work_dir(spark, "packing", fresh=True)
    # Written once: ordinals within a task must not change when a task is repeated.
    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_tokenised(path, capacity), _PIECES)
     .write.parquet(stored))
    pieces = spark.read.schema(_PIECES).parquet(stored)

    # One row per task and length: how many pieces of the length earlier tasks have.
    by_task = pieces.groupBy("length", "part").agg(F.count("*").alias("many"))
    before = by_task.select(
        "length", "part",
        F.sum("many").over(_earlier_tasks()).alias("before"))
    counts = {r.length: r.many for r in
              by_task.groupBy("length").agg(F.sum("many").alias("many")).toLocalIterator()}
    plan = plan_packing(counts, capacity)  # at most a few runs for each possible length
    starts = {length: (rows["first"].to_numpy(), rows["sequence"].to_numpy(), rows["offset"].to_numpy())
              for length, rows in plan.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ordinals: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), dtype=np.int64)
        for length, rows in lengths.groupby(lengths).groups.items():
            first, sequence, offset = starts[length]
            nth = ordinals.loc[rows].to_numpy()
            run = np.searchsorted(first, nth, side="right") - 1
            out[lengths.index.get_indexer(rows)] = np.stack(
                [sequence[run] + nth - first[run], offset[run]], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return (pieces.join(before, ["length", "part"])
            .withColumn("at", place("length", F.col("nth") + F.coalesce("before", F.lit(0))))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"))


def _earlier_tasks():
    from pyspark.sql import Window

    return (Window.partitionBy("length").orderBy("part")
            .rowsBetween(Window.unboundedPreceding, -1))
