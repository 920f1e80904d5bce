"""Byte-level byte-pair encoding and decoding.

Most words of a corpus repeat, so a task encodes each distinct word once and
then looks it up.  A word starts as single bytes, and the two neighbours of
lowest rank are merged again and again, by a map from tokens to ranks.  A heap
finds the next merge, so even a word of a million bytes takes little more than
linear time.  Decoding puts the tokens' bytes together.

Defined results: null text counts as empty and has no ids.  Repeated rows get
equal results.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_BYTES = 100_000_000
BATCH_CHARS = 4_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token, from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    end = list(range(1, size + 1))  # of the part that starts here; 0 once it is merged away
    before = list(range(-1, size))
    merges = [(ranks[pair], i) for i in range(size - 1) if (pair := word[i:i + 2]) in ranks]
    heapify(merges)
    while merges:
        rank, i = heappop(merges)
        middle = end[i]
        # Merges that were overtaken by others are no longer there.
        if not middle or middle == size or ranks.get(word[i:end[middle]]) != rank:
            continue
        last = end[i] = end[middle]
        end[middle] = 0
        before[last] = i
        if last < size and (pair := word[i:end[last]]) in ranks:
            heappush(merges, (ranks[pair], i))
        if i and (pair := word[before[i]:last]) in ranks:
            heappush(merges, (ranks[pair], before[i]))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at:end[at]]])
        at = end[at]
    return ids


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded`` for each row of ``docs(doc_id, text)``.

    ``decoded`` has the bytes that the ids stand for.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))  # 50,000 tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split, by_rank = regex.compile(PATTERN).findall, ranks.value
        tokens = {rank: token for token, rank in by_rank.items()}
        known: dict[str, list[int]] = {}
        held = 0  # bytes of known words and their ids

        def block(doc_ids, ids):
            decoded = [b"".join(map(tokens.__getitem__, own)) for own in ids]
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary())],
                names=["doc_id", "ids", "decoded"])

        for batch in batches:
            doc_ids, ids, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = split(text.as_py() or "")
                if held > CACHED_BYTES:
                    known.clear()
                    held = 0
                for word in set(words).difference(known):
                    known[word] = encode_word(word.encode(), by_rank)
                    held += sys.getsizeof(word) + sys.getsizeof(known[word])
                doc_ids.append(doc_id)
                ids.append([i for word in words for i in known[word]])
                size += len(text.as_py() or "")
                if size > BATCH_CHARS:
                    yield block(doc_ids, ids)
                    doc_ids, ids, size = [], [], 0
            yield block(doc_ids, ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded binary")
