"""Language identification by compression.

A text compresses best with a dictionary in its own language.  For every label,
a bounded sample of labelled texts becomes a Zstandard raw-content dictionary.
A text is compressed in blocks with each dictionary, and the language with the
smallest total wins.  The relative gap to the runner-up is the margin; a text
with a narrow margin is not accepted.

Case, digits and punctuation say little about a language, so both the sample
and the texts are reduced to lower-case words first.

Defined results: null text, and text without a letter, is ``und`` with score 0
and not accepted.  Equal sizes go to the alphabetically first label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
LEVEL = 3
BLOCK_BYTES = 4096
MIN_MARGIN = 0.002
MAX_LANGUAGES = 500

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _words_only(text: str) -> str:
    return _NOT_LETTERS.sub(" ", text.lower()).strip()


def fit_dictionaries(labelled: DataFrame, pieces: int = 256,
                     piece_chars: int = 512) -> dict[str, bytes]:
    """One dictionary per value of ``lang``, from rows ``(doc_id, text, lang)``.

    The fit reads a bounded sample: at most ``pieces`` excerpts of
    ``piece_chars`` characters for each language, chosen by a hash of the id.
    Rows without a label or text are not used.
    """
    rows = (labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
            .select("lang", "text", F.xxhash64("doc_id").alias("pick"))
            .withColumn("slot", F.pmod("pick", F.lit(pieces))))
    # An excerpt begins anywhere, as many texts open with a header.
    start = (1 + F.pmod(F.xxhash64("pick"), F.greatest(F.length("text") - piece_chars, F.lit(0)) + 1)).cast("int")
    # The ids come first, so that the texts of all other rows are never moved.
    picks = rows.groupBy("lang", "slot").agg(F.min("pick").alias("pick"))
    sample = (rows.join(F.broadcast(picks), ["lang", "slot", "pick"])
              .groupBy("lang", "slot").agg(F.min(F.substring("text", start, F.lit(piece_chars))).alias("text"))
              .orderBy("lang", "slot"))
    texts: dict[str, list[str]] = {}
    for row in sample.toLocalIterator():
        texts.setdefault(row.lang, []).append(_words_only(row.text))
        if len(texts) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages: is lang a language label?")
    return {lang: "\n".join(parts).encode() for lang, parts in texts.items()}


def _compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    for lang, content in sorted(dictionaries.items()):
        shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(level=LEVEL)
        made[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared,
                                              write_content_size=False, write_dict_id=False)
    return made


def _classify(text: str | None, compressors: dict) -> tuple[str, float, float]:
    words = _words_only(text or "")
    data = words.encode()
    if not compressors or not any(map(str.isalpha, words)):
        return UNDETERMINED, 0.0, 0.0
    blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in compressors.items())
    if len(sizes) == 1:
        return sizes[0][1], 1.0, 1.0
    margin = 1 - sizes[0][0] / sizes[1][0]
    # The share of the best label if each per cent of saved bytes doubles the odds.
    odds = [2.0 ** (-100 * (size / sizes[0][0] - 1)) for size, _ in sizes]
    return sizes[0][1], 1 / sum(odds), margin


def language_of(text: Column, dictionaries: dict[str, bytes],
                min_margin: float = MIN_MARGIN) -> Column:
    """``struct(lang_pred, score, accepted)`` of each whole text."""

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(dictionaries)
        for texts in batches:
            found = [_classify(t, compressors) for t in texts]
            yield pd.DataFrame({
                "lang_pred": [f[0] for f in found],
                "score": [f[1] for f in found],
                "accepted": [f[2] >= min_margin and f[0] != UNDETERMINED for f in found],
            })

    return classify(text)
