"""Finding and masking personal data, and the terms that give it away.

Patterns find e-mail addresses, IPv4 addresses, payment cards and phone
numbers.  A masked address can still be guessed if a rare word of the same text
is found nowhere else.  So the corpus is searched for such terms.  For a protected
value ``e`` and a term ``t`` of one text, the disclosure is the share of the information
in ``e`` that ``t`` reveals, PMI(e; t) / IC(e):

    1 - log((docs(t) + 1) / (docs(e, t) + docs(e) / docs)) / log(docs / docs(e))

The estimate of how often ``e`` comes with ``t`` is smoothed by one more
document that has ``t`` and is like the corpus as a whole.  So terms of values
that occur only once are scored too.  Terms at or above the threshold are masked in
texts that hold personal data.

A rare word of one text with an address says little about other texts.  So a term is
masked in texts without personal data only if the corpus supports it: if the lower bound
of a confidence interval for the share of its texts that hold the value is high enough.
Equal texts count once, so copies prove nothing.

Defined results: null text has no spans and stays null when masked.  Spans of
different kinds may overlap; a masked overlap gets the label of the first.
Repeated rows get equal results.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.session import work_dir

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
TEXTS_AT_ONCE = 200
CONFIDENCE = 1.96  # standard deviations: 95 %

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
_NOT_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[int, int, str]


def _emails(text: str) -> Iterator[Span]:
    """Searches from each @, so that long runs of letters cost linear time."""
    after = 0
    for match in _DOMAIN.finditer(text):
        before = text[after:match.start()]
        local = len(before) - len(before.rstrip(_LOCAL_PART))
        if local:
            yield match.start() - local, match.end(), "email"
        after = match.end() if local else match.start() + 1


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def find_spans(text: str | None) -> list[Span]:
    """``(start, end, kind)`` of personal data, by start and then kind."""
    if not text:
        return []
    found = list(_emails(text)) if "@" in text else []
    for match in _IP.finditer(text):
        # Long parts are compared by length first: int() is slow on huge runs.
        parts = [p.lstrip("0") for p in match.group().split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _NOT_DIGITS.sub("", match.group())
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((*match.span(), "card"))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGITS.sub("", match.group())) <= 15:
                found.append((*match.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _outside(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """The words of ``text`` that no span touches; ``spans`` are sorted."""
    at, end = 0, 0
    for match in _WORD.finditer(text):
        while at < len(spans) and spans[at][0] < match.end():
            end, at = max(end, spans[at][1]), at + 1
        if match.start() >= end:
            yield match


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each batch, ``(term, n)`` with the number of texts that have the term,
    and the number of texts under an empty term.  For each text with protected
    values, ``(text_key, entities, terms)``."""
    columns = ["text_key", "entities", "terms", "term", "n"]
    for batch in batches:
        counts, rows = Counter({"": len(batch)}), []
        for text in batch["text"]:
            if spans := find_spans(text):
                terms = {match.group().lower() for match in _outside(text, spans)}
                values = {f"{kind}:{text[start:end].lower()}" for start, end, kind in spans}
                rows.append((hashlib.md5(text.encode()).hexdigest(),
                             [hashlib.md5(v.encode()).hexdigest() for v in values], list(terms), None, None))
            else:
                terms = {word.lower() for word in set(_WORD.findall(text))}
            counts.update(terms)
        yield pd.DataFrame(rows, columns=columns).astype({"n": "Int64"})
        yield pd.DataFrame({"text_key": None, "entities": None, "terms": None,
                            "term": list(counts), "n": list(counts.values())}).astype({"n": "Int64"})


def _least_share(hits: Column, tries: Column) -> Column:
    """Lower end of the Wilson interval for a share of which ``hits`` in ``tries`` are known."""
    z2 = CONFIDENCE**2
    share = hits / tries
    return (share + z2 / (2 * tries) - CONFIDENCE * F.sqrt(share * (1 - share) / tries + z2 / (4 * tries * tries))) / (
        1 + z2 / tries)


def disclosing_terms(docs: DataFrame, threshold: float = 0.8, least_share: float = 0.5) -> DataFrame:
    """``(term, everywhere)``: the lower-case words of ``docs(text)`` that reveal a protected value,
    and whether they do so in texts without it, too."""
    spark = docs.sparkSession
    stored = [work_dir(spark, "disclosure", fresh=True) for _ in range(2)]
    (docs.select("text").where(F.col("text").isNotNull()).distinct()
     .mapInPandas(_count_words, "text_key string, entities array<string>, terms array<string>, term string, n long")
     .write.parquet(stored[0]))
    counted = spark.read.parquet(stored[0])
    holders = counted.where(F.col("text_key").isNotNull())
    of_term = counted.where(F.col("term").isNotNull()).groupBy("term").agg(F.sum("n").alias("with_term"))
    total = F.lit((counted.where(F.col("term") == "").agg(F.sum("n")).first()[0] or 0) + 1)

    # Values found in exactly the same texts disclose alike, so they are counted as
    # one.  A text with very many values then needs few pairs of value and term.
    held = holders.select("text_key", F.explode("entities").alias("entity"))
    same_texts = held.groupBy("entity").agg(
        F.count("*").alias("with_entity"), F.expr("bit_xor(xxhash64(text_key))").alias("a"),
        F.expr("bit_xor(xxhash64(text_key, 1))").alias("b"))
    groups = held.join(same_texts, "entity").select("text_key", "with_entity", "a", "b").distinct()
    together = (groups.join(holders.select("text_key", "terms"), "text_key")
                .select("with_entity", "a", "b", F.explode("terms").alias("term"))
                .groupBy("with_entity", "a", "b", "term").agg(F.count("*").alias("together"))
                .select("term", "with_entity", "together").distinct())
    share = F.col("with_entity") / total
    given_away = F.lit(1.0) - F.log((F.col("with_term") + 1) / (F.col("together") + share)) / -F.log(share)
    supported = _least_share(F.col("together"), F.col("with_term")) >= least_share
    (together.join(of_term, "term").where(given_away >= threshold)
     .groupBy("term").agg(F.max(supported).alias("everywhere")).write.parquet(stored[1]))
    return spark.read.schema("term string, everywhere boolean").parquet(stored[1])


def _hashes(words) -> np.ndarray:
    return pd.util.hash_array(np.array(list(words), dtype=object), categorize=False).view(np.int64)


def _finder(terms: DataFrame) -> Callable[[pd.Series], Iterator[list[Span]]]:
    """A function that finds the spans of each text, those of ``terms`` included.

    Tasks get the terms as sorted 64-bit hashes, so texts need no join.  Their
    number follows the vocabulary, which grows far slower than the texts.
    """
    hashed = F.pandas_udf(lambda words: pd.Series(_hashes(words)), "long")
    found = terms.select(hashed("term").alias("h"), "everywhere").toArrow()
    order = np.argsort(found["h"].to_numpy())
    known = terms.sparkSession.sparkContext.broadcast(
        (found["h"].to_numpy()[order], found["everywhere"].to_numpy()[order]))

    def spans_in(texts: pd.Series) -> Iterator[list[Span]]:
        words = [set(_WORD.findall(text)) if text else set() for text in texts]
        lower = list({word.lower() for word in set().union(*words)})
        terms, everywhere = known.value
        near_values, anywhere = set(), set()
        if len(terms) and lower:
            hashes = _hashes(lower)
            at = np.searchsorted(terms, hashes).clip(max=len(terms) - 1)
            same = terms[at] == hashes
            near_values = {lower[i] for i in np.flatnonzero(same)}
            anywhere = {lower[i] for i in np.flatnonzero(same & everywhere[at])}
        for text, own in zip(texts, words, strict=True):
            spans = find_spans(text)
            hits = near_values if spans else anywhere
            if any(word.lower() in hits for word in own):
                spans = sorted(spans + [(*match.span(), TERM) for match in _outside(text, spans)
                                        if match.group().lower() in hits],
                               key=lambda s: (s[0], (*KINDS, TERM).index(s[2])))
            yield spans

    def spans_of(texts: pd.Series) -> Iterator[list[Span]]:
        # The words of a few texts at a time take little memory.
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            yield from spans_in(texts.iloc[at:at + TEXTS_AT_ONCE])

    return spans_of


_REPORT = "n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string"


def report_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: counts, digest and spans of personal data."""
    spans_of = _finder(disclosing_terms(docs))

    @F.pandas_udf(_REPORT)
    def report(texts: pd.Series) -> pd.DataFrame:
        """Counts by kind, and spans as ``kind:start:end`` without and with terms."""
        rows = []
        for found in spans_of(texts):
            kinds = [kind for _, _, kind in found]
            shown = [f"{kind}:{start}:{end}" for start, end, kind in found]
            rows.append((*(kinds.count(k) for k in KINDS),
                         ",".join(s for s, k in zip(shown, kinds, strict=True) if k != TERM), ",".join(shown)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_spans", "spans"])

    return (docs.select("doc_id", report("text").alias("r"))
            .select("doc_id", "r.n_email", "r.n_ip", "r.n_card", "r.n_phone",
                    F.sha2("r.base_spans", 256).alias("base_sha256"), "r.spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and the terms that disclose it masked in ``text``."""
    spans_of = _finder(disclosing_terms(docs))

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        """Each text with labels such as ``[EMAIL]`` in place of its spans."""
        out = []
        for text, spans in zip(texts, spans_of(texts), strict=True):
            parts, at = [], 0
            for start, end, kind in spans:
                if start >= at:
                    parts += [text[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            out.append("".join(parts) + text[at:] if parts else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", masked("text"))
