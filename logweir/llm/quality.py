"""Quality rules: how far a text's habits are from those of its language.

The references are learnt from all labelled documents: for every language, the
shares of character classes and of its most common words.  A document has both
histograms too.  Its distance to a reference is the Jensen-Shannon distance (0:
equal, 1: nothing in common), and the nearest language counts, so a wrong or
missing label does no harm.  Texts that are too short for a histogram are not
judged by it.  Symbol soup, shouted text and word lists lie far from every
language.

Before that, fixed rules reject texts of under 50 words, and texts in which more
than half of the words stand in a repeated passage.

Everything is built-in SQL functions on one row at a time; only the references
need an aggregation, and each has a fixed number of bins.

Defined results: null and empty texts have no words and are rejected.  Repeated
rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.session import work_dir

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
COMMON_WORDS = 40
MIN_CHARS_JUDGED, MIN_WORDS_JUDGED = 200, 50
MAX_CHAR_DISTANCE, MAX_WORD_DISTANCE = 0.3, 0.47

# Characters of each class; all other characters of words make up one more.
CLASSES = {"upper": r"\p{Lu}", "digit": "[0-9]", "stop": "[.,;:!?]", "symbol": SYMBOLS}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs twice or more.

    Most texts have no such window.  In the others, sorting brings equal windows
    together, which is fast for long texts too.
    """
    def twice(windows):
        return let(F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i")))), pairs)

    def pairs(found):
        equal = F.zip_with(found, F.slice(found, 2, F.size(found)), lambda a, b: F.when(
            a.w == b.w, F.array(a.i, b.i)))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda p: p.isNotNull()))))

    def covered(starts):
        # A window covers three words, or fewer if the next one begins inside it.
        return F.aggregate(F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                                      lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))),
                           F.lit(0), lambda total, n: total + n)

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    return F.when(F.size(words) < 4, 0).otherwise(let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(let(twice(w), covered))))


def base_figures(text: Column, words: Column) -> dict[str, Column]:
    """The counts behind the fixed rules."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words).cast("long"),
    }


def _class_counts(text: Column, word_chars: Column) -> Column:
    """Characters of each class, and last of none."""
    named = F.array(*(F.regexp_count(text, F.lit(own)) for own in CLASSES.values()))
    return let(named, lambda n: F.concat(n, F.array(
        word_chars.cast("int") - F.aggregate(n, F.lit(0), lambda total, v: total + v))))


def learn_references(docs: DataFrame, common_words: int = COMMON_WORDS) -> list[dict]:
    """For each value of ``lang`` in ``docs(text, lang)``: ``chars`` and ``words``.

    ``chars`` has the share of each character class; ``words`` maps the most
    common words to their shares of all words.  All labelled documents count.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = _class_counts(F.col("text"), F.length(F.regexp_replace("text", WORD_BREAK, "")))
    chars = (known.select("lang", counts.alias("c")).groupBy("lang")
             .agg(F.array(*(F.sum(F.col("c")[i]) for i in range(len(CLASSES) + 1))).alias("chars")))
    stored = work_dir(docs.sparkSession, "word-counts", fresh=True)
    (known.select("lang", F.explode(F.split("text", WORD_BREAK)).alias("word")).where("word != ''")
     .groupBy("lang", "word").agg(F.count("*").alias("n")).write.parquet(stored))
    words = docs.sparkSession.read.parquet(stored)  # read twice below
    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = (words.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= common_words)
           .groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("top")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return [{"chars": [c / (sum(row.chars) or 1) for c in row.chars],
             "words": {w: n / row.n for w, n in sorted(row.top.items())}}
            for row in chars.join(totals, "lang").join(top, "lang").orderBy("lang").toLocalIterator()]


def _divergence(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence, in bits."""
    middle = (p + q) / 2
    return sum(F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0) for x in (p, q)) / 2


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def _distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _runs(found: Column) -> Column:
    """``struct(word, n)`` for each distinct word of a sorted array."""
    starts = F.filter(F.sequence(F.lit(0), F.size(found) - 1),
                      lambda i: (i == 0) | (found[i] != found[F.greatest(i - 1, F.lit(0))]))
    return F.when(F.size(found) > 0, let(starts, lambda s: F.zip_with(
        s, F.slice(s, 2, F.size(s)),
        lambda a, b: F.struct(found[a].alias("word"), (F.coalesce(b, F.size(found)) - a).alias("n")))))


def distances(text: Column, words: Column, word_chars: Column,
              references: list[dict]) -> tuple[Column, Column]:
    """Distances of a text's characters and words to the nearest language."""
    common = sorted({w for r in references for w in r["words"]})
    chars = F.array(*(F.array(*map(F.lit, r["chars"])) for r in references))
    shares = F.array(*(F.array(*(F.lit(r["words"].get(w, 0.0)) for w in common)) for r in references))

    def to_chars(own):
        return let(_total(own), lambda all_: F.array_min(F.transform(chars, lambda reference: _total(
            F.zip_with(own, reference, lambda n, q: _divergence(n / F.greatest(all_, F.lit(1.0)), q))))))

    def to_words(bins):
        # Common words that the text lacks add half their share.  All other words
        # of the text and the language are one more bin.
        return F.array_min(F.transform(shares, lambda share: let(
            F.struct(_total(F.transform(bins, lambda b: b.p)).alias("own"),
                     _total(F.transform(bins, lambda b: share[b.at])).alias("met"), _total(share).alias("known")),
            lambda t: _total(F.transform(bins, lambda b: _divergence(b.p, share[b.at])))
            + (t.known - t.met) / 2 + _divergence(1 - t.own, 1 - t.known))))

    names = F.array(*map(F.lit, common))
    hits = F.sort_array(F.filter(words, lambda w: w.isin(common)))
    bins = F.transform(let(hits, _runs), lambda r: F.struct(
        (F.array_position(names, r.word) - 1).cast("int").alias("at"), (r.n / F.size(words)).alias("p")))
    bins = F.coalesce(bins, F.array().cast("array<struct<at:int,p:double>>"))
    return _distance(let(_class_counts(text, word_chars), to_chars)), _distance(let(bins, to_words))


def judged(text: Column, references: list[dict]) -> Column:
    """A struct with the base figures, ``base_failed``, the distances and ``kept``."""
    def judge(words):
        figures = base_figures(text, words)

        def verdict(f):
            failed = (f.n_words < MIN_WORDS) | (100 * f.n_repeat_words > 50 * f.n_words)
            by_chars, by_words = (distances(text, words, f.word_chars, references) if references
                                  else (F.lit(None).cast("double"),) * 2)
            by_chars = F.when(f.word_chars >= MIN_CHARS_JUDGED, by_chars)
            by_words = F.when(f.n_words >= MIN_WORDS_JUDGED, by_words)
            return let(F.struct(by_chars.alias("chars"), by_words.alias("words")), lambda d: F.struct(
                *(f[name].alias(name) for name in figures), failed.alias("base_failed"),
                (~failed & (F.coalesce(d.chars, F.lit(0.0)) <= MAX_CHAR_DISTANCE)
                 & (F.coalesce(d.words, F.lit(0.0)) <= MAX_WORD_DISTANCE)).alias("kept"),
                d.chars.alias("char_distance"), d.words.alias("word_distance")))

        return let(F.struct(*(c.alias(name) for name, c in figures.items())), verdict)

    return let(words_of(text), judge)


def judge_quality(docs: DataFrame, references: list[dict]) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with its figures and verdict."""
    return docs.select("doc_id", judged(F.col("text"), references).alias("q")).select("doc_id", "q.*")


def good_documents(docs: DataFrame, references: list[dict]) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns."""
    return docs.where(judged(F.col("text"), references).kept)
