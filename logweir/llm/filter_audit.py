"""What each filter removes, in every order in which the filters could run.

A document's outcome depends only on the set of filters that it fails, so
documents are first counted by that set.  Orders are numbered lexicographically.
A document leaves at a step if the filter there is the first that it fails; all
orders that begin the same way up to that step have neighbouring numbers.  So each
set covers a few intervals of numbers at each step.  Its count is added where an
interval begins and taken off where it ends, and a running sum over the numbers
gives the totals of all orders, without running any of them.

Defined results: null text is empty and null source an empty part.  Several rows
with one id are compared by text like any others, and none of them is earlier than
the rest.  Rows without an id come last.  Labels count as set if any row of
the document sets them.  A table without rows has no parts.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
_LAST_ID = 2**63 - 1


def rank_of(prefix: str, letters: str) -> int:
    """Number of the first lexicographic order of ``letters`` that begins with ``prefix``."""
    left, rank = sorted(letters), 0
    for letter in prefix:
        place = left.index(letter)
        rank += place * factorial(len(left) - 1)
        del left[place]
    return rank


def removal_intervals(letters: str) -> list[tuple[str, int, int, int]]:
    """``(failed, step, first, end)``: in the orders ``first`` to ``end - 1``, documents
    that fail the filters ``failed`` leave at ``step``."""
    found = []
    for size in range(1, len(letters) + 1):
        for failed in combinations(sorted(letters), size):
            passed = [x for x in letters if x not in failed]
            for step in range(1, len(passed) + 2):
                width = factorial(len(letters) - step)
                for before in permutations(passed, step - 1):
                    for letter in failed:
                        first = rank_of("".join(before) + letter, letters)
                        found.append(("".join(failed), step, first, first + width))
    return found


def audit_filters(counts: DataFrame, letters: str, measures: list[str]) -> DataFrame:
    """Removals for each part, order and step: ``part, filter_order, step, kept, removed,
    redundant, unique_fails, <measure>_lost.., shapley``.

    ``counts(part, failed, docs, <measures>)`` has the number of documents that fail
    exactly the filters whose ``letters`` stand, sorted, in ``failed``.
    """
    spark = counts.sparkSession
    orders = ["".join(p) for p in permutations(sorted(letters))]
    steps = len(letters)
    values = ["docs", *measures]
    ends = spark.createDataFrame(
        [(failed, step, at, sign) for failed, step, first, end in removal_intervals(letters)
         for at, sign in ((first, 1), (end, -1)) if at < len(orders)],
        "failed string, step int, number int, sign int")
    changes = counts.join(F.broadcast(ends), "failed").select(
        "part", "step", "number", *((F.col("sign") * F.col(v)).alias(v) for v in values))
    # Every order and step gets a row, also where nothing changes.
    totals = counts.groupBy("part").agg(
        F.sum("docs").alias("all_docs"),
        *(F.sum(F.when(F.col("failed").contains(x), F.col("docs")).otherwise(0)).alias(f"fails_{x}") for x in letters),
        *(F.sum(F.when(F.col("failed") == x, F.col("docs")).otherwise(0)).alias(f"only_{x}") for x in letters))
    places = totals.select("part", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("number"),
        *(F.lit(0).cast("long").alias(v) for v in values))
    summed = changes.unionByName(places).groupBy("part", "step", "number").agg(*(F.sum(v).alias(v) for v in values))

    def running(by: str, along: str) -> Window:
        return (Window.partitionBy("part", by).orderBy(along)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def of_letter(kind: str) -> Column:
        return F.coalesce(*(F.when(F.col("letter") == x, F.col(f"{kind}_{x}")) for x in letters))

    at_step = (summed.select("part", "step", "number", *(F.sum(v).over(running("step", "number")).alias(v) for v in values))
               .withColumn("filter_order", F.array(*map(F.lit, orders))[F.col("number")])
               .withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1)))
               .withColumn("gone", F.sum("docs").over(running("number", "step")))
               .withColumn("shapley", F.sum("docs").over(Window.partitionBy("part", "letter"))))
    return at_step.join(totals, "part").select(
        "part", "filter_order", "step", (F.col("all_docs") - F.col("gone")).alias("kept"), F.col("docs").alias("removed"),
        (of_letter("fails") - F.col("docs")).alias("redundant"), of_letter("only").alias("unique_fails"),
        *(F.col(m).alias(f"{m}_lost") for m in measures), "shapley")


def text_failures(text: Column) -> Column:
    """Letters of the filters that a text fails by itself: A, too few words; B, repetitive
    words; C, many capitals; D, symbols of markup or code."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return F.transform(F.array(words), lambda w: F.concat(
        F.when(F.size(w) < 50, "A").otherwise(""),
        F.when(100 * F.size(F.array_distinct(w)) < 65 * F.size(w), "B").otherwise(""),
        F.when(100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text), "C").otherwise(""),
        F.when(text.rlike("[#$%&*|]"), "D").otherwise("")))[0]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, docs, good, toxic``: documents of each source by the filters that
    they fail.  Filter E rejects a text that a document with a smaller id has, too."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    path = work_dir(spark, "filter-audit", fresh=True)
    # Read twice below, and small: one digest for each text.
    (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc_id"),
                 F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
                 text_failures(text).alias("own"))
     .write.parquet(path))
    judged = spark.read.schema("doc_id long, part string, digest string, own string").parquet(path)
    # Joined by text and id, so the copies of one text meet in many tasks.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    return (judged.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .groupBy("part", F.concat("own", F.when(F.col("is_first"), "").otherwise("E")).alias("failed"))
            .agg(F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
