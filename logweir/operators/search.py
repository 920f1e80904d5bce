"""Word search over stored messages, through a lasting index.

    <root>/words/update=<n>/    word, row_id: one row for each word of each message
    <root>/rows/update=<n>/     the indexed rows, in order of row id

Both are sorted, so a search opens only the row groups that hold its words and its
rows.  A word that stands in most messages is as many short rows, never one long list.
Words are unbroken runs of letters, marks and decimal digits, in lower case.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweir import schemas
from logweir.session import PROBED_KEYS

WORD = r"[\p{L}\p{M}\p{Nd}]+"
FOUND = ["row_id", "event_time", "source", "level", "message"]
ROW_GROUP_BYTES = 8 << 20


def words_of(text: Column | str) -> Column:
    """The distinct words of a text; none for null."""
    found = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return F.coalesce(F.array_distinct(F.transform(found, F.lower)), F.array().cast("array<string>"))


def index_rows(rows: DataFrame, root: str) -> None:
    """Add stored ``rows`` to the index at ``root``; earlier rows stay as they are.

    Rows that are added twice are found twice, so pass each row once.
    """
    update = f"update={uuid.uuid4().hex}"
    (rows.select(*FOUND).repartitionByRange("row_id").sortWithinPartitions("row_id")
     .write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{root}/rows/{update}"))
    # A repeated row id may bring other text, so the words of one id are made distinct.
    words = rows.select(F.explode(words_of("message")).alias("word"), "row_id").distinct()
    (words.repartitionByRange("word", "row_id").sortWithinPartitions("word", "row_id")
     .write.option("parquet.bloom.filter.enabled#word", "true")
     .option("parquet.bloom.filter.adaptive.enabled", "true")
     .option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{root}/words/{update}"))


def search_messages(spark: SparkSession, root: str, text: str) -> DataFrame:
    """Indexed rows whose message holds every word of ``text``, latest event first.

    Text without words finds nothing.
    """
    stored = spark.read.schema(T.StructType([schemas.EVENT_LOGS[name] for name in FOUND])).parquet(f"{root}/rows")
    wanted = spark.range(1).select(words_of(F.lit(text))).first()[0]
    if not wanted:
        return stored.limit(0)
    places = spark.read.schema("word string, row_id long").parquet(f"{root}/words").where(F.col("word").isin(wanted))
    ids = (places.select("word", "row_id").distinct().groupBy("row_id").agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") == len(wanted)).select("row_id"))
    few = [row.row_id for row in ids.limit(PROBED_KEYS + 1).collect()]
    rows = (stored.where(F.col("row_id").isin(few)) if len(few) <= PROBED_KEYS
            else stored.join(ids, "row_id", "left_semi"))
    # Rows that share an id may hold the words between them, but not each.
    whole = F.size(F.array_intersect(words_of("message"), F.array(*map(F.lit, wanted)))) == len(wanted)
    return rows.where(whole).select(*FOUND).orderBy(F.col("event_time").desc(), "row_id")
