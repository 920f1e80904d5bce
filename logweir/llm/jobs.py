"""The operators applied to a folder of tables: ``job(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm import (ann, bpe, contamination, filter_audit, langid, licenses, neardup, packing, pii,
                         quality, urls, warc)
from logweir.session import prepare_session
from logweir.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return prepare_session(spark).read.parquet(table_path(base_dir, name))


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality figures of each document, and whether it is kept."""
    docs = _table(spark, base_dir, "documents")
    return quality.judge_quality(docs, quality.learn_references(docs))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts, digest and spans."""
    return pii.report_personal_data(_table(spark, base_dir, "documents"))


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the text they decode to."""
    return bpe.encode_documents(_table(spark, base_dir, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, base_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)))
    dictionaries = langid.fit_dictionaries(docs.where(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", langid.language_of(F.col("text"), dictionaries).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of near-duplicates, at a similarity of 0.85 or more."""
    return neardup.near_duplicates(_table(spark, base_dir, "documents"), percent=85)


def web_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page as read back from WARC archives that hold equal payloads once."""
    return warc.archived_pages(_table(spark, base_dir, "pages"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence texts and notices in each document, best first."""
    return _table(spark, base_dir, "documents").select(
        "doc_id", licenses.licenses_in(F.col("text")).alias("licenses"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, aliases included."""
    pages = _table(spark, base_dir, "pages")
    return urls.judge_urls(pages, urls.page_links(pages))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, base_dir, "embeddings")
    return ann.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five filters remove from each source, in each of their 120 orders."""
    counts = filter_audit.failure_counts(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
    return filter_audit.audit_filters(counts, "ABCDE", ["good", "toxic"])


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in a benchmark, and in which of its items."""
    found = contamination.find_contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
