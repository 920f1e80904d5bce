"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept.  ``run`` writes every
stage's result as Parquet under the shared checkpoint folder and reads it back,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm import langid, neardup, packing, pii, quality
from logweir.session import prepare_session, work_dir
from logweir.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told."""
    found = langid.language_of(F.col("text"), langid.fit_dictionaries(docs))
    return docs.where(found.accepted)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality.good_documents(docs, quality.learn_references(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return neardup.without_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks personal data, and the terms that disclose it, in the texts."""
    return pii.mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in sequences of 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near-duplicates", distinct_documents),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; returns the packing."""
    docs = prepare_session(spark).read.parquet(table_path(sf_dir, "documents"))
    folder = work_dir(spark, "pipeline", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
