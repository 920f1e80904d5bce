"""The corpus pipeline and the jobs, over the small tables."""

import os
import zlib

from logweir.llm import jobs

import corpus_pipeline


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_stages_pass_on_documents(spark):
    docs = spark.read.parquet(folder("odd") + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder("odd"))
        assert kept.columns == docs.columns, name
        docs = kept
    assert 0 < docs.count() < 1000


def test_pipeline_packs_what_it_keeps(spark):
    packed = corpus_pipeline.run(spark, folder("sf0.001"))
    used = packed.groupBy("sequence_id").sum("length").collect()
    assert used and max(r[1] for r in used) <= 4096


def test_held_out_accuracy_of_language_identification(spark):
    docs = {r.doc_id: r.lang for r in spark.read.parquet(folder("sf0.1") + "/documents.parquet")
            .select("doc_id", "lang").collect()}
    rows = [r for r in jobs.languages(spark, folder("sf0.1")).collect() if r.held_out]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    assert sum(r.lang_pred == docs[r.doc_id] for r in rows) >= 0.95 * len(rows)


def test_jobs_return_each_row_of_odd_tables(spark):
    many = spark.read.parquet(folder("odd") + "/documents.parquet").count()
    for job in (jobs.text_quality, jobs.personal_data, jobs.duplicate_groups, jobs.token_ids, jobs.languages,
                jobs.license_notices):
        assert job(spark, folder("odd")).count() == many, job.__name__
    pages = spark.read.parquet(folder("odd") + "/pages.parquet").count()
    assert jobs.web_archives(spark, folder("odd")).count() == pages
    assert jobs.url_verdicts(spark, folder("odd")).count() == pages
    assert jobs.nearest_vectors(spark, folder("odd")).count() > 0
    assert jobs.packed_documents(spark, folder("odd")).select("doc_id", "piece").count() >= many
