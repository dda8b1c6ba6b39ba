"""All stages of the corpus pipeline, one after another."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_works_on_what_the_one_before_kept(spark, sf_small, tmp_path):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, sf_small).write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        assert docs.columns == columns, name
        kept = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(kept) == len(set(kept)) and ids.issuperset(kept), name
        ids = set(kept)
        left.append(len(kept))
    # the first three stages find something in these documents; the fourth changes texts only
    assert left[0] > left[1] > left[2] > left[3] == left[4] > left[0] / 2
    mix = corpus_pipeline.run(spark, sf_small)
    assert {r.doc_id for r in mix.select("doc_id").collect()} <= ids
