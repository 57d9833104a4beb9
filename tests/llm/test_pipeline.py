"""The corpus pipeline as a whole, on the smallest sample tables."""

from __future__ import annotations

import corpus_pipeline
from saleflake.llm import jobs
from saleflake.llm.decontaminate import contamination
from saleflake.llm.near_duplicates import near_duplicates
from saleflake.llm.secret_scan import secret_report
from saleflake.llm.tables import stored


def test_every_decision_takes_effect(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    docs = jobs.table(spark, source, "documents")
    columns = docs.columns
    seen = [docs]
    for name, stage in corpus_pipeline.STAGES:
        seen.append(stored(stage(spark, seen[-1], source), name.replace(" ", "-")))
    _, calm, single, clean, safe, packed = seen
    assert all(frame.columns == columns for frame in seen[:-1])
    labels = jobs.table(spark, source, "labels").where("toxic = 0")
    assert calm.join(labels, "doc_id").count() == docs.join(labels, "doc_id").count()
    assert 0 < calm.count() < docs.count()
    assert near_duplicates(single).where("not kept").count() == 0
    assert contamination(clean, jobs.table(spark, source, "benchmark")).where("contaminated").count() == 0
    assert secret_report(safe).where("spans <> ''").count() == 0
    ids = {doc_id for row in packed.select("doc_ids").collect() for doc_id in row.doc_ids}
    assert ids == {row.doc_id for row in safe.select("doc_id").collect()}
