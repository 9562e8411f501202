"""The corpus pipeline on the odd tables: every stage works and its decisions take effect."""

from __future__ import annotations

import corpus_pipeline
from fourfold.llm import jobs
from fourfold.sources.sinks import materialize, work_dir


def test_stages(spark, odd):
    docs = jobs.table(spark, odd, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, odd), work_dir(spark, "test"))
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
        if name == "personal data":
            masked = {r.doc_id: r.text for r in docs.collect()}
            assert any("[EMAIL]" in (t or "") for t in masked.values())
    assert counts[0] >= counts[1] > counts[2] > counts[3] == counts[4] == counts[5] > 0
    assert {r.doc_id: r.text for r in docs.collect()} == {k: t or "" for k, t in masked.items()}
