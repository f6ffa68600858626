"""The staged pipeline from raw documents to packed sequences."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline


def test_every_stage_works_on_what_the_one_before_kept(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept, stage(spark, kept, small_dir)
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert kept.columns == docs.columns and 0 < len(ids) <= before.count()
        kept = docs.where(docs.doc_id.isin(list(ids)))
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    assert {r.doc_id for r in pieces} <= ids
    sequences = defaultdict(int)
    for piece in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert piece.offset == sequences[piece.sequence_id]
        sequences[piece.sequence_id] += piece.length
    assert max(sequences.values()) == 2048
