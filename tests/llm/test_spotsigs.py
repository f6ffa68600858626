"""Fingerprints of content-word chains."""

from __future__ import annotations

from quizlake.llm import spotsigs


def test_edited_texts_stay_close_and_others_do_not(spark, small_dir):
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").distinct().orderBy("text").collect()
             if r.text and len(r.text.split()) > 40]
    prints = [spotsigs.signatures(t.encode()) for t in texts]
    cut = [spotsigs.signatures(t[:len(t) * 2 // 3].encode()) for t in texts]
    near = [spotsigs.likeness(a, b) for a, b in zip(prints, cut)]
    far = sorted(spotsigs.likeness(a, b) for a, b in zip(prints[::2], prints[1::2]))
    assert min(near) > 0.4 and sum(near) / len(near) > 0.6
    assert far[len(far) * 9 // 10] < 0.1


def test_likeness_is_the_jaccard_index_of_near_enough_lengths():
    a, b = frozenset(range(100)), frozenset(range(50, 150))
    assert spotsigs.likeness(a, b) == 50 / 150
    assert spotsigs.likeness(a, frozenset(range(3))) == 0  # 0.03 at most
    assert spotsigs.likeness(a, frozenset(range(96, 196)), least=0.1) == 0
    assert spotsigs.likeness(frozenset(), frozenset()) == 1
    assert spotsigs.likeness(a, frozenset()) == 0
    for small in range(1, 60):  # classes never hide a pair that is alike enough
        for large in range(small, 60):
            if spotsigs.length_class(large) - spotsigs.length_class(small) > 1:
                assert small / large < spotsigs.LEAST_LIKENESS


def test_odd_rows(spark):
    rows = [(1, "The cat sat on the mat", "the CAT, sat on the mat!", "x"), (None, None, "", None), (3, "?!", None, "y"),
            (3, "?!", None, "y"), (4, "word " * 200_000, "word " * 200_000 + "end", "fingerprints")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, `a.b` string")
    got = spotsigs.compared(docs, others=["other"])
    assert got.columns == ["doc_id", "a.b", "fingerprint", "other_fingerprint", "other_likeness"]
    by_id = {r.doc_id: r for r in got.collect()}
    assert got.count() == 5
    assert by_id[1].fingerprint == by_id[1].other_fingerprint and by_id[1].other_likeness == 1
    assert by_id[None].fingerprint == by_id[3].fingerprint == "" and by_id[3].other_likeness == 1
    assert 0.99 < by_id[4].other_likeness < 1
    assert spotsigs.compared(docs.limit(0)).count() == 0
