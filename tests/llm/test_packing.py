"""Whether packing finds related texts anywhere in the corpus and puts them into one window."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quizlake.llm import packing
from quizlake.llm.tokens import default_tokenizer

TOPICS, TEXTS = 25, 16


@pytest.fixture(scope="module")
def topics(spark):
    """Invented texts; a third of each text's words belong to its topic, the id modulo the number of topics."""
    random = np.random.default_rng(4)
    known = Tokenizer.from_file(default_tokenizer()).get_vocab()
    words = random.choice(sorted(w for w in known if w.isascii() and w.isalpha() and w.islower() and len(w) > 4), 3000, False)
    own = [random.choice(words, 40) for _ in range(TOPICS)]
    texts = [" ".join(random.permutation(np.concatenate([random.choice(own[i % TOPICS], 50), random.choice(words, 100)])))
             for i in range(TOPICS * TEXTS)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5, "doc_id")


def test_neighbours_are_those_of_plain_bm25_over_all_documents(spark, topics, tmp_path):
    packing.ship_package(spark)
    kind = packing.id_type(default_tokenizer(), 1)
    (packing.tokenized(topics, default_tokenizer(), 1).withColumn("row", F.monotonically_increasing_id())
     .write.parquet(f"{tmp_path}/tokens"))
    documents = spark.read.parquet(f"{tmp_path}/tokens")
    found = defaultdict(list)
    for link in packing.related(documents, kind, shard_postings=8000).collect():  # about ten shards
        found[link.seed].append(link.row)
    counts = {r.row: Counter(np.frombuffer(r.ids, kind).tolist()) for r in documents.collect()}
    spread = Counter(t for c in counts.values() for t in c)
    mean = sum(sum(c.values()) for c in counts.values()) / len(counts)

    def bm25(query: Counter, text: Counter) -> float:
        norm = 1.2 * (0.25 + 0.75 * sum(text.values()) / mean)
        return sum(max(0, np.log((len(counts) - spread[t] + 0.5) / (spread[t] + 0.5))) * text[t] * 2.2 / (text[t] + norm)
                   for t in query.keys() & text.keys())

    others = counts.keys() - found.keys()
    best = {seed: max(others, key=lambda r: bm25(counts[seed], counts[r])) for seed in found}
    assert len(found) > 20 and sum(best[seed] in found[seed] for seed in found) >= 0.9 * len(found)


def test_a_seed_searches_few_shards_and_still_finds_its_best_neighbour(spark, topics, tmp_path, monkeypatch):
    searches, neighbours = [], packing.neighbours

    def counted(found, kind, shards, most):
        searches.append((found.where("seed").groupBy("row").count().agg(F.max("count")).first()[0], shards,
                         found.where("NOT seed").groupBy("row").count().where("count > 1").count()))
        return neighbours(found, kind, shards, most)

    monkeypatch.setattr(packing, "neighbours", counted)
    packing.ship_package(spark)
    (packing.tokenized(topics, default_tokenizer(), 1).withColumn("row", F.monotonically_increasing_id())
     .write.parquet(f"{tmp_path}/tokens"))
    documents = spark.read.parquet(f"{tmp_path}/tokens")
    best = []
    for searched in (packing.SEARCHED, 1000):
        links = packing.related(documents, packing.id_type(default_tokenizer(), 1), shard_postings=4000, searched=searched)
        best.append({r.seed: r.best.row for r in links.groupBy("seed").agg(F.max(F.struct("score", "row")).alias("best")).collect()})
    few, every = best
    (most, shards, repeated), (all_shards, _, _) = searches
    assert most == packing.SEARCHED < shards == all_shards and not repeated
    assert sum(few.get(seed) == row for seed, row in every.items()) >= 0.9 * len(every)


def test_windows_hold_related_texts(topics):
    windows = defaultdict(list)
    for piece in packing.packed(topics, default_tokenizer(), with_ids=False, shard_postings=8000).collect():
        windows[piece.sequence_id].append(piece.doc_id % TOPICS)

    def alike(groups: list[list[int]]) -> float:
        return sum(Counter(g).most_common(1)[0][1] - 1 for g in groups) / sum(len(g) - 1 for g in groups)

    dealt = np.random.default_rng(1).permutation([topic for w in windows.values() for topic in w])
    by_chance = np.split(dealt, np.cumsum([len(w) for w in windows.values()])[:-1])
    assert alike(list(windows.values())) > 3 * alike([g.tolist() for g in by_chance])


def test_workers_handle_few_texts_at_once():
    batch = pa.record_batch([pa.array(range(2 * packing.BATCH_ROWS + 3))], ["row"])
    parts = list(packing.small(iter([batch, batch.slice(0, 0), batch.slice(5, 1)])))
    assert [p.num_rows for p in parts] == [packing.BATCH_ROWS, packing.BATCH_ROWS, 3, 1]
    assert pa.Table.from_batches(parts).column("row").to_pylist() == [*range(batch.num_rows), 5]


def test_copies_under_one_id_share_no_window_while_others_are_left():
    pieces = packing.fill([[0, 1, 2], [3], [4], [5]], [7, 7, 8, 9, 10, 11], [600, 600, 600, 600, 600, 600], window=1200)
    windows = defaultdict(list)
    for i, _, _, sequence, _ in pieces:
        windows[sequence].append(i)
    assert sum(length for _, _, length, _, _ in pieces) == 3600 and not any({0, 1} <= set(w) for w in windows.values())
