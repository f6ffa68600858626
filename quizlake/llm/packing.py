"""Packing documents into training sequences with lexically related neighbours.

A document's full windows stand alone; what is left of it, its rest, shares a window. As many
documents as there are such windows are drawn as seeds. All others lie in a sharded BM25 inverted
index whose term statistics cover the whole corpus. Related documents share a shard, and every seed
searches the shards nearest to its most telling terms, so that a seed costs as much in a large corpus
as in a small one. Neighbours that several seeds want go to the seed they suit best, and each seed
takes its own, best first, until its window is full. A rest that does not fit is cut. What is left
fills the windows that still have room, so only a group's last window can fall short, and that is
cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import math
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlake.llm.tokens import encoder
from quizlake.llm.workers import ship_package
from quizlake.session import cut_lineage, new_work_dir

WINDOW = 2048
#: Terms of a seed's query: those with the greatest weight in the seed.
QUERY_TERMS = 32
#: Neighbours that a seed asks for, in multiples of those that fill its window.
NEIGHBOURS = 3
#: Postings of one index shard and documents placed by one task; both bound a task's memory.
SHARD_POSTINGS, GROUP_DOCUMENTS = 1_000_000, 8192
#: Documents whose ids or terms a worker handles at once.
BATCH_ROWS = 512
#: Index shards that a seed searches; as many as there are make the search exact.
SEARCHED = 12
#: Documents by which cells of related documents are found: for each cell, and at most in all.
CELL_SAMPLE, SAMPLE = 64, 32_768
#: Terms that describe a cell, and rounds of dealing the sample to the cells.
CELL_TERMS, CELL_ROUNDS = 1024, 5
#: Times that documents which found their seed's window full are offered to the next best seed.
OFFERS = 3
#: Nearly equal neighbours, such as copies, are dealt to different seeds by this share of the best score.
SPREAD = 0.02
K1, B = 1.2, 0.75
TOKENS = "doc_id long, tokens long, ids binary, terms binary, counts binary"
ENTRIES = "row long, doc_id long, size long, seed boolean, terms binary, weights binary, shard int"
LINKS = "seed long, row long, score double, room long, size long"
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


def as_rows(schema: str, columns: list) -> pa.RecordBatch:
    return pa.record_batch(columns, [column.split()[0] for column in schema.split(", ")])


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``BATCH_ROWS``, so that a worker never holds the results of many texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def id_type(tokenizer: str, end_id: int) -> str:
    """The smallest type that holds all of a tokenizer's ids."""
    return "<u2" if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Per document its ids, and its distinct ids with their counts (up to 65,535), each in as few bytes as will do."""
    kind = id_type(tokenizer, end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        for batch in small(batches):
            ids = [np.frombuffer(encode(t.as_py() or b"") + end, "<u4").astype(kind) for t in batch.column(1)]
            counted = [np.unique(i, return_counts=True) for i in ids]
            yield as_rows(TOKENS, [batch.column(0), pa.array([len(i) for i in ids], pa.int64()),
                                   pa.array([i.tobytes() for i in ids], pa.binary()),
                                   pa.array([t.tobytes() for t, _ in counted], pa.binary()),
                                   pa.array([c.clip(max=65535).astype("<u2").tobytes() for _, c in counted], pa.binary())])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, TOKENS)


def document_frequencies(documents: DataFrame, kind: str) -> np.ndarray:
    """In how many documents each token id occurs; as long as the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            part = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=len(total))
            part[:len(total)] += total
            total = part
        yield pa.record_batch([np.flatnonzero(total), total[total > 0]], ["term", "documents"])

    rows = documents.select("terms").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect()
    frequencies = np.zeros(1 + max((r[0] for r in rows), default=0), np.int64)
    for term, documents_with in rows:
        frequencies[term] = documents_with
    return frequencies


def ranked_terms(batch: pa.RecordBatch, kind: str, idf: np.ndarray, mean_tokens: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per document its terms with a BM25 weight above zero, and these weights, the weightiest first."""
    ranked = []
    for tokens, terms, counts in zip(*(batch.column(c).to_pylist() for c in ("tokens", "terms", "counts"))):
        terms, counts = np.frombuffer(terms, kind), np.frombuffer(counts, "<u2").astype(np.float32)
        weights = idf[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * tokens / mean_tokens))
        order = np.argsort(-weights, kind="stable")[:np.count_nonzero(weights)]
        ranked.append((terms[order], weights[order]))
    return ranked


class Cells:
    """Cells of documents that share telling terms, found by k-means over a sample, and the index shards they fill.

    A cell that fills several shards is dealt evenly over them.
    """

    def __init__(self, sample: list[np.ndarray], postings: np.ndarray, idf: np.ndarray, cells: int, shards: float):
        """``sample`` holds telling terms, ``postings`` the numbers of all terms; all documents fill ``shards``."""
        self.cells = max(1, min(cells, len(sample)))
        terms = np.concatenate([np.zeros(0, int), *sample])
        of = np.repeat(np.arange(len(sample)), [len(t) for t in sample])
        cell = np.full(len(sample), -1)
        cell[np.random.default_rng(5).permutation(len(sample))[:self.cells]] = np.arange(self.cells)
        for _ in range(CELL_ROUNDS):
            self._describe(cell[of], terms, idf)
            cell = self.nearest(sample, 1)[:, 0]
        share = np.bincount(cell, postings, self.cells) / max(1, postings.sum())
        self.parts = np.ceil(share * shards).astype(int).clip(1)
        self.start = np.cumsum(self.parts) - self.parts

    def _describe(self, cell: np.ndarray, terms: np.ndarray, idf: np.ndarray) -> None:
        """Keep each cell's weightiest terms, as postings of an index over the cells."""
        found, counts = np.unique(cell[cell >= 0] * len(idf) + terms[cell >= 0], return_counts=True)
        cell, terms = np.divmod(found, len(idf))
        weights = counts * idf[terms].astype(float) ** 2
        weights /= np.sqrt(np.bincount(cell, weights ** 2, self.cells))[cell]
        order = np.lexsort((-weights, cell))
        order = order[np.arange(len(cell)) - np.searchsorted(cell, cell) < CELL_TERMS]
        order = order[np.argsort(terms[order], kind="stable")]
        self.places, self.weights = cell[order].astype("<u2"), weights[order].astype("<f4")
        self.first = np.concatenate(([0], np.cumsum(np.bincount(terms[order], minlength=len(idf)))))

    def nearest(self, queries: list[np.ndarray], most: int) -> np.ndarray:
        """Per query, given by its telling terms, its ``most`` nearest cells, nearest first."""
        best = [np.zeros((0, min(most, self.cells)), int)]
        for some in (queries[i:i + 128] for i in range(0, len(queries), 128)):
            terms = np.concatenate(some)
            of = np.repeat(np.arange(len(some)) * self.cells, [len(t) for t in some])
            first = self.first[terms]
            counts = self.first[terms.astype(int) + 1] - first
            at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
            scores = np.bincount(np.repeat(of, counts) + self.places[at], self.weights[at], len(some) * self.cells)
            scores = scores.reshape(-1, self.cells)
            best.append(scores.argmax(1)[:, None] if most == 1 else np.argsort(-scores, 1, kind="stable")[:, :most])
        return np.concatenate(best)

    def shards(self, queries: list[np.ndarray], rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` nearest shards of every query: places of the queries, and shards."""
        near = self.nearest(queries, most)
        parts = self.parts[near].clip(max=most).ravel()
        cell, of = np.repeat(near.ravel(), parts), np.repeat(np.arange(near.size) // near.shape[1], parts)
        part = np.arange(len(cell)) - np.repeat(np.cumsum(parts) - parts, parts) + rows[of]
        kept = np.arange(len(of)) - np.searchsorted(of, of) < most
        return of[kept], (self.start[cell] + part % self.parts[cell])[kept]


def fitted_cells(documents: DataFrame, kind: str, idf: np.ndarray, mean_tokens: float, count: int, shards: float) -> Cells:
    """Cells for documents that fill ``shards`` index shards, about two for each, from a sample of ``count`` documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            ranked = [terms for terms, _ in ranked_terms(batch, kind, idf, mean_tokens)]
            yield pa.record_batch([batch.column(0), pa.array([t[:QUERY_TERMS].tobytes() for t in ranked], pa.binary()),
                                   pa.array([len(t) for t in ranked], pa.int64())], ["row", "terms", "postings"])

    cells = min(math.ceil(2 * shards), SAMPLE // 8)
    share = min(SAMPLE, CELL_SAMPLE * cells) / count
    drawn = F.pmod(F.xxhash64(F.lit("cell"), "row"), F.lit(1 << 40)) < share * (1 << 40)
    sample = sorted(documents.where(drawn).select("row", "tokens", "terms", "counts")
                    .mapInArrow(run, "row long, terms binary, postings long").collect())
    return Cells([np.frombuffer(r.terms, kind) for r in sample], np.array([r.postings for r in sample], int), idf, cells, shards)


def entries(documents: DataFrame, kind: str, idf: np.ndarray, mean_tokens: float, window: int, cells: Cells, searched: int) -> DataFrame:
    """Queries of the seeds, once for each shard they search, and BM25 postings of the others, each in its shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            ranked = ranked_terms(batch, kind, idf, mean_tokens)
            tokens, rows = batch.column(2).to_numpy(), batch.column(0).to_numpy()
            seeds = batch.column(3).to_numpy(zero_copy_only=False)
            size = pa.array(np.where(seeds, window - tokens % window, tokens % window))
            telling = [terms[:QUERY_TERMS] for terms, _ in ranked]
            terms = pa.array([(few if seed else all_terms).tobytes() for seed, few, (all_terms, _) in zip(seeds, telling, ranked)], pa.binary())
            weights = pa.array([None if seed else w.astype("<f2").tobytes() for seed, (_, w) in zip(seeds, ranked)], pa.binary())
            for chosen, most in ((np.flatnonzero(~seeds), 1), (np.flatnonzero(seeds), searched)):
                of, shard = cells.shards([telling[i] for i in chosen], rows[chosen], most)
                columns = (batch.column(0), batch.column(1), size, batch.column(3), terms, weights)
                yield as_rows(ENTRIES, [*(c.take(pa.array(chosen[of])) for c in columns), pa.array(shard, pa.int32())])

    return documents.select("row", "doc_id", "tokens", "seed", "terms", "counts").mapInArrow(run, ENTRIES)


class Bm25Index:
    """Inverted index over one shard's documents, given as record batches of entries."""

    def __init__(self, batches: list[pa.RecordBatch], kind: str):
        documents = pa.Table.from_batches(batches)
        self.rows, self.sizes = (documents.column(name).to_numpy() for name in ("row", "size"))
        self.doc_ids = documents.column("doc_id").to_pylist()
        weights = documents.column("weights").to_pylist()
        terms = np.frombuffer(b"".join(documents.column("terms").to_pylist()), kind)
        order = np.argsort(terms, kind="stable")
        self.places = np.repeat(np.arange(len(weights)), [len(w) // 2 for w in weights])[order]
        self.weights = np.frombuffer(b"".join(weights), "<f2")[order].astype(float)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(terms, minlength=1))))
        self.spread = np.tile(np.random.default_rng(3).random(len(weights)) * SPREAD, 2)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Every document's BM25 score for the query ``terms``."""
        terms = terms[terms < len(self.first) - 1]
        runs = [slice(a, b) for a, b in zip(self.first[terms].tolist(), self.first[terms + 1].tolist())] or [slice(0)]
        places, weights = (np.concatenate([column[run] for run in runs]) for column in (self.places, self.weights))
        return np.bincount(places, weights, len(self.rows)).astype(float, copy=False)

    def neighbours(self, seed: int, doc_id: int | None, terms: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the best documents other than copies under the seed's own doc_id."""
        scores = self.scores(terms)
        found = np.flatnonzero(scores)
        if not len(found):
            return found, scores[found]
        scores = scores[found]
        scores += self.spread[found + seed * 7919 % len(self.rows)] * scores.max()
        if most < len(found):
            best = np.argpartition(scores, len(found) - most)[-most:]
            found, scores = found[best], scores[best]
        if doc_id is not None:
            other = np.array([self.doc_ids[i] != doc_id for i in found.tolist()])
            found, scores = found[other], scores[other]
        return found, scores


def neighbours(found: DataFrame, kind: str, shards: int, most: int) -> DataFrame:
    """Each seed's ``most`` best neighbours in the shards it searches: seed, row, score, room of the seed, size of the neighbour."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, index = [], None
        for batch in batches:  # documents come first, then the seeds
            queries = batch.filter(batch.column("seed"))
            if queries.num_rows < batch.num_rows:
                documents.append(batch.slice(0, batch.num_rows - queries.num_rows))
            if not queries.num_rows or not documents:
                continue
            index = index or Bm25Index(documents, kind)
            links = []
            for seed, doc_id, room, terms in zip(*(queries.column(c).to_pylist() for c in ("row", "doc_id", "size", "terms"))):
                best, scores = index.neighbours(seed, doc_id, np.frombuffer(terms, kind), most)
                links.append((np.full(len(best), seed), index.rows[best], scores, np.full(len(best), room), index.sizes[best]))
            yield as_rows(LINKS, [np.concatenate(column) for column in zip(*links)])

    dealt = found.repartitionById(shards, F.col("shard")).sortWithinPartitions("seed")
    rank = F.row_number().over(Window.partitionBy("seed").orderBy(F.desc("score"), "row"))
    return dealt.drop("shard").mapInArrow(run, LINKS).withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")


def related(documents: DataFrame, kind: str, window: int = WINDOW, shard_postings: int = SHARD_POSTINGS,
            searched: int = SEARCHED) -> DataFrame:
    """Draw one seed for each window that the rests of all documents fill, and find the seeds' neighbours."""
    rest = F.col("tokens") % window
    total, tokens, rests, shared, postings = documents.agg(
        F.count("*"), F.sum("tokens"), F.sum(rest), F.count_if(rest > 0), F.sum(F.length("counts") / 2)).first()
    if not shared:
        return documents.sparkSession.createDataFrame([], LINKS)
    share = rests / (window * shared)
    seed = F.pmod(F.xxhash64(F.lit("seed"), "row"), F.lit(1 << 20)) < share * (1 << 20)
    documents = documents.where(rest > 0).withColumn("seed", seed)
    frequencies = document_frequencies(documents, kind)
    idf = np.log((total - frequencies + 0.5) / (frequencies + 0.5)).clip(0).astype(np.float32)
    cells = fitted_cells(documents, kind, idf, tokens / total, shared, postings / shard_postings)
    found = entries(documents, kind, idf, tokens / total, window, cells, searched)
    return neighbours(found, kind, int(cells.parts.sum()), 4 + round(NEIGHBOURS / share))


def claimed(links: DataFrame) -> DataFrame:
    """Which seed's chain each row joins, and its place there: row, chain, place.

    A row goes to the seed it suits best among those with room left. Rows whose seeds are all full
    follow in the chain of the best one, so that they at least share a window with each other.
    """
    links = cut_lineage(links)
    suits = links.groupBy("row").agg(F.max(F.struct("score", "seed")).alias("best")).select("row", "best.*")
    taken = suits.select("row", "seed", (F.lit(OFFERS) - closeness(F.col("score"))).alias("place"))
    for offer in range(OFFERS):
        best = links.groupBy("row").agg(F.max(F.struct("score", "seed", "room", "size")).alias("best")).select("row", "best.*")
        before = F.sum("size").over(Window.partitionBy("seed").orderBy(F.desc("score"), "row").rowsBetween(Window.unboundedPreceding, -1))
        won = cut_lineage(best.withColumn("before", F.coalesce(before, F.lit(0))).where("before < room")
                          .select("row", "seed", "size", (F.lit(offer) - closeness(F.col("score"))).alias("place")))
        taken = taken.unionByName(won.drop("size"))
        used = won.groupBy("seed").agg(F.sum("size").alias("used"))
        links = (links.join(won.select("row"), "row", "left_anti").join(used, "seed", "left")
                 .withColumn("room", F.col("room") - F.coalesce("used", F.lit(0))).where("room > 0").drop("used"))
    return taken.groupBy("row").agg(F.min(F.struct("place", "seed")).alias("first")).select(
        "row", F.col("first.seed").alias("chain"), "first.place")


def closeness(score) -> F.Column:
    """A score between 0 and 1 in the order of ``score``."""
    return score / (1 + score)


def fill(chains: list[list[int]], doc_ids: list[int | None], tokens: list[int], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover every id once.

    Each chain is a list of related documents, best first, and is cut into windows. The fullest of
    the windows that end a chain are completed with the parts of the emptiest. Copies with one
    doc_id share a window only when nothing else is left.
    """
    full = [[(i, start, window)] for i, count in enumerate(tokens) for start in range(0, count - window + 1, window)]
    begun, spare = [], deque()
    for chain in chains:
        parts, room, inside = [], window, set()
        for i in chain:
            start, length = tokens[i] // window * window, tokens[i] % window
            if doc_ids[i] is not None and doc_ids[i] in inside:
                if length:
                    spare.append((i, start, length))
                continue
            while length:
                take = min(room, length)
                parts.append((i, start, take))
                inside.add(doc_ids[i])
                start, length, room = start + take, length - take, room - take
                if not room:
                    full.append(parts)
                    parts, room, inside = [], window, set()
        if len(parts) > 1:
            begun.append((room, parts))
        else:
            spare.extend(parts)
    begun = deque(parts for _, parts in sorted(begun))
    parts = []
    while begun or spare:
        parts = begun.popleft() if begun else []
        inside, room = {doc_ids[i] for i, _, _ in parts}, window - sum(length for _, _, length in parts)
        while room and (spare or begun):
            if not spare:
                spare.extend(begun.pop())
            for _ in range(len(spare)):
                if doc_ids[spare[0][0]] is None or doc_ids[spare[0][0]] not in inside:
                    break
                spare.rotate(-1)
            i, start, length = spare.popleft()
            take = min(room, length)
            parts.append((i, start, take))
            inside.add(doc_ids[i])
            room -= take
            if take < length:
                spare.appendleft((i, start + take, length - take))
        if not room:
            full.append(parts)
            parts = []
    left, room = sum(length for _, _, length in parts), 0  # the last window, cut at powers of two
    for i, start, length in parts:
        while length:
            if not room:
                room = 1 << left.bit_length() - 1
                left -= room
                full.append([])
            take = min(room, length)
            full[-1].append((i, start, take))
            start, length, room = start + take, length - take, room - take
    pieces = []
    for sequence, parts in enumerate(full):
        offset = 0
        for i, start, length in parts:
            pieces.append((i, start, length, sequence, offset))
            offset += length
    return pieces


def placed(members: DataFrame, groups: int, window: int) -> DataFrame:
    """Per row its pieces, as 64-bit numbers: start, length, sequence_id, offset."""
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("chain", "ascending"), ("place", "ascending"), ("row", "ascending")])
        chain = group.column("chain").to_numpy()
        chains = [c.tolist() for c in np.split(np.arange(len(chain)), np.flatnonzero(np.diff(chain)) + 1)]
        pieces = np.array(fill(chains, group.column("doc_id").to_pylist(), group.column("tokens").to_pylist(), window), "<i8")
        pieces = pieces[np.lexsort((pieces[:, 1], pieces[:, 0]))]
        pieces[:, 3] += group.column("part")[0].as_py() << 32
        ends = np.searchsorted(pieces[:, 0], np.arange(len(chain) + 1))
        return pa.table({"row": group.column("row"), "pieces": [pieces[a:b, 1:].tobytes() for a, b in zip(ends, ends[1:])]})

    return (members.withColumn("part", F.pmod(F.xxhash64("chain"), F.lit(groups)))
            .groupBy("part").applyInArrow(run, "row long, pieces binary"))


def packed(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = WINDOW, with_ids: bool = True,
           shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """One row per piece of a document, with its place in a sequence and, on demand, its ids (32-bit, little-endian).

    A null text counts as empty: its document is its end id. Repeated rows and null doc_ids are packed
    as rows of their own. Pieces of a sequence share ``sequence_id``; ``offset`` runs from 0 without gaps.
    The ids are written once to the shared work folder and stay there.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "packing")
    tokenized(docs, tokenizer, end_id).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    documents = spark.read.parquet(folder)
    kind = id_type(tokenizer, end_id)
    links = claimed(related(documents, kind, window, shard_postings))
    members = (documents.select("row", "doc_id", "tokens").join(links, "row", "left")
               .withColumn("chain", F.coalesce("chain", "row")).withColumn("place", F.coalesce("place", F.lit(-1.0))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            doc_ids, sizes, ids, pieces = (batch.column(i) for i in range(4))
            pieces = [np.frombuffer(p, "<i8").reshape(-1, 4) for p in pieces.to_pylist()]
            of = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
            start, length, sequence, offset = np.concatenate(pieces or [np.zeros((0, 4), int)]).T
            ids = [np.frombuffer(i, kind).astype("<u4", copy=False) for i in ids.to_pylist()]
            parts = [ids[i][a:a + n].tobytes() for i, a, n in zip(of.tolist(), start.tolist(), length.tolist())]
            yield as_rows(PIECES, [doc_ids.take(pa.array(of)), start, length, pa.array(map(zlib.crc32, parts), pa.int64()),
                                   sizes.take(pa.array(of)), sequence, offset,
                                   pa.array(parts if with_ids else [None] * len(parts), pa.binary())])

    where = placed(members, max(1, -(-documents.count() // GROUP_DOCUMENTS)), window)
    return documents.join(where, "row").select("doc_id", "tokens", "ids", "pieces").mapInArrow(cut, PIECES)
