"""Approximate nearest neighbours with one navigable small-world graph per shard.

Vectors are dealt to shards by a hash. A shard's hierarchical graph is stored
as one row of flat arrays: the vectors, and for every layer a table of
neighbour numbers. Queries travel in blocks; every block meets every
shard, and the shards' nearest are merged by exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlake.llm.workers import ship_package
from quizlake.session import cut_lineage

LINKS = 16
BUILD_BREADTH, SEARCH_BREADTH = 80, 120
#: A block of queries is as large as a shard: smaller ones would copy the index more often, larger ones the queries.
SHARD_VECTORS = BLOCK_QUERIES = 8192
BLOCK_NODES = 256


@dataclass
class Graph:
    """Hierarchical graph over unit-free vectors, with flat neighbour arrays."""

    vectors: np.ndarray
    links: list[np.ndarray] = field(default_factory=list)  # per layer: node x neighbour, -1 where unused
    entry: int = -1

    def distances(self, query: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        away = self.vectors[nodes] - query
        return np.einsum("ij,ij->i", away, away)

    def search(self, query: np.ndarray, entry: list[int], breadth: int, layer: int) -> list[tuple[float, int]]:
        """The ``breadth`` nearest nodes that a best-first walk from ``entry`` finds, nearest first."""
        links, seen = self.links[layer], np.zeros(len(self.vectors), bool)
        seen[entry] = True
        found = list(zip(self.distances(query, np.array(entry)).tolist(), entry))
        ahead, best = list(found), [(-d, n) for d, n in found]
        heapq.heapify(ahead)
        heapq.heapify(best)
        while ahead:
            distance, node = heapq.heappop(ahead)
            if len(best) >= breadth and distance > -best[0][0]:
                break
            near = links[node]
            near = near[near >= 0]
            near = near[~seen[near]]
            if not len(near):
                continue
            seen[near] = True
            for d, n in zip(self.distances(query, near).tolist(), near.tolist()):
                if len(best) < breadth:
                    heapq.heappush(best, (-d, n))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, n))
                else:
                    continue
                heapq.heappush(ahead, (d, n))
        return sorted((-d, n) for d, n in best)

    def spread(self, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Per node, up to ``most`` of its candidates: those nearer to it than to each other, then the nearest others.

        A row of ``near`` holds a node's candidates, nearest first; -1 fills unused places there and in the result.
        """
        table = np.full((len(nodes), most), -1, np.int32)
        for at in range(0, len(nodes), BLOCK_NODES):
            rows = slice(at, at + BLOCK_NODES)
            numbers, used = near[rows], near[rows] >= 0
            points = self.vectors[numbers] - self.vectors[nodes[rows], None]
            away = np.einsum("bij,bij->bi", points, points)
            between = away[:, :, None] + away[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
            chosen = np.zeros(numbers.shape, bool)
            for i in range(numbers.shape[1]):
                chosen[:, i] = used[:, i] & (np.where(chosen, between[:, i], np.inf).min(1) > away[:, i])
            order = np.argsort(np.where(used, ~chosen, 2), 1, kind="stable")[:, :most]
            table[rows, :order.shape[1]] = np.take_along_axis(numbers, order, 1)
        return table

    def earlier(self, members: np.ndarray) -> np.ndarray:
        """The ``BUILD_BREADTH`` nearest of the members before each member, nearest first."""
        points = self.vectors[members]
        norms = np.einsum("ij,ij->i", points, points)
        near = np.full((len(members), BUILD_BREADTH), -1, np.int32)
        for at in range(0, len(members), BLOCK_NODES):
            end = min(at + BLOCK_NODES, len(members))
            away = norms[:end] - 2 * points[at:end] @ points[:end].T
            away[np.arange(end) >= np.arange(at, end)[:, None]] = np.inf
            some = np.argpartition(away, min(BUILD_BREADTH, end) - 1, 1)[:, :BUILD_BREADTH]
            some = np.take_along_axis(some, np.argsort(np.take_along_axis(away, some, 1), 1), 1)
            near[at:end, :some.shape[1]] = np.where(np.take_along_axis(away, some, 1) < np.inf, members[some], -1)
        return near

    def link(self, members: np.ndarray, most: int) -> np.ndarray:
        """A layer's table: each member links to earlier ones, they link back, and ``most`` links per node stay."""
        chosen = self.spread(members, self.earlier(members), LINKS)
        row, column = np.nonzero(chosen >= 0)
        new, old = members[row], chosen[row, column]
        apart = self.vectors[new] - self.vectors[old]
        apart = np.tile(np.einsum("ij,ij->i", apart, apart), 2)
        node, other = np.concatenate([new, old]), np.concatenate([old, new])
        order = np.lexsort((other, apart, node))
        node, other = node[order], other[order]
        place = np.arange(len(node)) - np.searchsorted(node, node)
        near = np.full((len(self.vectors), BUILD_BREADTH), -1, np.int32)
        near[node[place < BUILD_BREADTH], place[place < BUILD_BREADTH]] = other[place < BUILD_BREADTH]
        table = np.full((len(self.vectors), most), -1, np.int32)
        table[members] = self.spread(members, near[members], most)
        return table

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 11) -> Graph:
        """Insert the vectors in their order, all of a layer at once.

        A shard is small enough to compare its vectors in blocks, so every node
        gets its true nearest predecessors instead of those a walk would find.
        """
        random = np.random.default_rng(seed).random(len(vectors))
        tops = np.minimum((-np.log(1 - random) / np.log(LINKS)).astype(int), 6)
        graph = cls(vectors, entry=int(tops.argmax()))
        for layer in range(tops.max() + 1):
            graph.links.append(graph.link(np.flatnonzero(tops >= layer), LINKS * (2 if layer == 0 else 1)))
        return graph

    def nearest(self, query: np.ndarray, breadth: int) -> list[int]:
        entry = [self.entry]
        for layer in range(len(self.links) - 1, 0, -1):
            entry = [self.search(query, entry, 1, layer)[0][1]]
        return [n for _, n in self.search(query, entry, breadth, 0)]


class Frame:
    """Moves a shard's vectors to the origin and to unit size, where single precision tells them apart."""

    def __init__(self, points: np.ndarray):
        self.size = np.abs(points).max()
        self.centre = (points / self.size).mean(0)
        self.spread = np.abs(points / self.size - self.centre).max() or 1.0

    def place(self, points: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.clip((points / self.size - self.centre) / self.spread, -1e15, 1e15).astype(np.float32)


def lengths(rows: np.ndarray) -> np.ndarray:
    """Euclidean lengths, also of vectors whose squares would overflow."""
    with np.errstate(over="ignore"):
        found = np.sqrt((rows ** 2).sum(1))
        most = np.abs(rows).max(1)
        return np.where(np.isfinite(found), found, most * np.sqrt(((rows / np.maximum(most, 1)[:, None]) ** 2).sum(1)))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is neither null nor zero and holds only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite
                         & F.exists("embedding", lambda x: x != 0))


def build_index(vectors: DataFrame, kept_ids: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard: its distinct vectors, their ids, and the graph's flat arrays.

    Equal vectors are one node with its ``kept_ids`` smallest ids: no search can return more of them.
    """
    order = Window.partitionBy("embedding").orderBy("vec_id")
    ranked = vectors.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept_ids)
    shards = max(1, -(-vectors.count() // shard_vectors))
    dealt = ranked.select("vec_id", F.col("embedding").cast("array<double>"),
                          F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"))

    def run(group: pa.Table) -> pa.Table:
        column = group.column("embedding").combine_chunks()
        # Vectors of another length are no neighbours of the rest: each length has a graph of its own.
        lengths = column.value_lengths().to_numpy()
        rows = []
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            points = np.array(column.take(pa.array(at)).flatten()).reshape(len(at), length)
            distinct, node = np.unique(points, axis=0, return_inverse=True)
            ids = group.column("vec_id").to_numpy()[at]
            shuffled = np.random.default_rng(3).permutation(len(distinct))
            graph = Graph.build(Frame(distinct[shuffled]).place(distinct[shuffled]))
            order = np.lexsort((ids, np.argsort(shuffled)[node.ravel()]))
            rows.append({"shard": group.column("shard")[0].as_py(), "length": int(length), "entry": graph.entry,
                         "vectors": distinct[shuffled].tobytes(), "layers": [t.tobytes() for t in graph.links],
                         "ids": ids[order].tobytes(), "counts": np.bincount(node.ravel())[shuffled].tobytes()})
        return pa.Table.from_pylist(rows, INDEX)

    return cut_lineage(dealt.groupBy("shard").applyInArrow(
        run, "shard int, length int, entry int, vectors binary, layers array<binary>, ids binary, counts binary"))


INDEX = pa.schema([("shard", pa.int32()), ("length", pa.int32()), ("entry", pa.int32()), ("vectors", pa.binary()),
                   ("layers", pa.list_(pa.binary())), ("ids", pa.binary()), ("counts", pa.binary())])


def search_shard(row: dict, k: int, breadth: int) -> Iterator[tuple[int, int, float]]:
    """(query, neighbour, exact distance) for each query of a block in one shard."""
    points = np.frombuffer(row["vectors"]).reshape(-1, row["length"])
    links = [np.frombuffer(t, np.int32).reshape(len(points), -1) for t in row["layers"]]
    frame = Frame(points)
    graph = Graph(frame.place(points), links, row["entry"])
    ids = np.split(np.frombuffer(row["ids"], np.int64), np.cumsum(np.frombuffer(row["counts"], np.int64))[:-1])
    for query, vector in zip(row["query_ids"], row["query_vectors"]):
        vector = np.array(vector)
        nodes = graph.nearest(frame.place(vector), breadth)
        exact = lengths(points[nodes] - vector)
        ranked = sorted((d, i) for d, n in zip(exact.tolist(), nodes) for i in ids[n].tolist() if i != query)
        yield from ((query, i, d) for d, i in ranked[:k])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, breadth: int = SEARCH_BREADTH) -> DataFrame:
    """query_id, rank from 1, vec_id and score, the Euclidean distance, of each query's ``k`` nearest found.

    Both tables have ``vec_id`` and ``embedding``. A row is no neighbour of its own id. Ties go to the
    smaller vec_id. Null, zero and non-finite vectors take no part, nor do vectors of another length.
    """
    ship_package(vectors.sparkSession)
    index = build_index(usable(vectors.select("vec_id", "embedding")), k + 1)
    asked = usable(queries.select("vec_id", "embedding")).distinct()
    many = max(1, -(-asked.count() // BLOCK_QUERIES))
    blocks = (asked.groupBy(F.size("embedding").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(many)).alias("block"))
              .agg(F.collect_list(F.struct("vec_id", F.col("embedding").cast("array<double>").alias("v"))).alias("q"))
              .select("length", F.col("q.vec_id").alias("query_ids"), F.col("q.v").alias("query_vectors")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = list(search_shard(batch.slice(i, 1).to_pylist()[0], k, breadth))
                if found:
                    yield pa.record_batch([pa.array(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    pairs = blocks.join(index, "length").repartition("shard", F.hash("query_ids"))
    found = pairs.select("length", "entry", "vectors", "layers", "ids", "counts", "query_ids", "query_vectors").mapInArrow(
        run, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
