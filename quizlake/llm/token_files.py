"""Token corpora as binary shard files with Elias-Fano encoded boundaries.

A shard file holds the ids of a run of documents, one after the other, and two
sorted sequences in Elias-Fano form: where each document ends, and its doc_id.
Such a sequence takes about ``2 + log2(range / count)`` bits a value, and
``select`` reads any single value without decoding the others.

Layout, little-endian: magic ``TOKS`` and version, the header below, the two
sequences (lower bits, upper bits, select samples each), then the ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlake.llm.tokens import encoder
from quizlake.llm.workers import ship_package
from quizlake.session import cut_lineage

MAGIC = b"TOKS\x01\x00\x00\x00"
HEADER = np.dtype([("documents", "<u8"), ("null_ids", "<u8"), ("ids", "<u8"), ("id_bytes", "<u8"), ("first_doc_id", "<i8"),
                   ("ends", "<u8", 4), ("doc_ids", "<u8", 4)])
SAMPLE = 64
#: Ids gathered before a shard file is written: 32 MB of two-byte ids.
SHARD_IDS = 1 << 24
#: Documents read from a shard file at a time.
ROWS = 10_000


@dataclass
class EliasFano:
    """A non-decreasing sequence of unsigned integers with constant-time ``select``."""

    count: int
    low_bits: int
    low: np.ndarray      # the values' lower bits, packed
    high: np.ndarray     # a one bit at (value >> low_bits) + index for each value
    samples: np.ndarray  # position of every SAMPLE-th one bit

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        lower = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, np.packbits(lower.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(bits, bitorder="little"), ones[::SAMPLE].astype("<u4"))

    def select(self, i: int) -> int:
        """The i-th value, read from its own bits and one stretch of the upper bits."""
        at = int(self.samples[i // SAMPLE])
        left, byte = i % SAMPLE, at // 8
        word = int(self.high[byte]) >> (at % 8)  # the sampled one bit comes first
        base = at
        while (found := word.bit_count()) <= left:
            left -= found
            byte += 1
            word, base = int(self.high[byte]), byte * 8
        for _ in range(left):
            word &= word - 1
        one = base + (word & -word).bit_length() - 1
        first = i * self.low_bits
        chunk = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little")
        return (one - i) << self.low_bits | (chunk >> first % 8) & (1 << self.low_bits) - 1

    def decode(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        lower = np.unpackbits(self.low, bitorder="little")[:self.count * self.low_bits].reshape(self.count, self.low_bits)
        low = (lower.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)
        return ((ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)) | low

    def sizes(self) -> list[int]:
        return [self.low_bits, len(self.low), len(self.high), len(self.samples)]

    @classmethod
    def read(cls, count: int, sizes, raw: memoryview, at: int) -> tuple[EliasFano, int]:
        low_bits, low, high, samples = map(int, sizes)
        parts = [np.frombuffer(raw, np.uint8, low, at), np.frombuffer(raw, np.uint8, high, at + low),
                 np.frombuffer(raw, "<u4", samples, at + low + high)]
        return cls(count, low_bits, *parts), at + low + high + 4 * samples


def pack_shard(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """The bytes of one shard file; ``doc_ids`` ascend with nulls first."""
    nulls = sum(d is None for d in doc_ids)
    known = np.array(doc_ids[nulls:], np.int64)
    first = int(known[0]) if len(known) else 0
    ends, numbers = EliasFano.encode(np.cumsum(lengths)), EliasFano.encode((known - first).astype(np.uint64))
    header = np.zeros(1, HEADER)
    header[0] = (len(doc_ids), nulls, len(ids), ids.itemsize, first, ends.sizes(), numbers.sizes())
    sequences = [part.tobytes() for s in (ends, numbers) for part in (s.low, s.high, s.samples)]
    return b"".join([MAGIC, header.tobytes(), *sequences, ids.tobytes()])


class Shard:
    """A shard file's documents, readable one by one."""

    def __init__(self, raw: bytes):
        if raw[:len(MAGIC)] != MAGIC:
            raise ValueError("not a token shard file")
        head = np.frombuffer(raw, HEADER, 1, len(MAGIC))[0]
        self.documents, self.nulls, self.first = int(head["documents"]), int(head["null_ids"]), int(head["first_doc_id"])
        at = len(MAGIC) + HEADER.itemsize
        self.ends, at = EliasFano.read(self.documents, head["ends"], raw, at)
        self.numbers, at = EliasFano.read(self.documents - self.nulls, head["doc_ids"], raw, at)
        self.ids = np.frombuffer(raw, f"<u{int(head['id_bytes'])}", int(head["ids"]), at)

    def doc_id(self, i: int) -> int | None:
        return None if i < self.nulls else self.first + self.numbers.select(i - self.nulls)

    def span(self, i: int) -> tuple[int, int]:
        return (self.ends.select(i - 1) if i else 0), self.ends.select(i)

    def rows(self, before: int = 0) -> Iterator[tuple[int | None, int, int, int]]:
        """Each document's doc_id, start behind ``before`` earlier ids, number of ids, and their crc32 as 32-bit integers."""
        for i in range(self.documents):
            start, end = self.span(i)
            yield self.doc_id(i), before + start, end - start, zlib.crc32(self.ids[start:end].astype("<u4").tobytes())


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, partitions: int | None = None) -> DataFrame:
    """Write all texts' ids to shard files in ``folder``, a shared one, in ascending doc_id order.

    Returns the manifest: partition, part, path, ids and documents of each shard file, in order of
    partition and part. A null text counts as empty, null doc_ids come first. A task writes under a
    name of its own attempt and renames the finished file, so a repeated task leaves one whole copy.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        wide = max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) > 1 << 16
        task, part, files = TaskContext.get().partitionId(), 0, []
        fs, root = _open(folder)
        doc_ids, lengths, gathered, total = [], [], [], 0

        def write():
            nonlocal part, total
            path = f"{root}/{task:06d}-{part:04d}.tokens"
            ids = np.concatenate(gathered)
            with fs.open_output_stream(mine := f"{path}.{uuid.uuid4().hex}") as out:
                out.write(pack_shard(doc_ids, lengths, ids))
            fs.move(mine, path)
            files.append((task, part, path, len(ids), len(doc_ids)))
            part, total = part + 1, 0
            for kept in (doc_ids, lengths, gathered):
                kept.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encode(text.as_py() or b"") + end, "<u4")
                doc_ids.append(doc_id)
                lengths.append(len(ids))
                gathered.append(ids if wide else ids.astype("<u2"))
                total += len(ids)
                if total >= SHARD_IDS:
                    write()
        if doc_ids:
            write()
        yield pa.RecordBatch.from_pylist([dict(zip(MANIFEST.names, f)) for f in files], schema=MANIFEST)

    ship_package(docs.sparkSession)
    _open(folder)[0].create_dir(_open(folder)[1], recursive=True)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    return cut_lineage(ordered.mapInArrow(run, "partition long, part long, path string, ids long, documents long"))


MANIFEST = pa.schema([("partition", pa.int64()), ("part", pa.int64()), ("path", pa.string()), ("ids", pa.int64()),
                      ("documents", pa.int64())])


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document of the shard files: doc_id, start over all files, n_tokens, and the ids' crc32 as 32-bit integers."""
    before = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = _open(folder)
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with fs.open_input_file(path) as file:
                    shard = Shard(file.read())
                rows = shard.rows(start)
                while some := list(islice(rows, ROWS)):
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*some)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    n = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(n, "path").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
