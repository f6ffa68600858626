"""SHA-256 of each group's texts in order, without holding a group in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 1 << 20


def joined_digests(rows: DataFrame, separator: str) -> DataFrame:
    """key and sha256 of the key's texts, joined by ``separator`` in order of ``position``.

    ``rows`` holds key, position and text. A key's texts are first joined to pieces wherever they
    lie in the order of all keys and positions, so a key with a large share of the rows is spread
    over many tasks; only its pieces meet in one.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, start, texts, size, done = None, None, [], 0, []
        for batch in batches:
            for k, position, text in zip(*[c.to_pylist() for c in batch.columns]):
                if texts and (k != key or size > PIECE_CHARS):
                    done.append((key, start, separator.join(texts)))
                    texts, size = [], 0
                if not texts:
                    key, start = k, position
                texts.append(text)
                size += len(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), batch.schema.types)], names=names)
                done = []
        if texts:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((key, start, separator.join(texts)), batch.schema.types)], names=names)

    names = ["key", "position", "text"]
    rows = rows.select(*names)
    pieces = rows.repartitionByRange("key", "position").sortWithinPartitions("key", "position").mapInArrow(join, rows.schema)
    return digests_in_order(pieces.repartition("key").sortWithinPartitions("key", "position"), separator)


def digests_in_order(rows: DataFrame, separator: str) -> DataFrame:
    """key and sha256 as above, for rows whose keys already lie together and in order in each partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            keys, found = batch.column("key").to_pylist(), []
            for k, text in zip(keys, batch.column("text").to_pylist()):
                if digest and k == key:
                    digest.update(separator.encode())
                else:
                    if digest:
                        found.append((key, digest.hexdigest()))
                    key, digest = k, hashlib.sha256()
                digest.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], batch.column("key").type),
                                              pa.array([d for _, d in found], pa.string())], names=["key", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([key], batch.column("key").type), pa.array([digest.hexdigest()])], names=["key", "sha256"])

    return rows.mapInArrow(run, rows.select("key", F.lit("").alias("sha256")).schema)
