"""Near-duplicates by SimHash fingerprints that differ in few bits.

Two fingerprints at most ``2 r`` bits apart share a variant within ``r`` bits of
both. Every fingerprint therefore emits all its variants within ``r`` bits, and
fingerprints that meet in a variant are linked. Only the leading bits of the
variants are shuffled: a task receives the fingerprints that have a variant
with its leading bits, and forms the other bits of the variants there. This
finds the same collisions with a few dozen shuffled rows a fingerprint
instead of thousands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.components import components
from quizlake.llm.workers import ship_package
from quizlake.session import cut_lineage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Variants formed at once in a task; larger groups are split by further bits.
VARIANTS_AT_ONCE = 2_000_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of the text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], ends + 1))
    ends = np.append(ends, len(joined))
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 8192):
        ones += np.unpackbits(hashes[at:at + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and its fingerprint as a signed long; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t or b"", shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    ship_package(docs.sparkSession)
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


@cache
def flips(bits: int, most: int) -> np.ndarray:
    """All masks of at most ``most`` set bits among the lowest ``bits``."""
    return np.array([sum(1 << i for i in at) for k in range(most + 1) for at in combinations(range(bits), k)], np.uint64)


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give nodes that ``a`` and ``b`` join the same, smallest label."""
    while True:
        low = np.minimum(labels[a], labels[b])
        if (labels[a] == labels[b]).all():
            return labels
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def collide(prints: np.ndarray, owners: np.ndarray, left: np.ndarray, bits: int, labels: np.ndarray,
            radius: int) -> np.ndarray:
    """Join the owners whose variants in the lowest ``bits`` meet, with ``left`` flips to spend."""
    if len(prints) < 2:
        return labels
    if bits == 0:
        return merge(labels, owners[:-1], owners[1:])
    sizes = np.array([len(flips(bits, k)) for k in range(radius + 1)])
    if sizes[left].sum() > VARIANTS_AT_ONCE:
        step = min(4, bits)
        field = (prints >> np.uint64(bits - step)) & np.uint64((1 << step) - 1)
        for value in range(1 << step):
            used = np.bitwise_count(field ^ np.uint64(value)).astype(np.int64)
            near = used <= left
            labels = collide(prints[near], owners[near], left[near] - used[near], bits - step, labels, radius)
        return labels
    low = prints & np.uint64((1 << bits) - 1)
    variants = np.concatenate([(low[left == k][:, None] ^ flips(bits, k)).ravel() for k in range(radius + 1)])
    owner = np.concatenate([np.repeat(owners[left == k], sizes[k]) for k in range(radius + 1)])
    order = np.argsort(variants)
    variants, owner = variants[order], owner[order]
    meet = np.flatnonzero(variants[1:] == variants[:-1])
    if not len(meet):
        return labels
    n = len(labels)
    pairs = np.unique(np.minimum(owner[meet], owner[meet + 1]) * n + np.maximum(owner[meet], owner[meet + 1]))
    return merge(labels, pairs // n, pairs % n)


def linked(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints at most ``max_distance`` bits apart.

    Links between fingerprints that others already join are left out. The
    distance must be even, so that any two that meet in a variant are near.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    radius = max_distance // 2
    lead = min(24, max(4, prints.count().bit_length() - 6))  # keeps a task's groups of one size as the corpus grows
    rest = 64 - lead
    masks = [int(m) << rest for m in flips(lead, radius)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])
    near = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        F.shiftrightunsigned(F.col("fingerprint").bitwiseXOR(F.col("mask")), rest).alias("lead"),
        "fingerprint", F.bit_count("mask").cast("byte").alias("used"))

    def run(group: pa.Table) -> pa.Table:
        values = group.column("fingerprint").to_numpy()
        unsigned = values.view(np.uint64)
        left = radius - group.column("used").to_numpy().astype(np.int64)
        labels = collide(unsigned, np.arange(len(values)), left, rest, np.arange(len(values)), radius)
        joined = np.flatnonzero(labels != np.arange(len(values)))
        return pa.table({"a": values[joined], "b": values[labels[joined]]})

    return near.groupBy("lead").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable.

    Texts without words, null ones included, share fingerprint zero and are linked
    like any other. Repeated rows come back repeated. A component whose ids are all
    null has a null id.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(linked(distinct.select("fingerprint"), max_distance))
    classes = cut_lineage(distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    ids = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(ids, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each component: the one with its smallest doc_id."""
    kept = (near_duplicates(docs, shingle_words, max_distance).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("kept_id")).distinct())
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")  # docs may have a kept_id too
