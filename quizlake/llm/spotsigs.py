"""Document fingerprints from short chains of content words behind common words.

Common words such as "the" or "und" stand all over running text and hardly ever in
menus or boilerplate. Each of them, and the start of the text, anchors a signature: the
anchor and the next few content words (Theobald et al., SpotSigs, 2008). A fingerprint
is the set of a text's signatures, repeats included, and two texts are as alike as the
Jaccard index of their sets. Sets are put into classes by length, so that two texts more than one class
apart can't be alike enough to report and are never compared.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.workers import ship_package

#: The most frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
COMMON_WORDS = frozenset(word.encode() for word in """
    the of and to in is that it was for on with as by be this are at from
    der die und den von das zu mit sich für des nicht auf ist im dem ein eine
    de la le et les en du un une que pour est qui dans par sur pas
    el y las los se del no con por una para su es al lo
    il che di non per sono da gli
    o os um uma não em do ao
    het een van niet op te dat
""".split())
CHAIN_WORDS = 3
#: After so many content words without a common one, as in lists and tables, the next signature starts unanchored.
LONGEST_GAP = 6
#: A likeness below this is reported as 0.
LEAST_LIKENESS = 0.05
# Lower-cases A-Z and turns all other ASCII characters but a-z and 0-9 into spaces.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


@lru_cache(maxsize=64)  # neighbouring rows often share a text
def signatures(text: bytes, chain_words: int = CHAIN_WORDS) -> frozenset[int]:
    """32-bit hashes of the text's signatures; none without words.

    The n-th repeat of a signature has a hash of its own. A chain may be cut short by the text's end.
    """
    content: list[bytes] = []
    anchors = [(b"", 0)]
    for word in text.translate(_WORD_BYTES).split():
        if word in COMMON_WORDS:
            if anchors[-1] != (word, len(content)):  # a word repeated on the spot counts once
                anchors.append((word, len(content)))
        else:
            if len(content) - anchors[-1][1] == LONGEST_GAP:
                anchors.append((b"", len(content)))
            content.append(word)
    if not content and len(anchors) == 1:
        return frozenset()
    repeats: defaultdict[bytes, int] = defaultdict(int)
    hashes = []
    for anchor, at in anchors:
        chain = b" ".join([anchor, *content[at:at + chain_words]])
        hashes.append(xxhash.xxh32_intdigest(chain, repeats[chain]))
        repeats[chain] += 1
    return frozenset(hashes)


def length_class(size: int, least: float = LEAST_LIKENESS) -> int:
    """The class of a set by its length; sets of classes that aren't neighbours have a Jaccard index below ``least``."""
    return math.floor(math.log(size, 1 / least)) if size else -2


def likeness(a: frozenset[int], b: frozenset[int], least: float = LEAST_LIKENESS) -> float:
    """Jaccard index of two sets, 0 if below ``least``; two empty sets are alike.

    The index is at most the ratio of the lengths, so most unlike pairs of different
    lengths end without a look at their signatures.
    """
    if a == b:
        return 1.0
    small, large = sorted((len(a), len(b)))
    if length_class(large, least) - length_class(small, least) > 1 or small < least * large:
        return 0.0
    common = len(a & b)
    index = common / (small + large - common)
    return index if index >= least else 0.0


def text_of(prints: frozenset[int]) -> str:
    """The fingerprint as text: its signatures in order, eight hex digits each."""
    return np.sort(np.fromiter(prints, np.uint32, len(prints))).astype(">u4").tobytes().hex()


def compared(docs: DataFrame, text: str = "text", others: Sequence[str] = (), chain_words: int = CHAIN_WORDS,
             least: float = LEAST_LIKENESS) -> DataFrame:
    """``docs`` with the fingerprint of each text column instead of the text, and its likeness to ``text``.

    Column ``x`` of ``others`` gives ``x_fingerprint`` and ``x_likeness``; ``text`` itself gives
    ``fingerprint``. A null text counts as empty. Other columns are kept; any that already have one of
    these names are replaced.
    """
    texts = [text, *others]
    names = ["fingerprint", *[f"{o}_{kind}" for o in others for kind in ("fingerprint", "likeness")]]
    kept = [c for c in docs.columns if c not in [*texts, *names]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # a few texts at a time, as they may be long
                part = batch.slice(at, 256)
                own, *rest = [[signatures(t or b"", chain_words) for t in column.to_pylist()]
                              for column in part.columns[len(kept):]]
                found = [pa.array(map(text_of, own), pa.string())]
                for other in rest:
                    found += [pa.array(map(text_of, other), pa.string()),
                              pa.array([likeness(a, b, least) for a, b in zip(own, other)], pa.float64())]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *found], names=schema.names)

    ship_package(docs.sparkSession)
    plain = [F.col(f"`{c}`").alias(f"kept{i}") for i, c in enumerate(kept)]
    schema = docs.select(*plain, *[F.lit(None).cast("double" if n.endswith("likeness") else "string").alias(f"found{i}")
                                   for i, n in enumerate(names)]).schema
    rows = docs.select(*plain, *[F.col(f"`{t}`").cast("binary").alias(f"text{i}") for i, t in enumerate(texts)])
    return rows.mapInArrow(run, schema).toDF(*kept, *names)
