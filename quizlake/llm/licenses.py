"""Licence notices and identifier expressions in texts.

An Aho-Corasick automaton finds notice phrases and identifier tags in one pass
over a text's words. Behind each tag a shunting-yard parser reads the licence
expression (``and``, ``or``, ``with``, parentheses).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.workers import ship_package

#: Phrases that are counted, with their labels.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Further notices that only add labels.
NOTICES = {
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl", "mozilla public license": "mpl",
    "bsd license": "bsd", "isc license": "isc", "creative commons attribution": "cc-by", "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc0": "cc0", "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.I)
PIECE = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
#: How much each licence asks of a user, by the start of its identifier; an unknown one counts as 3.
RESTRICTIONS = {"mit": 0, "apache": 0, "bsd": 0, "isc": 0, "cc0": 0, "cc-by-nc": 3, "cc-by-nd": 3, "cc-by-sa": 2, "cc-by": 0,
                "public-domain": 0, "mpl": 1, "lgpl": 1, "gpl": 2, "agpl": 2, "all-rights-reserved": 3}
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def restriction(label: str) -> int:
    return next((level for name, level in RESTRICTIONS.items() if label.startswith(name)), 3)


def parse(expression: str) -> tuple[list[str], int] | None:
    """Labels of an expression and what it asks: the least of ``or``, the most of ``and``; None if malformed.

    An exception behind ``with`` lowers its licence by one step.
    """
    output: list[tuple[list[str], int]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        (right, b), (left, a) = output.pop(), output.pop()
        output.append({"or": (left + right, min(a, b)), "and": (left + right, max(a, b)), "with": (left, max(0, a - 1))}[operator])

    operand = False  # whether the last piece ended an operand
    try:
        for piece in map(str.lower, PIECE.findall(expression)):
            if piece in PRECEDENCE or piece == ")":
                if not operand:
                    return None
                least = PRECEDENCE.get(piece, 0)
                while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= least:
                    apply(waiting.pop())
                if piece == ")":
                    waiting.pop()  # its opening parenthesis
                else:
                    waiting.append(piece)
                operand = piece == ")"
            elif operand:
                break  # prose follows the expression
            else:
                waiting.append(piece) if piece == "(" else output.append(([piece], restriction(piece)))
                operand = piece != "("
        while waiting:
            apply(waiting.pop())
    except (IndexError, KeyError):
        return None
    return output[0] if len(output) == 1 else None


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**BASE_PHRASES, **NOTICES, TAG: ""}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan(text: str, phrases: ahocorasick.Automaton) -> dict:
    """Counts, places, labels, score and restriction of one text."""
    words = text.encode().translate(WORD_BYTES).split()
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    places, base, labels, levels, counted, at = [], set(), set(), [], 0, 0
    tagged = False
    for end, (phrase, label) in phrases.iter(line):
        start = end - len(phrase) - 1
        if phrase == TAG:
            tagged = True
            continue
        labels.add(label)
        if phrase in BASE_PHRASES:
            counted, at = counted + line.count(" ", at, start), start  # words before the phrase
            places.append((counted, phrase))
            base.add(label)
    tags = [parse(m[1]) for m in EXPRESSION.finditer(text)] if tagged else []
    for found in filter(None, tags):
        labels.update(found[0])
        levels.append(found[1])
    levels = levels or [restriction(label) for label in labels]  # an expression decides over loose notices
    starts = [w for w, _ in places]
    doubt = 0.1 ** len([t for t in tags if t]) * 0.3 ** len(labels)
    return {"n_words": len(words), "n_base": len(places), "first_word": min(starts, default=None),
            "last_word": max(starts, default=None), "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)),
            "score": 1.0 - doubt, "restriction": max(levels, default=None)}


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per document: what :func:`scan` finds; ``score`` is the confidence that a licence is stated.

    ``restriction`` runs from 0 (permissive) to 3 (reserved or unknown) and is null
    without a licence. A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = automaton()
        for batch in batches:
            rows = [{"doc_id": i, **scan(t.as_py() or "", phrases)} for i, t in zip(batch.column(0).to_pylist(), batch.column(1))]
            yield pa.RecordBatch.from_pylist(rows, schema=ROW)

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
             "score double, restriction int")


ROW = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                 ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
                 ("restriction", pa.int32())])
