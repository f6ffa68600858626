"""Personal data in texts: patterns propose spans, checksums confirm, context adjusts the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.spans import digest, joined
from quizlake.llm.workers import ship_package

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: its first digits would have matched too.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9]{4})")
#: Characters of an account number by country, without spaces.
IBAN_LENGTHS = {c[:2]: int(c[2:]) for c in (
    "AD24 AE23 AL28 AO25 AT20 AZ28 BA20 BE16 BF28 BG22 BH22 BI27 BJ28 BR29 BY28 CF27 CG27 CH21 CI28 CM27 CR22 CV25 CY28 CZ24 "
    "DE22 DJ27 DK18 DO28 DZ26 EE20 EG29 ES24 FI18 FK18 FO18 FR27 GA27 GB22 GE22 GI23 GL18 GQ27 GR27 GT28 GW25 HN28 HR21 HU28 "
    "IE22 IL23 IQ23 IR26 IS26 IT27 JO30 KM27 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MA28 MC27 MD24 ME22 MG27 MK19 ML28 "
    "MN20 MR27 MT31 MU30 MZ25 NE28 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 "
    "SM27 SN28 SO23 ST25 SV28 TD27 TG28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30").split()}
IBAN_BODIES = {n: re.compile(rf" ?[A-Z0-9]{{4}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 2}}}" + (f" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
                             + "(?![A-Za-z0-9])") for n in set(IBAN_LENGTHS.values())}
OTHER_BODY = re.compile(r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
DIGIT = re.compile("[0-9]")
#: Score of a span by itself, and words within CONTEXT characters before it that raise it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "national_id": 0.3}
CONTEXT_WORDS = {
    "email": ("mail", "contact"), "ip": ("ip", "address", "host", "server"), "card": ("card", "credit", "visa", "payment"),
    "phone": ("phone", "call", "tel", "mobile"), "iban": ("iban", "bank", "account"),
    "national_id": ("ssn", "social security", "national id", "tax id"),
}
CONTEXT, CONTEXT_BONUS, LEAST_SCORE = 40, 0.3, 0.5


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether the account number passes the mod-97 checksum."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with the run of local-part characters before it and a domain behind."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, (end := domain.end())
        at = text.find("@", max(at + 1, end))


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers with a right checksum, as long as their country prescribes; for other codes, the longest match."""
    end = 0
    for head in IBAN.finditer(text):
        body = IBAN_BODIES.get(IBAN_LENGTHS.get(head[0][:2]), OTHER_BODY).match(text, head.end())
        if body and head.start() >= end and mod97((head[0] + body[0]).replace(" ", "")):
            yield head.start(), (end := body.end())


def find(text: str) -> list[tuple[str, int, int, float]]:
    """All spans (kind, start, end, score) of a text, ends exclusive."""
    spans = [("email", i, j) for i, j in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m[0].split("."))]
        spans += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 14 and 14 <= len(d := digits(m)) <= 19 and luhn(d)]
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
        spans += [("iban", *span) for span in ibans(text)]
        spans += [("national_id", *m.span()) for m in NATIONAL_ID.finditer(text)]
    scored = []
    for kind, start, end in spans:
        before = text[max(0, start - CONTEXT):start].lower()
        near = any(re.search(rf"\b{w}", before) for w in CONTEXT_WORDS[kind])
        scored.append((kind, start, end, min(1.0, SCORES[kind] + CONTEXT_BONUS * near)))
    return [s for s in scored if s[0] in BASE_KINDS or s[3] >= LEAST_SCORE]


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, counts of the four base kinds, their digest, all spans and the highest score.

    Positions are code points. A null or empty text has no spans, the digest of an
    empty string and score 0. Repeated rows come back repeated.
    """
    def row(doc_id, text):
        found = find(text or "")
        base = [s[:3] for s in found if s[0] in BASE_KINDS]
        counts = {f"n_{kind}": sum(s[0] == kind for s in base) for kind in BASE_KINDS}
        return {"doc_id": doc_id, **counts, "base_sha256": digest(joined(base, KINDS)),
                "spans": joined([s[:3] for s in found], KINDS), "score": max((s[3] for s in found), default=0.0)}

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row(i, t.as_py()) for i, t in zip(batch.column(0).to_pylist(), batch.column(1))]
            yield pa.RecordBatch.from_pylist(rows, schema=ROW)

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


ROW = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in BASE_KINDS), ("base_sha256", pa.string()),
                 ("spans", pa.string()), ("score", pa.float64())])
