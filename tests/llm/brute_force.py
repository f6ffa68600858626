"""Plain single-machine versions of the operators' rules, to compare results with."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def fingerprint(text: str | None) -> int:
    words = WORD.findall(lower(text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest id reachable from each id through fingerprints within ``distance`` bits."""
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= distance
    label = np.arange(len(ids))
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return {i: ids[label[k]] for k, i in enumerate(ids)}
        label = new


def spans_text(spans: list[tuple[str, int, int]], kinds: list[str]) -> str:
    return ",".join(f"{k}:{i}:{j}" for k, i, j in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]))))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def luhn(digits: str) -> bool:
    values = [int(d) for d in digits][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(values)) % 10 == 0


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    text, count = text or "", lambda m: len(re.sub("[^0-9]", "", m[0]))
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= count(m) <= 15),
    }
    return [(kind, *m.span()) for kind, (rule, ok) in rules.items() for m in re.finditer(rule, text) if ok(m)]


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    rules = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16),
    }
    return [(kind, *m.span()) for kind, (rule, group, least) in rules.items()
            for m in re.finditer(rule, text or "") if len(m[group]) >= least]


def licenses(text: str | None) -> tuple[int, list[int], str]:
    """Words, places of the counted phrases, and their labels."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    found = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(i for i, _ in found), ",".join(sorted({label for _, label in found}))


def duplicates(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """doc_id -> (keep_id, group_size, kept, digest)."""
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {i: (min(g)[1], len(g), i == min(g)[1], sha(key)) for key, g in groups.items() for _, i in g}


def token_ids(tokenizer, text: str | None) -> np.ndarray:
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")


def crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())
