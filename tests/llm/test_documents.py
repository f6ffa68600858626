"""Operators on documents against brute-force versions, on sample tables and on odd rows."""

from __future__ import annotations

import os
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import brute_force as plain
from quizlake.llm import exact_dedup, jobs, licenses, mixing, packing, pii, quality, secret_scan, simhash, token_files, tokens
from quizlake.llm.tokens import ChunkEncoder, default_tokenizer
from quizlake.session import new_work_dir

KEY = "AKIA" + "Q7" * 9  # made up for the test
# Invented for the tests, with made-up credentials and personal data.
ODD_TEXTS = [
    None, "", " \t\n ", "one", "two words", "a b c d", "a b c d", "A b  c\td\n", "é" * 50 + " ß Σς  x\x1cy don't it's 12.5",
    "password = 'abc=def+ghi/jkl' Token:short secret=tokentokentoken=1 api_key: \"" + "0f" * 20 + "\" " + KEY,
    "é a@b.c.d x.y@z 1.2.3.4.5 256.1.1.1 4012-8888 8888 1881 +1 (555) 010-9999 999 a.b@@c.de 1 2 3 4",
    "MIT License mit license; GNU general\npublic LICENSE. CC BY-NC apache license_x SPDX-License-Identifier: (MIT OR GPL-3.0) AND BSD-3-Clause",
    "<|endoftext|>x İstanbul ﬁn K", "word " * 30_000,
]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with repeated ids and rows, and extra columns whose names clash with those of results."""
    rows = [(i, t, "s" if i % 3 else None, 7, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, text_sha256 string")


@pytest.fixture(scope="module", params=["sf0.001", "odd", "rows", "none"])
def docs(request, spark, data_root, odd):
    if request.param == "rows":
        return odd
    if request.param == "none":
        return odd.limit(0)
    return spark.read.parquet(os.path.join(data_root, request.param, "documents.parquet"))


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates(docs, texts):
    prints = {i: plain.fingerprint(t) for i, t in texts.items()}
    groups = plain.components(prints, 4) if prints else {}
    got = by_id(simhash.near_duplicates(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    kept = {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()}
    assert kept == set(groups.values())


def test_exact_duplicates(docs, texts):
    got = by_id(exact_dedup.exact_duplicates(docs))
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in got.items()} == plain.duplicates(list(texts.items()))
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_license_notices(docs, texts):
    got = by_id(licenses.license_notices(docs))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words, places, labels = plain.licenses(text)
        r = got[i]
        assert (r.n_words, r.n_base, r.base_labels) == (words, len(places), labels)
        assert (r.first_word, r.last_word) == ((places[0], places[-1]) if places else (None, None))
        assert set(filter(None, labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_personal_data(docs, texts):
    kinds = ["email", "ip", "card", "phone"]
    got = by_id(pii.personal_data(docs))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        found = plain.personal_data(text)
        assert got[i].base_sha256 == plain.sha(plain.spans_text(found, kinds)), text
        assert [got[i][f"n_{k}"] for k in kinds] == [sum(s[0] == k for s in found) for k in kinds]


def test_secrets(docs, texts):
    kinds = ["assign", "access", "hex"]
    got = by_id(secret_scan.secrets(docs))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        found = plain.secrets(text)
        assert got[i].base_sha256 == plain.sha(plain.spans_text(found, kinds)), text
        assert [got[i][f"n_{k}"] for k in kinds] == [sum(s[0] == k for s in found) for k in kinds]
        assert {f"{k}:{a}:{b}" for k, a, b in found} <= set(got[i].spans.split(","))


def test_source_mix(docs, texts):
    rows = mixing.mixed(docs).collect()
    assert len(rows) == len(texts)
    assert all(r.size == len(plain.WORD.findall(texts[r.doc_id] or "")) and 0 <= r.copies <= 2 for r in rows)
    size, target, taken = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        size[r.source] += r.size
        target[r.source] = r.target
        taken[r.source] += r.size * r.copies
    order = sorted((s for s in size if s is not None)) + [s for s in size if s is None]
    left, open_, expected = 1.5 * sum(size.values()), {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}
    while open_:
        level = left / sum(open_.values())
        full = [s for s, w in open_.items() if level * w > 2 * size[s]]
        for s in full or list(open_):
            expected[s] = min(2.0 * size[s], level * open_[s])
            left -= expected[s]
            del open_[s]
    assert target == pytest.approx(expected)
    largest = {s: max(r.size for r in rows if r.source == s) for s in size}
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in size)
    assert all(r.source_size == size[r.source] for r in rows)
    again = {(r.doc_id, r.copies) for r in mixing.mixed(docs).collect()}
    assert again == {(r.doc_id, r.copies) for r in rows}
    assert mixing.mix(docs).count() == sum(r.copies for r in rows)


def test_symbol_heavy_documents_are_left_out_at_random(spark):
    df = spark.range(4000).selectExpr("id as doc_id", "'a# b# c#' as text", "'s' as source")
    left_out = [r.doc_id for r in mixing.mixed(df, budget=0.9).collect() if not r.copies]
    assert len(left_out) == 400
    assert abs(np.mean(left_out) - 2000) < 250  # over four standard errors


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {i: plain.token_ids(tokenizer, t) for i, t in texts.items()}


def test_token_files_round_trip(spark, docs, ids):
    folder = new_work_dir(spark, "tokens")
    rows = token_files.read_tokens(token_files.write_tokens(docs, folder, default_tokenizer()), folder).collect()
    start, expected = 0, []
    for i in sorted(ids):
        expected.append((i, start, len(ids[i]), plain.crc(ids[i])))
        start += len(ids[i])
    assert sorted(map(tuple, rows)) == expected


def test_packing(docs, ids):
    rows = packing.packed(docs, default_tokenizer()).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == plain.crc(ids[r.doc_id][r.start:r.start + r.length]) == plain.crc(np.frombuffer(r.ids, "<u4"))
        assert r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for i, parts in pieces.items():
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        assert at == len(ids[i])
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0


def test_chunk_encoder_equals_the_library():
    tokenizer, encoder = Tokenizer.from_file(default_tokenizer()), ChunkEncoder(default_tokenizer())
    for text in ODD_TEXTS[1:-1] + ["Straße ÉCOLE, señor's co-op ¼² x² ÿÿ! ́a é Åb ẞ 's 'S I'LL we'll"]:
        for _ in range(2):  # the second pass reads the cache
            assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_chunk_encoder_keeps_a_bounded_number_of_chunks_and_the_frequent_ones(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_CHUNKS", 100)
    tokenizer, encoder = Tokenizer.from_file(default_tokenizer()), ChunkEncoder(default_tokenizer())
    for n in range(40):  # invented words
        text = "the river, " + " ".join(f"w{chr(97 + n % 26)}{chr(97 + i % 26)}{'xyz'[i % 3]}o{n}" for i in range(30)) + " " + "long" * 30
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.chunks) <= 100 and max(map(len, encoder.chunks)) <= tokens.CACHED_CHUNK_BYTES
        assert {b"the", b"river,"} <= encoder.chunks.keys()


def test_license_expressions():
    assert licenses.parse("MIT OR GPL-3.0 AND Apache-2.0") == (["mit", "gpl-3.0", "apache-2.0"], 0)
    assert licenses.parse("(MIT OR GPL-3.0) AND CC-BY-NC-4.0") == (["mit", "gpl-3.0", "cc-by-nc-4.0"], 3)
    assert licenses.parse("GPL-2.0 WITH Classpath-exception-2.0 see file") == (["gpl-2.0"], 1)
    assert licenses.parse("(MIT OR") is licenses.parse("AND MIT") is licenses.parse("MIT)") is licenses.parse("") is None


def test_random_tokens_are_told_from_words(spark):
    random = np.random.default_rng(1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    noise = ["".join(random.choice(list(letters), 40)) for _ in range(60)]  # made-up credentials
    words = [f"chapter{n}-of-the-very-long-file-names" for n in range(60)]
    df = spark.createDataFrame([(i, f"x {t} y") for i, t in enumerate(noise + words)], "doc_id long, text string")
    found = {r.doc_id for r in secret_scan.secrets(df).collect() if "random" in r.spans}
    assert len([i for i in found if i < len(noise)]) >= 0.85 * len(noise)
    assert len([i for i in found if i >= len(noise)]) <= 3


@pytest.mark.parametrize("letters", ["ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"])
def test_random_tokens_need_no_digit(spark, letters):
    random = np.random.default_rng(3)
    noise = ["".join(random.choice(list(letters), 20)) for _ in range(6000)]  # made-up credentials
    bare = {i for i, t in enumerate(noise) if t.isalpha()}
    df = spark.createDataFrame([(i, f"x {t} y") for i, t in enumerate(noise)], "doc_id long, text string")
    found = {r.doc_id for r in secret_scan.secrets(df).collect() if "random" in r.spans}
    assert len(bare) > 50 and len(bare & found) >= 0.85 * len(bare)


def test_names_in_mixed_case_are_not_random(spark):
    names = [f"{a}{b}{c}InternalConfiguration" for a in ("get", "set", "find", "load") for b in ("Default", "Current", "Remote")
             for c in ("Session", "Customer", "Document", "Transaction", "Message")]
    df = spark.createDataFrame([(i, f"x {t} y") for i, t in enumerate(names)], "doc_id long, text string")
    assert not [r for r in secret_scan.secrets(df).collect() if r.spans]


def test_few_ordinary_identifiers_are_reported(spark):
    words = ("get set factory buffer list map async reader writer channel handler server client socket string builder abstract "
             "view model http request response parser token stream index query update event listener adapter node tree").split()
    random = np.random.default_rng(7)
    names = {"".join(w.capitalize() for w in random.choice(words, random.integers(4, 6))) for _ in range(2000)}
    names = sorted(n for n in names if len(n) >= 20)
    df = spark.createDataFrame([(i, f"x {n} y") for i, n in enumerate(names)], "doc_id long, text string")
    assert len([r for r in secret_scan.secrets(df).collect() if r.spans]) <= len(names) / 100


def test_a_text_full_of_hashes_takes_seconds(spark):
    text = " ".join(plain.sha(str(i))[:32] for i in range(40_000))
    start = time.monotonic()
    row = secret_scan.secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.n_hex == 40_000 and row.base_sha256 == plain.sha(row.spans)
    assert row.spans.startswith("hex:0:32,hex:33:65,") and time.monotonic() - start < 60


def test_confirmed_identifiers_and_context():
    text = "bank account GB82 WEST 1234 5698 7654 32 or GB82WEST12345698765433, ssn 123-45-6789"  # well-known examples
    assert [(k, text[i:j]) for k, i, j, _ in pii.find(text)] == [("iban", "GB82 WEST 1234 5698 7654 32"), ("national_id", "123-45-6789")]
    assert not pii.find("part 123-45-6789")


@pytest.mark.parametrize("behind", ["", " BIC CAIXESBB", " EUR", " 250", " 2500 EUR", " IBAN GB82 WEST 1234 5698 7654 32"])
@pytest.mark.parametrize("number", ["ES91 2100 0418 4502 0005 1332", "ES9121000418450200051332", "BE68 5390 0754 7034", "NO93 8601 1117 947"])
def test_account_numbers_end_where_their_country_says(number, behind):
    text = f"REF AB12 CDEF {number}{behind}"  # well-known examples in a made-up line
    found = [text[i:j] for k, i, j, _ in pii.find(text) if k == "iban"]
    assert found == [number] + ["GB82 WEST 1234 5698 7654 32"] * ("GB82" in behind)


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in jobs.quality_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    right = [r.predicted == labels[r.doc_id] for r in rows]
    assert len(rows) > 50 and np.mean(right) > 0.93
    assert all(r.predicted == 1 for r in rows if labels[r.doc_id] == 1 and r.score >= 0.3)


def test_quality_with_odd_rows_and_without_labels(spark, odd):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit(odd, none)
    assert {r.score for r in quality.scored(odd, model).collect()} == {0.5}
    kept = quality.keep_good(odd, model)
    assert kept.columns == odd.columns and kept.count() == odd.count()


def test_null_ids_and_repeated_rows(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit(None).cast("string"))
    assert [simhash.near_duplicates(df).count(), exact_dedup.exact_duplicates(df).count(), mixing.mixed(df).count(),
            secret_scan.secrets(df).count(), pii.personal_data(df).count(), licenses.license_notices(df).count()] == [5] * 6
    folder = new_work_dir(spark, "tokens")
    back = token_files.read_tokens(token_files.write_tokens(df, folder, default_tokenizer()), folder).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in back) == [(False, 0)] * 3 + [(True, 3)] * 2
    assert sum(r.length for r in packing.packed(df, default_tokenizer()).collect()) == sum(r.n_tokens for r in back)


def test_boundaries_by_select():
    values = np.sort(np.random.default_rng(2).integers(0, 10**9, 1000)).tolist()
    for case in (values, [0], [5, 5, 5], list(range(300)), [0] * 200 + [10**7]):
        coded = token_files.EliasFano.encode(np.array(case))
        assert [coded.select(i) for i in range(len(case))] == coded.decode().tolist() == case


def test_documents_are_read_without_decoding_the_shard(monkeypatch):
    monkeypatch.delattr(token_files.EliasFano, "decode")
    shard = token_files.Shard(token_files.pack_shard([None, -5, 7, 7], [2, 1, 3, 1], np.arange(7, dtype="<u2")))
    parts = [(None, 0, 2), (-5, 2, 1), (7, 3, 3), (7, 6, 1)]
    assert list(shard.rows(100)) == [(i, 100 + a, n, plain.crc(np.arange(a, a + n, dtype="<u4"))) for i, a, n in parts]


def test_columns_named_like_those_of_an_operator_pass_through(spark):
    clashing = ["kept_id", "taken_id", "taken_copies", "taken_pass", "a.b"]
    docs = spark.createDataFrame([(i, f"some words of text {i % 3} here", "s", *[i] * 5) for i in range(9)],
                                 ["doc_id", "text", "source", *clashing])
    for kept in (exact_dedup.drop_exact_duplicates(docs), simhash.drop_near_duplicates(docs), mixing.mix(docs)):
        rows = kept.collect()
        assert kept.columns == docs.columns and rows and all(set(r[3:]) == {r.doc_id} for r in rows)
