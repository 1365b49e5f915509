"""The text jobs against brute force, exact round trips and held-out accuracy,
on rows that the tests make up, odd ones included."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer, models

import corpus_pipeline
from shopflow.llm import embeddings, golay, licenses, mixing, pieces, pii, quality, secret_scan, simhash, topk, toxicity
from shopflow.llm.components import connected_components
from shopflow.sources.store import new_run_dir

DOCS = "doc_id long, text string, source string, extra string"


def words(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null columns, empty and very long texts, ties and repeated rows."""
    long = words(30_000, 1)
    rows = [
        (1, None, "a", "x"),
        (2, "", None, None),
        (3, long, "b", "x"),
        (4, long + " end", "b", "x"),
        (5, "one two", "a", "x"),
        (5, "one two", "a", "x"),
        (6, " \t\n ", "a", None),
        (None, "one two", "c", "x"),
        (7, "A small \U0001f600 text", "é", "x"),
    ]
    return spark.createDataFrame(rows, DOCS)


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (200, 201), (201, 200)]
    frame = spark.createDataFrame([*links, (None, 3)], "a long, b long").repartition(7)
    found = {r["node"]: r["component"] for r in connected_components(frame).collect()}
    expected = components({x for link in links for x in link}, links)
    assert found == {n: c for n, c in expected.items() if n != c}


def test_words_two_bits_apart_share_a_code_word():
    pick = np.random.default_rng(1)
    base = pick.integers(0, 1 << 23, 200)
    for flips in [(), *combinations(range(0, 23, 3), 1), *combinations(range(0, 23, 3), 2)]:
        other = base ^ sum(1 << i for i in flips)
        for a, b in zip(golay.nearest_indices(base), golay.nearest_indices(other), strict=True):
            assert {*a} & {*b} - {-1}


def test_fingerprint_groups_equal_brute_force(spark):
    pick = random.Random(5)
    prints = [pick.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << i for i in pick.sample(range(64), n)) for p in prints[:40] for n in (1, 2, 3, 4)]
    prints += [prints[0] ^ (1 << i) for i in range(64)]
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    near = [(i, j) for i, j in combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= 3]
    expected = components(range(len(prints)), near)
    frame = spark.createDataFrame(signed, "fingerprint long, node long")
    for block in (1024, 8):  # one task for a key, or pairs of blocks
        found = {r["node"]: r["component"] for r in connected_components(simhash.fingerprint_links(frame, block=block)).collect()}
        assert {n: found.get(n, n) for n in expected} == expected
    with pytest.raises(ValueError):
        simhash.fingerprint_links(frame, most_bits=4)


def test_document_groups_of_odd_rows(spark, odd_docs):
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == 9
    assert groups == {1: 1, 2: 1, 6: 1, 3: 3, 4: 3, 5: 5, None: 5, 7: 7}
    assert simhash.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_one_document_of_each_near_duplicate_group_stays(spark):
    copy, other = "one two three four five", "six seven eight nine ten"
    rows = [(1, copy), (2, copy), (3, other), (3, other), (4, other), (None, copy), (5, None), (6, ""), (7, f"{other} {copy}"), (7, "eleven twelve")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(kept.collect(), key=str) == sorted([(1, copy), (3, other), (5, None), (None, copy), *rows[-2:]], key=str)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_vector_groups_equal_brute_force(spark):
    pick = np.random.default_rng(3)
    x = pick.normal(size=(300, 16))
    x[100:250] = x[:5].repeat(30, axis=0) + pick.normal(scale=0.05, size=(150, 16))
    rows = [(i, v.tolist(), i % 2 if i < 100 else (i - 100) // 30 % 2) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), rows[0]]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = [(i, j) for i, j in combinations(range(300), 2) if rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.98]
    expected, links = components(range(300), near), np.bincount(np.ravel(near), minlength=300)
    found = embeddings.near_duplicate_vectors(frame, window=8).collect()
    assert len(found) == 305 and len(near) > 1000
    for r in found:
        lone = r["vec_id"] >= 900
        assert r["component_id"] == (r["vec_id"] if lone else expected[r["vec_id"]])
        assert r["n_links"] == (0 if lone else links[r["vec_id"]])
        assert r["kept"] == (r["vec_id"] == r["component_id"])


def test_near_vectors_in_a_crowded_label(spark):
    """All vectors have a cosine near 0.95 with each other, and 100 pairs one above 0.98."""
    pick, n, pairs = np.random.default_rng(8), 3000, 100
    own = pick.normal(size=(n, 32))
    own[:, 0] = 0
    own /= np.linalg.norm(own, axis=1)[:, None]
    own[pairs : 2 * pairs] = own[:pairs] + 0.8 * own[2 * pairs : 3 * pairs]
    own /= np.linalg.norm(own, axis=1)[:, None]
    x = np.sqrt(0.05) * own
    x[:, 0] = np.sqrt(0.95)
    near = np.triu(x @ x.T >= 0.98, 1)
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, label long")
    found = embeddings.near_duplicate_vectors(frame, window=8).agg(F.sum("n_links")).first()[0] / 2
    assert near.sum() >= pairs and 0.95 * near.sum() <= found <= near.sum()


def test_top_products_equal_brute_force(spark):
    pick = np.random.default_rng(4)
    x = pick.integers(-3, 4, (400, 6))  # small values make many ties
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>")
    found = topk.top_products(frame.where("vec_id < 20"), frame, k=7, query_block=8, candidate_block=90)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    for q in range(20):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(400) if i != q)[:7]
        assert [got[q, rank + 1] for rank in range(7)] == [(i, -s) for s, i in best]
    few = topk.top_products(frame.where("vec_id = 1"), frame.where("vec_id < 4"), k=7)
    assert few.count() == 3
    odd = spark.createDataFrame([(1, None), (None, [1.0]), (2, [float("inf")]), (3, [-0.01])], "vec_id long, embedding array<double>")
    assert topk.integer_vectors(odd).collect() == [(3, [-1])]


def test_secrets_and_ledger(spark, odd_docs):
    # Made up for the test, as are all secrets below.
    key, digest = "AKIA" + "Q7" * 9, "0123456789abcdef" * 2
    text = f"é Token = '{digest}' token=token:abcdefg {key} api-key: x PASSWORD:longenough"
    docs = odd_docs.unionByName(spark.createDataFrame([(8, text, "a", key), (9, text, "b", "y")], DOCS))
    ledger = new_run_dir(spark, "test-ledger")
    found = {r["doc_id"]: r["found"] for r in secret_scan.scan_versions(docs, ledger).collect()}
    spans = [(s["kind"], text[s["start"] : s["end"]]) for s in found[8]]
    assert spans == [("assign", f"Token = '{digest}"), ("hex", digest), ("access", key), ("assign", "PASSWORD:longenough")]
    assert found[9] == found[8] and not found[1] and not found[3]
    blobs = docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert spark.read.parquet(ledger).count() == 3 * blobs

    secret_scan.scan_versions(docs, ledger).count()
    assert spark.read.parquet(ledger).count() == 3 * blobs  # nothing new to scan
    newer = (secret_scan.RULES[0]._replace(version=2), *secret_scan.RULES[1:])
    assert secret_scan.scan_versions(docs, ledger, newer).where("size(found) = 4").count() == 2
    assert spark.read.parquet(ledger).count() == 4 * blobs  # the changed rule alone ran again

    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_versions(docs, ledger).collect()}
    assert masked[8] == "é [secret]' token=token:abcdefg [secret] api-key: x [secret]"
    assert masked[1] is None and masked[5] == "one two"


def test_secrets_equal_plain_patterns(spark):
    patterns = {  # with the group that has to be long enough
        "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    # Credentials made up for the test.
    parts = ["token", "Secret", "API_KEY", "apikey", "passwd", "=", ":", " ", '"', "'", "AKIA", "Q7ZX" * 4, "0123abcd", "ab" * 9, "é", "\U0001f600", "/", "\n"]
    pick = random.Random(6)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["found"] for r in secret_scan.scan_versions(docs, new_run_dir(spark, "test-ledger")).collect()}
    total = 0
    for i, text in enumerate(texts):
        plain = [
            (m.start(), order, kind, m.end())
            for order, (kind, (pattern, group, least)) in enumerate(patterns.items())
            for m in re.finditer(pattern, text)
            if len(m[group]) >= least
        ]
        total += len(plain)
        assert [(s["start"], s["kind"], s["end"]) for s in found[i]] == [(a, kind, b) for a, _, kind, b in sorted(plain)]
    assert total > 1000


def test_mix_follows_weights(spark, odd_docs):
    rows = [(i, words(20 + i % 60, i), "big" if i % 3 else f"s{i % 4}", None) for i in range(400)]
    docs = odd_docs.where("doc_id <> 3 AND doc_id <> 4 OR doc_id IS NULL").unionByName(spark.createDataFrame(rows, DOCS))
    taken = mixing.mix(docs, mixing.repeating_weights(docs), slot_words=64)
    again = mixing.mix(docs.repartition(5), mixing.repeating_weights(docs), slot_words=64)
    assert sorted(taken.drop("row").collect(), key=str) == sorted(again.drop("row").collect(), key=str)
    rows = taken.collect()
    assert len({(r["key"], r["row"], r["round"]) for r in rows}) == 2 * docs.count()
    by_source: dict[str, list] = {}
    for r in rows:
        assert 0 <= r["words"] <= r["size"]
        by_source.setdefault(r["key"], []).append(r)
    total = sum(size for *_, size in {(r["key"], r["row"], r["size"]) for r in rows})
    assert sum(own[0]["target"] for own in by_source.values()) == pytest.approx(1.5 * total)
    for own in by_source.values():
        assert abs(sum(r["words"] for r in own) - own[0]["target"]) <= 1
        assert own[0]["target"] <= 2 * own[0]["source_size"] + 1e-6
    # Any stretch of the mix holds about the whole mix's share of a source.
    slots = sorted((r["slot"], r["key"], r["words"]) for r in rows if r["words"])
    half = slots[: len(slots) // 2]
    share = lambda part: sum(w for _, k, w in part if k == "0big") / sum(w for *_, w in part)
    assert share(half) == pytest.approx(share(slots), abs=0.08)
    mixed = mixing.mixed_documents(docs, mixing.repeating_weights(docs), slot_words=64)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r["words"] for r in rows)
    empty = docs.limit(0)
    assert mixing.mix(empty, mixing.repeating_weights(empty)).count() == 0


def test_mix_equals_laying_words_in_slots_one_by_one(spark):
    rows = [(i, words(5 + i * 7 % 90, i), "abcd"[min(i % 9, 3)], "x") for i in range(150)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mix(docs, mixing.repeating_weights(docs), slot_words=32).collect()
    hashes = docs.select("doc_id", F.shiftrightunsigned(F.xxhash64(mixing._content(), F.lit("shuffle")), 1)).collect()
    order = {doc_id: place for doc_id, place in hashes}
    sizes = {doc_id: len(text.split()) for doc_id, text, *_ in rows}
    total = 1.5 * sum(sizes.values())
    # Share by weight; what exceeds twice a source's size goes to the others.
    limits = {s: 2 * sum(sizes[i] for i, _, source, _ in rows if source == s) for s in "abcd"}
    weights, targets, left = {"a": 5, "b": 2, "c": 1, "d": 5}, {}, total
    while weights:
        shares = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in shares if shares[s] > limits[s]]
        for s in full or list(weights):
            targets[s] = limits[s] if full else shares[s]
            left -= targets[s]
            del weights[s]
    bits = int(np.ceil(np.log2(total / 32)))
    block, edge, want = int(np.ceil(total / 2**bits)), 0.0, set()
    for s in "abcd":
        low, high = (min(int(np.ceil(x / total * 2**bits)), 2**bits) for x in (edge, edge + targets[s]))
        edge += targets[s]
        slots = sorted(int(f"{point:0{bits}b}"[::-1], 2) for point in range(low, high))
        own = sorted((i for i, _, source, _ in rows if source == s), key=order.get)
        stream = [(i, r) for r in (0, 1) for i in own for _ in range(sizes[i])][: round(targets[s])]
        for number in range(0, len(stream), block):
            slot = slots[number // block] if number // block < len(slots) else 2**bits
            part = stream[number : number + block]
            want |= {(i, r, number // block, slot, part.count((i, r))) for i, r in part}
    assert {(r["doc_id"], r["round"], r["block"], r["slot"], r["words"]) for r in found if r["words"]} == want


def test_mixed_columns_may_have_any_name(spark):
    names = ["size", "words", "row", "content", "slot", "new_text", "doc", "a.b"]
    docs = spark.createDataFrame([(1, "one two three", "a", *range(8))], ["doc_id", "text", "source", *names])
    mixed = mixing.mixed_documents(docs, mixing.repeating_weights(docs))
    assert mixed.columns == docs.columns and [r[3:] for r in mixed.collect()] == [tuple(range(8))] * 2


def test_pieces_round_trip(spark, odd_docs):
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["", " ", "  a  b ", "\n\n x\t", "日本語 \U0001f600\x00 <s> </s> <0x41>", "trail  ", "a" * 5000, words(3000, 2)]
    ids = pieces.encode(model, texts)
    assert pieces.decode(model, ids) == texts == pieces.original(model).decode(ids)
    found, same = pieces.TextEncoder(model).encode(texts)
    assert [i.tolist() for i in found] == ids and all(same)
    rows = pieces.with_pieces(odd_docs, model).collect()
    assert len(rows) == 9 and all(r["round_trip"] for r in rows)
    assert pieces.with_pieces(odd_docs.limit(0), model).count() == 0


def test_pieces_by_word_equal_those_of_whole_texts(monkeypatch):
    pick, model = random.Random(4), pieces.load_model()
    parts = [" ", "  ", "\n", "\t", "the", "ing", "é", "\U0001f600", "▁", "x", "日本", "12", ".", "\u00a0", "\x00"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(3000)]
    expected = pieces.original(model).encode(texts)
    monkeypatch.setattr(pieces, "MOST_WORDS", 500)  # so that words are forgotten and learnt again
    encoder = pieces.TextEncoder(model)
    assert encoder.by_word
    for at in range(0, len(texts), 100):
        found, same = encoder.encode(texts[at : at + 100])
        assert [i.tolist() for i in found] == expected[at : at + 100]
        assert same == [a == b for a, b in zip(texts[at : at + 100], pieces.decode(model, expected[at : at + 100]), strict=True)]
    assert [i.tolist() for i in encoder.encode([""])[0]] == [[]]


def test_unigram_model_by_hand():
    proto = sentencepiece_model_pb2.ModelProto()
    kinds = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)]
    normal = [("▁", -3.0), *((c, -5.0 - i / 10) for i, c in enumerate("abcdn")), ("▁ban", -4.0), ("ana", -4.5), ("▁a", -3.5), ("na", -4.2)]
    for piece, score, kind in kinds + [(p, s, 1) for p, s in normal]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    model, texts = proto.SerializeToString(), ["banana", "a ban  and", "", "cab x dab", "xx banana"]
    found = [e.ids for e in pieces.build_tokenizer(model).encode_batch(texts, add_special_tokens=False)]
    assert found == pieces.original(model).encode(texts) == pieces.encode(model, texts)
    assert [i.tolist() for i in pieces.TextEncoder(model).encode(texts)[0]] == found


def test_texts_that_differ_are_left_to_the_library(monkeypatch):
    model = pieces.load_model()
    expected = pieces.original(model).encode(["one two", "three"])
    monkeypatch.setattr(pieces, "build_tokenizer", lambda _: Tokenizer(models.BPE({"one": 0}, [], unk_token="one")))
    assert pieces.encode(model, ["one two", "three"]) == expected


def test_other_columns_may_have_any_name(spark):
    names = ["found", "mentions", "more", "blob", "statistics", "score", "licenses", "_row", "_1", "a.b"]
    docs = spark.createDataFrame([(1, "password=abcdef1", *range(10)), (2, None, *range(10))], ["doc_id", "text", *names])
    labels = spark.createDataFrame([(1, 1)], "doc_id long, label int")
    jobs = {
        "found": lambda: [pii.personal_data(docs), secret_scan.scan_versions(docs, new_run_dir(spark, "ledger"))],
        "score": lambda: [
            quality.scored_documents(docs, labels.withColumnRenamed("label", "quality")),
            toxicity.toxic_documents(docs, labels.withColumnRenamed("label", "toxic")),
        ],
        "licenses": lambda: [licenses.with_licenses(docs)],
        "text": lambda: [secret_scan.mask_versions(docs, new_run_dir(spark, "ledger"))],
    }
    for added, run in jobs.items():
        for result in run():
            assert sorted({*result.columns, "text"}) == sorted(docs.columns)
            others = [F.col(f"`{n}`") for n in names if n != added]
            assert {tuple(r) for r in result.select(*others).collect()} == {tuple(i for i, n in enumerate(names) if n != added)}


def labelled(spark, make, n=600):
    docs = [(i, make(i, i % 4 == 0), "a", None) for i in range(n)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(n)], "doc_id long, label int")


@pytest.mark.parametrize("job", [toxicity.toxic_documents, quality.scored_documents])
def test_classifiers_on_held_out_rows(spark, odd_docs, job):
    column = "toxic" if job is toxicity.toxic_documents else "quality"
    make = lambda i, one: words(60, i) + (" you zzork, zzork!" if one else "") if column == "toxic" else words(60, i).replace(" ", " " if one else " ### ")
    docs, labels = labelled(spark, make)
    labels = labels.withColumnRenamed("label", column)
    rows = job(docs, labels).where("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0").collect()
    assert len(rows) > 80
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in rows) / len(rows) > 0.95
    scored = job(odd_docs, labels.where("doc_id > 100")).collect()
    assert len(scored) == 9 and all(0 <= r["score"] <= 1 for r in scored)
    assert job(odd_docs.limit(0), labels).count() == 0


def test_license_alignment(spark, odd_docs):
    notice = "Licensed under the Apache License, Version 2.0."
    changed = "Licensed under The apache licence Version 2.0"
    text = f"{words(50, 1)} {notice} {notice} {words(400, 2)}\n# {changed} {words(9, 3)} version license"
    found = licenses.find_licenses(text, [licenses.Template(k, t) for k, v in licenses.TEMPLATES.items() for t in v])
    assert [text[f["start"] : f["end"]] for f in found] == [notice[:-1], notice[:-1], changed]
    assert {f["license"] for f in found} == {"Apache-2.0"}
    assert licenses.align("a b c d e".split(), "x a c b d e".split()) in ([(0, 1), (1, 3), (3, 4), (4, 5)], [(0, 1), (2, 2), (3, 4), (4, 5)])
    rows = licenses.with_licenses(odd_docs).collect()
    assert len(rows) == 9 and not any(r["licenses"] for r in rows)


def test_licenses_by_header_whole_text_and_relative():
    known = [licenses.Template(k, t) for k, v in licenses.TEMPLATES.items() for t in v]
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    )
    notices = {
        header.format(""): "GPL-3.0",
        header.format("Lesser "): "LGPL-3.0",
        header.format("Affero "): "AGPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Licensed under CC BY 3.0": "CC-BY-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "// SPDX-License-Identifier: ISC": "ISC",
    }
    for notice, name in notices.items():
        assert [f["license"] for f in licenses.find_licenses(f"{words(40, 5)} {notice} {words(40, 6)}", known)] == [name]
    for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "LGPL-2.1", "MPL-2.0"):
        whole = max(licenses.TEMPLATES[name], key=len).replace("{{", "").replace("}}", "")
        found = licenses.find_licenses(f"{words(40, 5)}\n{whole}\n{whole}", known)
        assert [(f["license"], f["coverage"]) for f in found if f["end"] - f["start"] > len(whole) * 0.9] == [(name, 1.0)] * 2


def test_known_forms_equal_plain_patterns():
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    )

    def counts(kind, text):
        digits = re.sub("[^0-9]", "", text)
        checks = (
            lambda: True,
            lambda: all(int(p) <= 255 for p in text.split(".")),
            lambda: 14 <= len(digits) <= 19 and pii._luhn(digits),
            lambda: 10 <= len(digits) <= 15,
        )
        return checks[kind]()

    pick = random.Random(9)
    for _ in range(4000):
        text = "".join(pick.choices(["a", "@", ".", "1", "23", "255", " ", "-", "+4", "(", "é", "4111 1111 1111 1111", "b.c"], k=25))
        plain = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if counts(k, m[0]))
        assert pii.known_forms(text) == plain


def test_contexts_find_unseen_identifiers(spark, odd_docs):
    # Invented people's data, made up for the test.
    rows = [(100 + i, f"Reach me, contact: user{i}@mail.example or not", "a", None) for i in range(30)]
    rows += [(200, "Write to contact: KX-20417 today", "a", None), (201, "lot KX-20999 sold", "a", None)]
    docs = odd_docs.unionByName(spark.createDataFrame(rows, DOCS))
    found = {r["doc_id"]: r["found"] for r in pii.personal_data(docs).collect()}
    assert len(found) == 40 and [s["kind"] for s in found[100]] == [0]
    assert found[200] == [(18, 4, 26)] and not found[201] and not found[1]
    assert pii.personal_data(docs.limit(0)).count() == 0


def test_identifiers_vouch_for_labels_without_known_forms(spark):
    # Invented people's data, made up for the test.
    texts = [f"contact: user{i}@mail.example" for i in range(200)]
    texts += [f"{label}: KX-{20400 + i}" for i in range(20) for label in ("contact", "customer no")]
    texts += [f"lot: LT-{70000 + i}" for i in range(20)] + ["customer no: KX-99999"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r["doc_id"]]: [s["kind"] for s in r["found"]] for r in pii.personal_data(docs).collect()}
    assert found["customer no: KX-99999"] == found["customer no: KX-20400"] == [4]
    assert found["lot: LT-70000"] == []
