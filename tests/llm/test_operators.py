"""Each operator against a plain version of itself, on small rows made up for the tests."""

import base64
import json
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from trendlake.llm import (chat, licenses, mixing, neighbours, packing, queries, secret_scan, sharding, simhash, support, toxicity,
                           vector_links)

DOCS = "doc_id long, text string, source string, score double, component_id string"


def docs(spark, texts, source=lambda i: "a"):
    """Documents with two further columns named like results."""
    return spark.createDataFrame([(i, t, source(i), 0.5, "x") for i, t in enumerate(texts)], DOCS)


def odd_texts():
    return [None, "", " \n ", "one", "the same words again", "the same words again", "long " * 30_000, "ÀÉ ſ K ß", "<|endoftext|> it's 42!"]


def roots(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    got = dict(support.components(spark.createDataFrame(links, "a long, b long")).collect())
    want = roots({x for link in links for x in link}, links)
    assert got == want


def test_shards_fit_and_only_full_ones_split(spark):
    rows = spark.createDataFrame([(k, 10) for k in range(500)] + [(None, 10)] + [(7, 10)] * 300 + [(9999, 5000)], "k long, n int")
    got = sharding.assign_shards(rows, ["k"], F.col("n"), shard_bytes=1000).collect()
    assert len(got) == rows.count()
    size = {}
    for r in got:
        size[r.shard] = size.get(r.shard, 0) + r.n_bytes
    assert all(size[r.shard] == r.shard_bytes for r in got)
    assert [s for s in size.values() if s > 1000] == [5000]
    names = sorted(size)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    parents = {}
    for name, n in size.items():
        for depth in range(len(name)):
            parents[name[:depth]] = parents.get(name[:depth], 0) + n
    assert all(n > 1000 for n in parents.values())
    assert sharding.assign_shards(rows.limit(0), ["k"], F.col("n")).count() == 0
    assert {r.shard for r in sharding.assign_shards(rows, ["k"], F.col("n")).collect()} == {"*"}


def test_mix_keeps_every_source_within_a_block_of_its_share(spark):
    rows = spark.createDataFrame([(i, "abbcccc"[i % 7] if i % 70 else None, i) for i in range(7000)], "id long, source string, mix_slot long")
    mixed = mixing.mix_sources(rows, "source", "id", F.lit(100), block_bytes=1000)
    got = mixed.orderBy("mix_slot", "mix_rank").collect()
    assert sorted(r.id for r in got) == list(range(7000))
    share = {s: sum(r.source == s for r in got) / len(got) for s in {r.source for r in got}}
    seen = dict.fromkeys(share, 0)
    for n, r in enumerate(got, 1):
        seen[r.source] += 1
        assert all(abs(seen[s] - share[s] * n) <= 10 for s in share)  # one block holds ten rows
    assert mixing.mix_sources(rows.limit(0), "source", "id", F.lit(1)).count() == 0


def test_long_mixes_stay_within_a_block_of_exact_shares():
    blocks = [2, 17, 4_003, 9_901, 20_011, 31_337]
    for weights in (blocks, [n / 7e5 for n in blocks]):
        order = list(mixing.schedule(weights, blocks))
        assert sorted(order) == [(i, k) for i, n in enumerate(blocks) for k in range(n)]
        total, seen = sum(blocks), [0] * len(blocks)
        for slot, (i, k) in enumerate(order):
            assert k == seen[i] and k * total // blocks[i] - 1 <= slot <= -(-(k + 1) * total // blocks[i])
            seen[i] += 1
            assert all(abs(done * total - n * (slot + 1)) <= total for done, n in zip(seen, blocks))
    assert list(mixing.schedule([0.0, 1.0, None], [1, 2, 1])) == [(1, 0), (1, 1), (0, 0), (2, 0)]


def vectors(spark, groups=3, n=600, dims=16):
    rng = np.random.default_rng(1)
    v = rng.normal(size=(n, dims))
    v[100:160] = v[100] + rng.normal(size=(60, dims)) * 0.05
    v[200:210] = v[200]
    rows = [(i, [float(x) for x in v[i]], i % groups if i not in (101, 102) else None) for i in range(n)]
    rows += [(n, None, 0), (n + 1, [0.0] * dims, 0), (n + 2, [float("nan")] * dims, 0), (n + 3, [float("inf")] * dims, 0)]
    return v, rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_vector_links_equal_all_pairs(spark):
    v, rows, df = vectors(spark)
    v = np.array([r[1] for r in rows[:600]], np.float32).astype(float)
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = u @ u.T >= 0.93
    links = [(i, j) for i, j in zip(*np.nonzero(near)) if i != j and rows[i][2] == rows[j][2] is not None]
    links = [(i, j) for i, j in links if rows[i][2] is not None]
    want, count = roots(range(604), links), np.bincount([i for i, _ in links], minlength=604)
    got = vector_links.near_duplicates(df).collect()
    assert sorted(tuple(r) for r in got) == [(i, count[i], want[i], want[i] == i) for i in range(604)]
    assert vector_links.near_duplicates(df.limit(0)).count() == 0


def test_most_true_neighbours_are_found(spark):
    v, rows, df = vectors(spark)
    v = np.array([r[1] for r in rows[:600]], np.float32).astype(float)
    got = neighbours.search(df, F.col("vec_id") % 20 == 0, k=10).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        assert abs(r.score - v[r.query_id] @ v[r.vec_id]) < 1e-9
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, ids in found.items():
        hits += len(set(ids) & set(sorted(set(range(600)) - {q}, key=lambda i: (-(v[q] @ v[i]), i))[:10]))
    assert len(found) == 30 and hits >= 0.9 * 300
    assert found[200][:9] == list(range(201, 210))  # equal vectors, by id
    assert neighbours.search(df.limit(0), F.lit(True)).count() == 0


def test_fingerprint_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(200)]
    base = [" ".join(rng.choices(words, k=300)) for _ in range(15)]
    texts = odd_texts() + base + [t.replace(" ", "  ", 3) for t in base] + [" ".join(t.split()[:-1]) for t in base] * 2
    got = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    plain = []
    for t in texts:
        w = (t or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        plain.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == plain
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (plain[i] ^ plain[j]).bit_count() <= 3]
    assert {i: r.component_id for i, r in got.items()} == roots(range(len(texts)), links)
    assert simhash.near_duplicates(docs(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("bits", range(7))
def test_near_fingerprints_share_a_grid_cell(bits):
    rng = random.Random(bits)
    masks = simhash._parts(bits)
    assert sum(masks) == 2 ** 64 - 1
    for _ in range(200):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), bits):
            b ^= 1 << bit
        steps = [sum(abs((a & m) >> 2 * s & 1) + 0 for s in ()) + sum(
            abs((a >> 2 * s & 3).bit_count() - (b >> 2 * s & 3).bit_count()) for s in range(32) if m >> 2 * s & 3) for m in masks]
        assert min(steps) <= 1


def test_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    texts = odd_texts() + ["Don't stop: 1234 ÉTÉ ΟΔΟΣ İstanbul x́y z ___ a_b 日本語"] * 2
    rows = packing.pack_documents(docs(spark, texts), with_ids=True).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [x for p in pieces for x in p.ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:n]) for n in range(len(pieces))]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 4096


def test_packing_balances_cost_and_wastes_less_than_a_sequence():
    rng = random.Random(3)
    lengths = [rng.randint(1, 3000) for _ in range(500)] + [20_000]
    pieces = packing.pack(lengths)
    assert sum(p[2] for p in pieces) == sum(lengths)
    assert len({p[3] for p in pieces}) == -(-sum(lengths) // 4096)


# Credentials below are made up for the tests.
KEY = b"\x30\x1e" + b"\x02\x01\x01" + b"\x04\x19" + bytes(range(1, 26))
SSH = b"".join(len(x).to_bytes(4, "big") + x for x in (b"ssh-rsa", b"\x01\x00\x01", bytes(range(40))))
der = lambda tag, *parts: bytes([tag, 0x82]) + len(b"".join(parts)).to_bytes(2, "big") + b"".join(parts)
ALGORITHM, VERSION, NUMBER = der(0x30, der(0x06, bytes(9))), b"\x02\x01\x00", der(0x02, bytes(range(64)))
PRIVATE_DER = {"PKCS #8": der(0x30, VERSION, ALGORITHM, der(0x04, bytes(60))), "RSA": der(0x30, VERSION, *[NUMBER] * 8),
               "DSA": der(0x30, VERSION, *[NUMBER] * 5), "EC": KEY, "encrypted": der(0x30, ALGORITHM, der(0x04, bytes(60)))}
PUBLIC_DER = {"subject key": der(0x30, ALGORITHM, der(0x03, bytes(60))), "RSA": der(0x30, NUMBER, b"\x02\x03\x01\x00\x01"),
              "certificate": der(0x30, der(0x30, NUMBER, ALGORITHM), ALGORITHM, der(0x03, bytes(60)))}
TOKEN = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=") + ".e30.c2ln"


def test_secrets_are_confirmed_by_structure(spark):
    found = lambda text: [k for _, _, k in secret_scan.find_secrets(text)]
    assert found("x " + base64.b64encode(KEY).decode()) == ["der"]
    assert found("x " + base64.b64encode(KEY[:-1] + b"\x00\x00").decode()) == []
    assert found("k " + base64.b64encode(SSH).decode()) == []  # a public key
    for data, kinds in [(d, ["der"]) for d in PRIVATE_DER.values()] + [(d, []) for d in PUBLIC_DER.values()]:
        assert found("k " + base64.b64encode(data).decode()) == kinds
        assert [k for k in found("k " + data.hex().upper()) if k != "hex"] == kinds and found("k " + data.hex()) == ["hex", *kinds]
    assert found("t " + TOKEN) == ["jwt"] and found("t " + TOKEN[1:]) == []
    assert found("h " + KEY.hex()) == ["hex", "der"]
    assert found('API_KEY = "abcdef" token=token: abcdefg') == ["assign"]
    assert found("AKIA" + "A" * 16) == ["access"] and found("AKIA" + "A" * 15) == []
    rows = secret_scan.scan(docs(spark, odd_texts() + ["é secret: abcdef"])).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == [""] * len(odd_texts()) + ["assign:2:16"]
    assert secret_scan.redact("é secret: abcdef.") == "é [secret]" and secret_scan.redact(None) is None


def test_keys_are_found_among_lines_that_look_like_them():
    field = lambda *parts: b"".join(len(x).to_bytes(4, "big") + x for x in parts)
    found = lambda text: [(kind, text[a:b]) for a, b, kind in secret_scan.find_secrets(text)]
    b64 = lambda data: base64.b64encode(data).decode()
    wrapped = lambda data, end: end.join(b64(data)[i:i + 64] for i in range(0, len(b64(data)), 64))
    public = field(b"ssh-ed25519", bytes(range(32)))
    private = b"openssh-key-v1\0" + field(b"none", b"none", b"") + b"\0\0\0\1" + field(public, bytes(range(150)))
    for size in (148, 149, 150):  # with and without padding
        own = b"\x30\x81" + bytes([size]) + b"\x02\x01\x00\x04\x81" + bytes([size - 6]) + bytes(range(size - 6))
        for key, kind in ((own, "der"), (private, "ssh")):
            for end in ("\n", "\r\n", "\\n", "\\r\\n"):
                text = wrapped(key, end)
                assert found(f"-----BEGIN KEY-----{end}{text}{end}-----END KEY-----{end}") == [(kind, text)]
                assert found(f"{text}{end}and more") == [(kind, text)]
                assert found(f"{'word' * 9}{end}{text}{end}{text}") == [(kind, text)] * 2
    line = f"ssh-ed25519 {b64(public)}"
    assert found(f"{line}\n{line}\n{line}") == found(f"{b64(public)}\n{b64(public)}") == []
    assert found(f"{line}\n{wrapped(private, chr(10))}\n{line}") == [("ssh", wrapped(private, "\n"))]
    assert secret_scan.redact(line) == line
    assert found(wrapped(private[:-1], "\n")) == []


def test_licences_by_phrase_and_by_notice(spark):
    texts = ["Under THE (MIT) License; under the mit license", "cc by-nc CC by nc", "GNU General Public License, version 3.",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit license the apache", None, "...", "é1"]
    got = [tuple(r) for r in licenses.scan(docs(spark, texts)).orderBy("doc_id").collect()]
    assert [r[:6] for r in got] == [(0, 8, 2, 0, 4, "mit"), (1, 6, 2, 0, 3, "cc-by-nc"), (2, 6, 0, None, None, ""), (3, 16, 0, None, None, ""),
                                    (4, 4, 0, None, None, ""), (5, 0, 0, None, None, ""), (6, 0, 0, None, None, ""), (7, 1, 0, None, None, "")]
    assert [r[6] for r in got] == ["mit", "cc-by-nc", "gpl-3", "mit", "", "", "", ""]
    assert all(0 <= r[7] <= 1 for r in got)
    header = "under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation{} version {} of the License"
    texts = [header.format("", "; either", 3), header.format("", ",", 2), header.format("Lesser ", "; either", 3), "GNU Affero General Public License version 3"]
    assert [r.labels for r in licenses.scan(docs(spark, texts)).orderBy("doc_id").collect()] == ["gpl-3", "gpl-2", "lgpl", "agpl-3"]


def test_each_licence_gets_its_own_label(spark):
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    fee = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    openings = [
        ("0bsd", fee + ".\n\nTHE SOFTWARE IS PROVIDED \"AS IS\""), ("isc", fee + ", provided that the above copyright notice and this permission notice appear"),
        ("boost", "Boost Software License - Version 1.0 - August 17th, 2003"), ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
        ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
        ("epl-2", "made available under the terms of the Eclipse Public License 2.0"), ("lgpl", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3"),
        ("agpl-3", "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007"), ("gpl-3", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"),
        ("gpl-2", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991"), ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
        ("unlicense", "This is free and unencumbered software released into the public domain."), ("apache-2", "Licensed under the Apache License, Version 2.0"),
        ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages"),
        ("cc-by", cc.format("")), ("cc-by-sa", cc.format("-ShareAlike")), ("cc-by-nd", cc.format("-NoDerivatives")), ("cc-by-nc", cc.format("-NonCommercial")),
        ("cc-by-nc-sa", cc.format("-NonCommercial-ShareAlike")), ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives")]
    assert {label for label, _ in openings} == {label for label, *_ in licenses.NOTICES} | {"apache-2"}
    texts = [before + text for _, text in openings for before in ("", "Some words, then: ")]
    got = [r.labels for r in licenses.scan(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == [label for label, _ in openings for _ in range(2)]


def test_text_kernel_counts_shared_subsequences(monkeypatch):
    """The kernel, the machine folded into weights, and the evidence of words all agree with a direct count."""
    monkeypatch.setattr(toxicity, "TABLE_BITS", 24)  # so that no two subsequences share a place

    def counted(text):
        found = {}
        for w in {w.lower().strip(".,") for w in text.split()}:
            w = f"<{w}>"
            for i in range(len(w)):
                for steps, weight in toxicity.SUBSEQUENCES:
                    if i + steps[-1] < len(w):
                        u = "".join(w[i + s] for s in steps)
                        found[u] = found.get(u, 0) + weight
        return found

    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices("aeélnrst", k=rng.randint(1, 7))) for _ in range(rng.randint(1, 30))) + ", So so." for _ in range(30)]
    toxic = np.array([i % 3 == 0 for i in range(30)])
    plain, found = [counted(t) for t in texts], [toxicity.features(t) for t in texts]
    weight = {}
    for u in set().union(*plain):
        held = [sum(u in p for p, y in zip(plain, toxic) if y == label) for label in (False, True)]
        if sum(held) > 1:
            weight[u] = np.log((held[1] + 0.5) / 11) - np.log((held[0] + 0.5) / 21)
    want = [[sum(n * b.get(u, 0) * weight.get(u, 0) ** 2 for u, n in a.items()) for b in plain] for a in plain]
    assert np.allclose(toxicity.kernel(found, found, toxicity.log_odds(found, toxic)), want, rtol=1e-4, atol=1e-3)
    model = toxicity.fit(found, toxic)
    assert np.allclose(toxicity.Scorer(model).margins(texts), toxicity._margins(model, found))
    assert toxicity.Scorer(model).margins([None, "", " ... "]).tolist() == [model.offset] * 3


def test_toxic_texts_are_learnt_and_disguises_recognised(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices(["an", "er", "ti", "on", "re", "he", "ou"], k=rng.randint(1, 4))) for _ in range(400)]
    texts = [rng.choices(words, k=60) for _ in range(400)]
    for i in range(0, 400, 4):
        for _ in range(3):
            texts[i].insert(rng.randrange(60), rng.choice(["zwibbel", "krumpfy"]))  # insults made up for the test
    rows = docs(spark, [" ".join(t) for t in texts] + [None, ""])
    labels = rows.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 300")
    model = toxicity.train(rows, labels)
    got = {r.doc_id: r.s for r in rows.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("s")).collect()}
    held = [i for i in range(300, 400)]
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in held)
    assert got[400] < 0.5 and got[401] < 0.5
    score = lambda text: model.probability(toxicity.Scorer(model).margins([text]))[0]
    assert min(map(score, ["z w i b b e l", "zwi-bbel", "zwixbbel"])) >= 0.5
    nothing = toxicity.train(rows, labels.where("toxic = 0"))
    assert 0 <= nothing.probability(np.array([-2.0]))[0] < 0.5


def test_words_of_any_length_count_to_their_end():
    text = "".join(random.Random(6).choices("abcdefghij", k=500))
    pieces = toxicity.units(text)
    assert max(map(len, pieces)) <= toxicity.LONGEST_WORD
    assert all(any(text[i:i + 5] in p for p in pieces) for i in range(496))
    assert toxicity.units("a" * 64 + " b") == ["a" * 64, "b"]


def test_a_toxic_end_of_a_text_without_blanks_is_dropped(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(4)
    words = ["".join(rng.choices(["an", "er", "ti", "on", "re", "he", "ou"], k=rng.randint(1, 4))) for _ in range(400)]
    texts = [rng.choices(words, k=60) for _ in range(300)]
    for text in texts[::4]:
        text[20:50:10] = rng.choices(["zwibbel", "krumpfy"], k=3)  # insults made up for the test
    unbroken = "".join(rng.choices(words, k=30))
    rows = docs(spark, [" ".join(t) for t in texts] + [unbroken, unbroken + "zwibbelkrumpfyzwibbel"])
    rows.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 300").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, rows, str(tmp_path)).select("doc_id").collect()}
    assert 300 in kept and 301 not in kept


def test_insults_count_anywhere_in_a_long_clean_text():
    insults = ["zwibbel", "krumpfy"]  # made up for the test
    table = np.full(1 << toxicity.TABLE_BITS, -0.0001)
    table[toxicity.subsequences(insults)[1]] = 0.1
    scorer = toxicity.Scorer(toxicity.Model(table, -0.5, 1.0, 0.0))
    rng = random.Random(4)
    long = ["".join(rng.choices("anertiohu", k=7)) for _ in range(20_000)]
    texts = [long, insults + long, long[:9000] + insults + long[9000:], long + insults]
    assert (scorer.margins([" ".join(t) for t in texts]) > 0).tolist() == [False, True, True, True]


def test_toxic_texts_are_found_in_every_language(spark, data_root):
    """Held-out recall and precision on labelled documents, by language."""
    folder = f"{data_root}/sf0.1"
    scored = queries.score_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    for r in scored.groupBy("lang").agg(F.sum("toxic").alias("toxic"), F.sum("predicted").alias("found"), F.sum(F.col("toxic") * F.col("predicted")).alias("right")).collect():
        assert r.right >= 0.85 * r.toxic and r.found - r.right <= 1, r


# The turns below are made up for the tests.
def test_chat_repair_is_cheapest_and_legal(spark):
    rng = random.Random(5)
    for _ in range(100):
        given = [rng.randrange(4) for _ in range(rng.randint(1, 6))]
        ways = {0: 0.0}
        for role in given:
            after = {}
            for s, c in ways.items():
                for t in range(1, 4):
                    after[t] = min(after.get(t, np.inf), c + chat.COST[role, s, t])
            ways = after
        states, cost, before = chat.cheapest_states(given, 0, None), 0.0, 0
        for role, s in zip(given, states):
            cost, before = cost + chat.COST[role, before, s], s
        assert cost == min(ways.values())


def test_long_chats_are_repaired_as_a_whole(spark, monkeypatch):
    rng = random.Random(6)
    turns = [(1, i, rng.choice(["user", "assistant", "system", "tool", None]), f"t{i}") for i in range(60)]
    turns += [(2, 0, "user", "a <|end|>"), (2, 1, "User ", None), (2, 2, "assistant", ""), (None, None, None, None)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    render = lambda rows: {c: "".join(r.piece for r in sorted((r for r in rows if r.conv_id == c), key=lambda r: (r.stretch, r.place))) for c in (1, 2, None)}
    whole = render(chat.format_chats(df).collect())
    monkeypatch.setattr(chat, "STRETCH_TURNS", 7)
    cut = render(chat.format_chats(df).collect())
    assert whole[2] == cut[2] == "<|user|>\na < |end|>\n<|end|>\n<|assistant|>\n<|end|>\n"
    opened = [x.split("|>")[0] for x in cut[1].split("<|") if x and not x.startswith("end")]
    assert all(a != b for a, b in zip(opened, opened[1:])) and "system" not in opened[1:]
    actions = {"open": 0.0, "merge": chat.MERGE, "insert": chat.INSERT}
    cost = lambda rows: sum(actions[r.action.split(",")[0]] + (chat.RELABEL if "relabel" in r.action else 0) for r in rows if r.conv_id == 1)
    monkeypatch.undo()
    assert len(whole[1]) > 0 and chat.format_chats(df.limit(0)).count() == 0
    assert cost(chat.format_chats(df).collect()) > 0


def test_chats_are_cut_by_rows_whatever_their_numbers(spark, monkeypatch):
    monkeypatch.setattr(chat, "STRETCH_TURNS", 10)
    turns = [(None, i % 8, "user" if i % 2 else "assistant", f"t{i}") for i in range(95)] + [(0, None, "user", "same")] * 31 + [(1, 700, "user", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    got = sorted(chat.format_chats(df).collect(), key=lambda r: (r.stretch, r.place))
    for conv, count in ((None, 95), (0, 31), (1, 1)):
        own = [r for r in got if r.conv_id == conv]
        assert [(r.stretch, r.place) for r in own] == [divmod(i, 10) for i in range(count)]
        assert [r.turn or 0 for r in own] == sorted(t[1] or 0 for t in turns if t[0] == conv)
        text = "".join(r.piece for r in own)
        assert text.endswith(chat.CLOSE) and text.count(chat.CLOSE) == sum(text.count(f"<|{role}|>") for role in chat.ROLES[1:])
