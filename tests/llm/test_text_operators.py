"""Text operators against brute-force versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from churnlab.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from churnlab.llm.license_scan import known_texts, scan_licenses
from churnlab.llm.ngram_join import near_duplicates
from churnlab.llm.packing import best_cuts, pack_documents
from churnlab.llm.personal_data import fit_entity_field, find_personal_data, redact_personal_data
from churnlab.llm.quality_rules import fit_quality_rules, score_quality
from churnlab.llm.repeated_passages import remove_repeated_passages
from churnlab.llm.sentence_pieces import encode_pieces
from churnlab.llm.topk_search import exact_top_k, find_cells, usable_vectors
from churnlab.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from churnlab.llm.word_tokenizer import default_tokenizer_path

COLUMNS = "doc_id long, text string, label string, row int, score double"


def _texts() -> dict[int, str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=n)) for n in (60, 90, 200, 3)]
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "One two", 4: "one TWO", 5: "ÀB é 日本 \U0001f600"}
    for i in range(10, 60):
        changed = base[i % 4].split(" ")
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            changed[rng.randrange(len(changed))] = rng.choice(words)
        out[i] = " ".join(changed)
    out[70] = " ".join(rng.choices(words, k=3000)) + " " + base[1] + "."
    out[71] = "ab " * 400
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, near and exact copies, a repeated row, and columns whose names clash with results."""
    rows = [(i, t, "x", 1, 0.5) for i, t in _texts().items()]
    return spark.createDataFrame([*rows, rows[10]], COLUMNS).repartition(3).cache()


def _pairs(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_exact_duplicates(docs):
    rows = _pairs(docs)
    size, keep = Counter(t for _, t in rows), {}
    for i, t in rows:
        keep[t] = max(keep.get(t, i), i)
    got = exact_duplicates(docs, salts=3).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == sorted(
        (i, keep[t], size[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in rows
    )
    assert sum(r["kept"] for r in got) == len(keep)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(keep.values())


@pytest.mark.parametrize(("part_places", "key_bits"), [(4000, 63), (2, 63), (4000, 2)])
def test_repeated_passages(docs, part_places, key_bits):
    rows = _pairs(docs)
    seen = Counter(t.encode()[i : i + 200] for _, t in rows for i in range(len(t.encode()) - 199))
    want = []
    for i, t in rows:
        data, gone = t.encode(), set()
        for k in range(len(data) - 199):
            if seen[data[k : k + 200]] > 1:
                gone.update(range(k, k + 200))
        want.append((i, len(data), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(data) if k not in gone)))
    assert sorted(tuple(r) for r in remove_repeated_passages(docs, part_places, key_bits).collect()) == sorted(want)


def test_near_duplicates(docs):
    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in _pairs(docs)}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    rows = sorted(pack_documents(docs, default_tokenizer_path()).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    ids, place = {}, Counter()
    for r in rows:
        assert r["offset"] == place[r["sequence_id"]]
        place[r["sequence_id"]] += r["length"]
        if r["doc_id"] != 12:
            ids.setdefault(r["doc_id"], {})[r["start"]] = np.frombuffer(r["token_ids"], "<u4").tolist()
    assert max(place.values()) <= 4096
    for i, text in _pairs(docs):
        if i in ids and i != 14:
            joined = [t for _, part in sorted(ids[i].items()) for t in part]
            assert joined == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_cuts_cost_least():
    rng = np.random.default_rng(1)
    for _ in range(50):
        places = np.unique(np.append(rng.integers(1, 60, 25), np.arange(8, 64, 8)))
        costs = rng.integers(0, 5, len(places))
        total = {0: 0}
        for p, c in zip(places.tolist(), costs.tolist()):
            total[p] = 12 + c + min(v for q, v in total.items() if p - 12 <= q < p)
        cuts = best_cuts(places, costs, 12)
        price = dict(zip(places.tolist(), costs.tolist()))
        assert sum(12 + price[c] for c in cuts) == min(v for q, v in total.items() if q >= places[-1] - 12)


def test_sentence_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, texts = SentencePieceProcessor(model_file=path), dict(_pairs(docs))
    for r in encode_pieces(docs, path).collect():
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == model.encode(texts[r["doc_id"]])
        assert r["decoded"] == texts[r["doc_id"]]


def test_sign_for_a_space_counts_as_one(spark):
    from sentencepiece import SentencePieceProcessor

    path, random_ = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), random.Random(8)
    texts = ["A▁ ", "▁", *("".join(random_.choices("ab ▁cé\n", k=random_.randint(1, 12))) for _ in range(300))]
    model = SentencePieceProcessor(model_file=path)
    for r in encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect():
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == model.encode(texts[r["doc_id"]])


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.integers(-50, 50, (300, 6)), np.full((40, 6), 9)])
    rows = [(i, v.astype(float).tolist()) for i, v in enumerate(vectors)] + [(None, [1.0] * 6), (999, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    want = []
    for i in range(0, len(vectors), 10):
        scores = sorted((-int(vectors[i] @ v), j) for j, v in enumerate(vectors) if j != i)[:5]
        want += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores)]
    assert sorted(tuple(r) for r in exact_top_k(table, table.where("vec_id % 10 = 0"), 5).collect()) == want


def test_nearest_vectors_of_repeated_ids(spark):
    rng = random.Random(3)
    rows = [(i % 40, [float(rng.randint(-9, 9)) for _ in range(4 + i % 2)]) for i in range(300)] + [(50, [9.0] * 4)] * 3
    rows += [(51, [9.0 + i % 7, 9.0, 9.0, 9.0]) for i in range(60)]
    table, best = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(5), {}
    for q, a in rows:
        for i, b in rows:
            if q != i and len(a) == len(b):
                best.setdefault(q, {})[i] = max(best.get(q, {}).get(i, -math.inf), sum(x * y for x, y in zip(a, b)))
    want = [(q, n + 1, i, int(s)) for q, of in best.items() for n, (i, s) in enumerate(sorted(of.items(), key=lambda x: (-x[1], x[0]))[:6])]
    assert sorted(tuple(r) for r in exact_top_k(table, table, 6).collect()) == sorted(want)


def test_nearest_vectors_skip_far_cells(spark):
    rng = np.random.default_rng(8)
    # Made-up clusters in all directions, with copies, ties and one cluster that holds a third of all rows.
    middles = rng.normal(size=(40, 16)) * 400
    owner = np.where(rng.random(4000) < 0.33, 0, rng.integers(0, 40, 4000))
    vectors = np.floor(middles[owner] + rng.normal(size=(4000, 16)) * 12)
    vectors[100:140] = vectors[100]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    scores = vectors @ vectors[::20].T
    want = []
    for n, q in enumerate(range(0, 4000, 20)):
        best = sorted((-int(s), i) for i, s in enumerate(scores[:, n]) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    queries = table.where("vec_id % 20 = 0")
    assert sorted(tuple(r) for r in exact_top_k(table, queries, 5, block_rows=50).collect()) == want

    cells, _ = find_cells(usable_vectors(table), 50)
    worst = spark.createDataFrame([(q, float(s)) for q, rank, _, s in want if rank == 5], "vec_id long, worst double")
    asked = cells.add_nearest(usable_vectors(queries)).drop("distance").join(worst, "vec_id")
    reached = [len(r["cells"]) for r in cells.add_reachable(asked).collect()]
    assert len(cells.held[16]) > 50 and np.mean(reached) < len(cells.held[16]) / 4


def test_personal_data(spark):
    # Addresses and numbers are made up.
    text = "Mail a.b@mail.example.com or call +1 (499) 555-6503, host 10.0.0.7, card 4111 1111 1111 1111. 300.1.1.1"
    docs = spark.createDataFrame([(1, text, 5), (2, None, 5), (3, "plain words", 5)], "doc_id long, text string, spans int")
    field = fit_entity_field(docs)
    got = {r["doc_id"]: [(s["kind"], text[s["start"] : s["end"]]) for s in r["spans"] if s["base"]] for r in find_personal_data(docs, field).collect()}
    assert got == {1: [("email", "a.b@mail.example.com"), ("phone", "+1 (499) 555-6503"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111")], 2: [], 3: []}
    clean = {r["doc_id"]: r["text"] for r in redact_personal_data(docs, field).collect()}
    assert clean[2] is None and clean[3] == "plain words" and "[email] or call [phone]" in clean[1]


def test_personal_data_spelled_off_pattern(spark):
    # Addresses and numbers are made up.
    known = [(i, f"Call +1 ({200 + i}) 555-{6000 + 7 * i} or write to u{i}@mail.example.com", True) for i in range(100, 200)]
    plain = [(i, f"On 20{i % 90 + 10}-10-12 we sold {i} of {7 * i} items, version 1.{i}", True) for i in range(200, 300)]
    odd = {
        1: ("Call (499) 555-6503 today", "Call [phone] today"),
        2: ("499-555-6503", "[phone]"),
        3: ("Call +1 (499) 555-6503, at night (499) 555-6503", "Call [phone], at night [phone]"),
        4: ("Mail a.b@mail.example.com or call 499.555.6503 now", "Mail [email] or call [phone] now"),
        5: ("On 2019-10-12 we sold 12 of 400", "On 2019-10-12 we sold 12 of 400"),
    }
    docs = spark.createDataFrame([*known, *plain, *((i, t, False) for i, (t, _) in odd.items())], "doc_id long, text string, learn boolean")
    field = fit_entity_field(docs.where("learn"))
    assert {r["doc_id"]: r["text"] for r in redact_personal_data(docs.where("not learn"), field).collect()} == {i: t for i, (_, t) in odd.items()}
    assert redact_personal_data(docs.where("doc_id >= 200"), field).exceptAll(docs).count() == 0


def test_licenses_come_from_the_nearest_directory(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/LICENSE.txt", "x\nLicensed under the Apache License, Version 2.0."),
        (3, "a/b/c/f.txt", "text"), (4, "a/f.txt", None), (5, "z/f.txt", "a licence to nothing known"),
        (6, "a/g.txt", "Licensed under CC BY-NC 4.0."), (7, None, "text"),
    ]
    got = {r["doc_id"]: (r["license"], r["license_from"]) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got == {
        1: ("MIT", "a/LICENSE"), 2: ("Apache-2.0", "a/b/LICENSE.txt"), 3: ("Apache-2.0", "a/b/LICENSE.txt"), 4: ("MIT", "a/LICENSE"),
        5: (None, None), 6: ("CC-BY-NC-4.0", "a/g.txt"), 7: (None, None),
    }


def test_licenses_of_files_without_a_path(spark):
    rows = [(1, None, "Released under the MIT License."), (2, None, "Licensed under CC BY 4.0."), (3, None, "text"), (4, None, None)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {r["doc_id"]: (r["license"], r["license_from"]) for r in got} == {1: ("MIT", None), 2: ("CC-BY-4.0", None), 3: (None, None), 4: (None, None)}


def test_licence_identifiers_are_kept_as_written(spark):
    rows = [("a/f.c", "// SPDX-License-Identifier: GPL-3.0-or-later"), ("a/g.c", "// SPDX-License-Identifier: GPL-3.0-only"),
            ("b/LICENSE", "SPDX-License-Identifier: LGPL-2.1-or-later"), ("b/h.c", "int x;"), ("c/i.c", "Licensed under the MIT License."), ("c/j.c", None)]
    files = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, path string, text string")
    got = {r["path"]: (r["license"], r["identifier"]) for r in scan_licenses(files).collect()}
    assert got == {
        "a/f.c": ("GPL-3.0", "GPL-3.0-or-later"), "a/g.c": ("GPL-3.0", "GPL-3.0-only"), "b/LICENSE": ("LGPL-2.1", "LGPL-2.1-or-later"),
        "b/h.c": ("LGPL-2.1", "LGPL-2.1-or-later"), "c/i.c": ("MIT", None), "c/j.c": (None, None),
    }


def test_licenses_by_text_header_and_identifier(spark):
    texts = dict(known_texts())
    header = "#!/bin/sh\n# Copyright 2020 A. Writer\n#\n# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.\n\necho"
    rows = [
        ("a/LICENSE", "Copyright (c) 2020 A. Writer\n\n" + texts["MIT"].split("\n", 3)[3], "MIT"),
        ("a/f.py", "# SPDX-License-Identifier: GPL-3.0-or-later\nx = 1", "GPL-3.0"), ("a/g.sh", header, "GPL-2.0"), ("a/h.py", "x = 1", "MIT"),
        ("a/b/LICENSE", "This licence lets nobody do anything.", None), ("a/b/c/f.py", "x = 1", None), ("a/b/license.py", "x = 1", None),
        ("c/f.md", "BSD 3-Clause License", "BSD-3-Clause"), ("c/g.md", "word " * 300 + "is released under the MIT License and " + "more " * 300, "MIT"),
        ("c/h.md", "Released under the Foo License", None), *((f"{name}/COPYING", text, name) for name, text in texts.items()),
    ]
    files = spark.createDataFrame([(i, p, t) for i, (p, t, _) in enumerate(rows)], "doc_id long, path string, text string")
    assert {r["path"]: r["license"] for r in scan_licenses(files).collect()} == {p: name for p, _, name in rows}


def test_classifiers_tell_labels_apart(spark):
    rng, rows, labels = random.Random(1), [], []
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    for i in range(300):
        bad = i % 3 == 0
        text = rng.choices(words, k=40)
        rows.append((i, " ".join([w.upper() + "!!" for w in text] + ["moron"] * 2 if bad else text)))
        labels.append((i, int(not bad), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    quality = {r["doc_id"]: r["score"] for r in score_quality(docs, fit_quality_rules(docs, labels, "quality")).collect()}
    model = fit_toxicity(docs, labels, "toxic")
    toxic = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert all((quality[i] < 0.3) == (i % 3 == 0) == (toxic[i] >= 0.5) for i in range(300))
    assert drop_toxic(docs, model).count() == 200


def test_empty_tables(spark, docs):
    none, labels = docs.where("false"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        exact_duplicates(none), remove_repeated_passages(none), near_duplicates(none), pack_documents(none, default_tokenizer_path()),
        find_personal_data(none, fit_entity_field(none)), score_quality(none, fit_quality_rules(none, labels, "quality")),
        score_toxicity(none, fit_toxicity(none, labels, "toxic")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
