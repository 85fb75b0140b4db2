"""Training-data operators on small rows, against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickwise.llm import bpe, language_id, license_scan, near_duplicates, phrase_index, token_files, toxicity

ROWS = "doc_id long, text string, lang string, toxic int"
NAMES = ["ada", "Bo", "cy", "DELTA", "ünder", "mot", "café", "x1", "don't", "漢字", "zu", "end"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.vocabulary_text()


@pytest.fixture(scope="module")
def texts() -> list:
    """(doc_id, text) with null, empty and very long texts, a repeated row, a repeated key and a null key."""
    pick = random.Random(5)
    make = lambda n: " ".join(pick.choice(NAMES) + str(pick.randrange(40)) for _ in range(n))
    base = make(60)
    rows = [(1, base), (2, base), (3, base + " more"), (4, make(50)), (5, None), (6, ""), (7, " \t\n"), (8, "ada Bo"), (9, "ADA bo"), (10, make(4000)), (None, make(9)), (4, make(30))]
    return [*rows, rows[3]]


def test_bpe_equals_library_and_decodes(spark, vocabulary, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    odd = [*texts, (20, "a<|endoftext|>b"), (21, "Σas " * 3 + "a" * 3000), (22, "É é  x")]
    frame = spark.createDataFrame(odd, "doc_id long, text string").withColumn("token_ids", F.lit("replaced"))
    rows = bpe.decode(bpe.encode(frame, vocabulary), vocabulary).collect()
    assert len(rows) == len(odd)
    for r in rows:
        want = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == want
        assert r.decoded == tokenizer.decode(want, skip_special_tokens=False)


def test_token_files_round_trip(spark, vocabulary, texts, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    texts = [*texts, (23, "x\x1cy a\x07b"), (24, "a\u1c89b \ua7cbc")]
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    token_files.write_token_files(frame, str(tmp_path / "tokens"), vocabulary, end_id=2)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys) and len(rows) == len(texts)
    want = sorted((np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for _, t in texts))
    assert sorted(bytes(r.ids) for r in rows) == want
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]


def test_code_lengths_are_bounded_and_complete():
    counts = np.array([1 << i for i in range(20)])
    lengths = token_files.code_lengths(counts, 6)
    assert lengths.max() <= 6 and sum(2.0**-lengths) == 1
    assert list(token_files.code_lengths(np.array([5]))) == [1]


def test_near_duplicates_match_all_pairs(spark, texts):
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=4).collect()
    assert len(found) == len(texts)
    part = {r.doc_id: r.component_id for r in found if r.doc_id != 4}
    assert part == {1: 1, 2: 1, 3: 1, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, None: None}
    assert {r.doc_id: r.n_shingles for r in found}[8] == 1


def test_large_group_of_near_copies_loses_no_link(spark):
    pick = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(400):  # copies with zero to eight changed words: pairs on both sides of the bound
        words = list(base)
        for at in pick.sample(range(120), pick.randrange(9)):
            words[at] = f"x{pick.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(w[j : j + 4]) for j in range(len(w) - 3)} for w in (t.split() for _, t in rows)]
    part = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if part[a] != part[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = [low if p == high else p for p in part]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert 10 < len(set(part)) < 300
    assert [r.component_id for r in sorted(found, key=lambda r: r.doc_id)] == part


def test_phrases_and_proximity(spark):
    words = [f"w{i}" for i in range(30)]
    docs = spark.createDataFrame([(1, "a " + " ".join(words[:20]) + " b"), (2, " ".join(words[:12])), (3, None), (4, "say SHORT Item!"), (5, "short one item")], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words)), (10, "short item"), (11, ""), (12, None)], "item_id long, text string")
    rows = {r.doc_id: r for r in phrase_index.contamination(docs, items).collect()}
    assert (rows[1].n_words, rows[1].n_hit, rows[1]["items"]) == (22, 20, ["7"])
    assert (rows[2].n_hit, rows[3].n_words, rows[4].n_hit, rows[5].n_hit) == (0, 0, 2, 0)
    keyless = items.unionByName(spark.createDataFrame([(None, "w1 w2"), (13, "w3 w4")], items.schema))
    rows = {r.doc_id: r for r in phrase_index.contamination(docs.where("doc_id = 2"), keyless).collect()}
    assert (rows[2].n_hit, rows[2]["items"]) == (4, ["13"])
    near = phrase_index.near(phrase_index.build_index(docs), items, 2).where("item = '10'").collect()
    assert len(near) == 2


def test_language_and_toxicity_on_held_out_texts(spark):
    pick = random.Random(9)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ber"]}
    make = lambda lang, bad: " ".join([*("".join(pick.choices(parts[lang], k=3)) for _ in range(12)), *(["grumblor" + pick.choice("xyz")] if bad else [])])
    rows = [(i, make(lang := "ab"[i % 2] * 2, i % 5 == 0), lang, int(i % 5 == 0)) for i in range(400)]
    frame = spark.createDataFrame([*rows, (900, None, None, None), (901, "123 !", None, 1)], ROWS)
    found = language_id.identify(frame, language_id.train(frame.where("doc_id < 300"))).where("doc_id >= 300").collect()
    assert all(r.language.lang == (r.lang or "und") for r in found)
    index = toxicity.train(frame.drop("toxic"), frame.where("doc_id < 300").select("doc_id", "toxic"))
    scored = toxicity.score(frame, index).where("doc_id between 300 and 899").collect()
    assert all((r.toxicity.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored)


def test_copy_of_a_toxic_example_without_telling_words_is_toxic(spark):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefghijklmnop", k=9))
    shared = [word() for _ in range(60)]
    rows = [(i, " ".join([*pick.sample(shared, 20), *(word() for _ in range(5))]), None, int(i % 5 == 0)) for i in range(100)]
    frame = spark.createDataFrame([*rows, *((1000 + i, text, None, None) for i, text, _, _ in rows)], ROWS)
    index = toxicity.train(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    scored = {r.doc_id: r.toxicity for r in toxicity.score(frame.where("doc_id >= 1000"), index).collect()}
    assert all(scored[1000 + i].evidence[0] == i for i, *_ in rows)
    assert all(scored[1000 + i].score > index.share for i, _, _, toxic in rows if toxic)
    assert max(scored[1000 + i].score for i, _, _, toxic in rows if not toxic) < min(scored[1000 + i].score for i, _, _, toxic in rows if toxic)


def test_nearest_examples_equal_all_cosines():
    import pyarrow as pa

    rng = np.random.default_rng(3)
    n, texts, terms = 1500, 60, 400
    # Kinds of texts with their own words, and some words that all kinds share.
    make = lambda kind: np.unique(np.concatenate([rng.integers(0, 40, 12), 40 + kind * 90 + np.minimum(rng.exponential(20, 30), 89).astype(int)]))
    weight_of = rng.uniform(1, 4, terms).astype(np.float32)
    rows = [make(i * 4 // n) for i in range(n)]
    rows[700] = rows[20]  # a tie
    # Terms are numbered from the most frequent one.
    number = np.argsort(np.argsort(-np.bincount(np.concatenate(rows), minlength=terms), kind="stable"))
    rows, make_kind = [np.sort(number[r]) for r in rows], make
    make = lambda kind: np.sort(number[make_kind(kind)])
    sizes = np.array([len(r) for r in rows])
    owner, codes = np.repeat(np.arange(n), sizes), np.concatenate(rows)
    weights = toxicity.unit(owner, codes, np.ones(len(codes)), n, weight_of)
    ids = rng.permutation(n)
    index = toxicity.ExampleIndex(pa.array([str(i) for i in range(terms)]), weight_of, ids, np.zeros(n), *toxicity.postings(sizes, codes, weights, terms))
    asked = [rows[20], *(make(i % 4) for i in range(texts - 1))]
    own, terms_of = np.repeat(np.arange(texts), [len(a) for a in asked]), np.concatenate(asked)
    dense = lambda at, code, w, rows: np.bincount(at * terms + code, w, rows * terms).reshape(rows, terms)
    every = dense(own, terms_of, toxicity.unit(own, terms_of, np.ones(len(own)), texts, weight_of), texts) @ dense(owner, codes, weights, n).T
    but = np.arange(texts)
    for leave, want in ((None, every), (but, np.where(np.arange(n) == but[:, None], 0, every))):
        found, cosines = index.nearest(own, terms_of, np.ones(len(own)), texts, leave)
        assert np.allclose(cosines, -np.sort(-want, axis=1)[:, : toxicity.NEIGHBOURS], atol=1e-5)
        assert np.allclose(np.take_along_axis(want, found, axis=1), cosines, atol=1e-5)
    assert sorted(ids[index.nearest(own, terms_of, np.ones(len(own)), texts)[0][0, :2]].tolist()) == sorted([ids[20], ids[700]])


def test_only_copies_of_an_example_are_left_out(spark):
    shared = " ".join(f"{a}{b}" for a in NAMES for b in range(20))
    rows = [(i, f"{shared} own{i}", None, 0) for i in range(10)]
    frame = spark.createDataFrame([*rows, (10, shared + " own3", None, 0), (11, shared + " own3 own3", None, 0)], ROWS)
    found = toxicity.labelled_examples(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    assert found.count() == 11


def test_licence_notices(spark):
    docs = spark.createDataFrame([(1, "kalo mika\nReleased under the MIT License."), (2, None), (3, "lomi kalo mila"), (3, "All rights reserved.")], "doc_id long, text string")
    rows = license_scan.scan(docs).collect()
    assert sorted((r.doc_id, tuple(r.families)) for r in rows) == [(1, ("mit",)), (2, ()), (3, ()), (3, ("all-rights-reserved",))]


def test_wrapped_licence_notices(spark):
    import textwrap

    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software."
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    prose = ["lomi kalo mila tera sofa nime " * 3, "sari kolo pema tiru " * 4]
    wrapped = lambda text: "\n".join([prose[0].strip(), "", *textwrap.wrap(text, 75), "", prose[1].strip()])
    texts = [wrapped(mit), wrapped(gpl), wrapped(bsd), prose[0].strip() + "\nReleased under the MIT License.\n" + prose[1], "\n".join(prose * 5)]
    rows = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.families for r in rows} == {0: ["mit"], 1: ["gpl"], 2: ["bsd"], 3: ["mit"], 4: []}
    assert all(len(r.notices) == len(r.families) for r in rows)


def test_index_blocks_are_held_one_at_a_time(spark):
    """A task that indexes many megabytes writes and reads single blocks, however well they shrink on disk."""
    text = " ".join(f"word{i % 5000}" for i in range(250_000))
    docs = spark.range(0, 12, 1, 1).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    index = phrase_index.build_index(docs)
    files = [pq.ParquetFile(unquote(urlparse(f).path)).metadata for f in index.inputFiles()]
    groups = [f.row_group(i) for f in files for i in range(f.num_row_groups)]
    assert len(groups) > 4
    assert all(g.num_rows == 1 for g in groups)
