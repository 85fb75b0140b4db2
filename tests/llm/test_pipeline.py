"""Each stage of the corpus pipeline on a small folder of tables. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, row_key int, found int, decoded string"
PARTS = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ber"]}
ODD = [(900, None, None), (901, "", None), (901, "", None), (None, "", None), (902, "123 !", None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Documents in two languages, a fifth of them toxic, with tables of labels and benchmark items."""
    root, pick = str(tmp_path_factory.mktemp("tables")), random.Random(9)
    word = lambda lang: "".join(pick.choices(PARTS[lang], k=3))
    text = lambda i: " ".join([*(word("ab"[i % 2] * 2) for _ in range(30)), *(["grumblor" + pick.choice("xyz")] * 2 if i % 5 == 0 else [])])
    rows = [(i, text(i), "ab"[i % 2] * 2) for i in range(300)]
    item = " ".join(f"item{i}" for i in range(20))
    rows += [(400, rows[1][1], "bb"), (401, rows[1][1] + " lokami", "bb"), (1, rows[1][1], "bb"), (402, f"{rows[2][1]} {item}", "aa")]
    docs = spark.createDataFrame([(*r, 1, 2, "kept") for r in [*rows, *ODD]], SCHEMA)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.fixture
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(found, docs) -> list:
    """Keys left by a stage; it must keep all columns and their values."""
    assert found.columns == docs.columns
    rows = found.collect()
    assert all((r.row_key, r.found, r.decoded) == (1, 2, "kept") for r in rows)
    return sorted(-1 if r.doc_id is None else r.doc_id for r in rows)


def test_toxic_documents_go(spark, folder, docs):
    left = ids(pipeline.drop_toxic(spark, docs, folder), docs)
    assert [i for i in left if 0 <= i < 300 and i % 5 == 0] == []
    assert len([i for i in left if i >= 0 and i % 5]) >= 243 and {900, 901, -1} <= set(left)


def test_documents_in_no_language_go(spark, folder, docs):
    left = ids(pipeline.keep_known_languages(spark, docs, folder), docs)
    assert left == sorted([*range(300), 1, 400, 401, 402])


def test_one_of_each_group_stays(spark, folder, docs):
    left = ids(pipeline.keep_one_of_each_group(spark, docs, folder), docs)
    assert len({1, 400, 401} & set(left)) == 1 and left.count(1) <= 1
    assert {0, 2, 3, 299, 402, 900, 902} <= set(left)


def test_contaminated_documents_go(spark, folder, docs):
    left = ids(pipeline.drop_contaminated(spark, docs, folder), docs)
    assert 402 not in left and len(left) == docs.count() - 1


def test_texts_are_encoded(spark, folder, docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = pipeline.encode_tokens(spark, docs, folder).collect()
    assert len(rows) == docs.count() and all(r.decoded == "kept" for r in rows)
    assert {len(r.token_ids) for r in rows if not r.text} == {0}
    assert {r.decoded_sha256 for r in rows if not r.text} == {hashlib.sha256(b"").hexdigest()}
