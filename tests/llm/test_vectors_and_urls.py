"""Exact vector search and dated URL filters on small rows made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from tickwise.llm.top_k import top_k
from tickwise.llm.url_filters import judge


def test_top_k_equals_brute_force(spark):
    pick = random.Random(4)
    rows = [(i, [pick.gauss(0, 1) * (1 + i % 7) for _ in range(8)]) for i in range(300)]
    rows += [(300, rows[20][1]), (301, rows[20][1]), (302, None), (303, [1.0, None] * 4), (304, [float("nan")] * 8), (None, [1.0] * 8), (305, [0.0] * 8)]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).collect()
    good = {i: np.floor(64 * np.array(v)).astype(np.int64) for i, v in rows if i is not None and v and None not in v and v[0] == v[0]}
    for q in (i for i in good if i % 20 == 0):
        want = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:5]
        got = sorted((r["rank"], -r.score, r.vec_id) for r in found if r.query_id == q)
        assert [(s, i) for _, s, i in got] == want


def test_entries_count_only_while_in_force(spark):
    day = lambda d: datetime(2025, 3, d)
    events = spark.createDataFrame(
        [("spam", "bad.example", "add", day(2)), ("spam", "bad.example", "remove", day(5)), ("spam", "bad.example", "add", day(9)), ("adult", "example", "add", day(20)), (None, "x", "add", day(1))],
        "list string, entry string, action string, at timestamp",
    )
    captures = [(1, "http://www.BAD.example:80/a", day(1)), (2, "http://www.bad.example/", day(2)), (3, "https://bad.example", day(5)), (4, "http://u@bad.example./", day(21)), (5, None, day(3)), (6, "http://bad.example", None)]
    rows = {r.page_id: r for r in judge(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), events).collect()}
    assert {k: r.blocked for k, r in rows.items()} == {1: False, 2: True, 3: False, 4: True, 5: False, 6: False}
    assert [m.list for m in rows[4].matches] == ["adult", "spam"]


def test_vectors_with_negative_ids_are_found(spark):
    rows = [(i, [float(i), 1.0]) for i in range(-5, 6)]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == -5, 3, scale=1.0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [(-5, 1, -4, 21), (-5, 2, -3, 16), (-5, 3, -2, 11)]


def test_vectors_without_components_and_empty_tables(spark):
    schema = "vec_id long, embedding array<double>"
    rows = [(1, []), (2, []), (3, [1.0]), (4, [2.0])]
    found = top_k(spark.createDataFrame(rows, schema), F.col("vec_id") % 2 == 1, 3, scale=1.0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [(1, 1, 2, 0), (3, 1, 4, 2)]
    assert top_k(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, fetched_at timestamp")
    assert judge(pages, spark.createDataFrame([], "list string, entry string, action string, at timestamp")).count() == 0
