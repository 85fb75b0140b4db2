"""Filter audit, shared lines and source divergence against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from tickwise.llm import filter_audit, line_dedup, source_audit
from tickwise.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, lang string, source string, `row` int, digest int, lines int"
LABELS = "doc_id long, quality int, toxic int"
SPACE = " \t\n\v\f\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows() -> list:
    """(doc_id, text, lang, source) with null, empty and long texts, copies, shared lines and a repeated row."""
    pick = random.Random(8)
    words = ["ada", "Bo", "cyan", "DELTA", "ünder", "mot", "CAFÉ", "x1", "dont|", "漢字", "zu", "end$"]
    shared = ["A line that many share", "  a LINE that many share\t", "short one", "ÄÖÜäöüßéè", "ÄÖÜäöüßéèê", "x" * 50]
    make = lambda n: "\n".join(" ".join(pick.choices(words, k=pick.randrange(1, 9))) for _ in range(n))
    out = []
    for i in range(60):
        lines = [*make(pick.randrange(60)).split("\n"), *pick.sample(shared, 3)]
        pick.shuffle(lines)
        out.append((i, "\n".join(lines), pick.choice(["aa", "bb", None]), pick.choice(["s", "t", "u", None])))
    copies = [(100 + i, out[7][1], "aa", "s") for i in range(30)]
    odd = [(200, None, "aa", "s"), (201, "", None, "t"), (202, "\n", "cc", "s"), (203, " ", "cc", "v"), (204, make(3000), "bb", "u")]
    return [*out, *copies, *odd, out[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA).repartition(4)


def test_filter_audit_equals_removal_in_every_order(spark, rows, docs):
    labels = [(i, i % 2, int(i % 7 == 0)) for i in range(0, 130, 3)] + [(3, None, 1), (None, 1, 1)]
    found = filter_audit.audit(filter_audit.mask_counts(docs, spark.createDataFrame(labels, LABELS))).collect()
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    parts = defaultdict(list)
    for i, text, lang, _ in rows:
        text = text or ""
        words = [w for w in re.split(f"[{SPACE}]+", text) if w]
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < i,
        }
        parts[lang or ""].append(({f for f, x in fails.items() if x}, i in good, i in toxic))
    want, total = {}, Counter()
    for part, own in parts.items():
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                failing = sum(f in r[0] for r in own)
                left = [r for r in left if f not in r[0]]
                total[part, f] += len(gone)
                want[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), sum(r[0] == {f} for r in own), sum(r[1] for r in gone), sum(r[2] for r in gone))
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in found} == want and len(found) == len(want)
    assert all(r.shapley == total[r.part, r.filter_order[r.step - 1]] for r in found)


@pytest.mark.parametrize("keys", [line_dedup.FILTER_KEYS, 1500])
def test_shared_lines_stay_in_the_first_document_only(monkeypatch, rows, docs, keys):
    monkeypatch.setattr(line_dedup, "FILTER_KEYS", keys)  # the smaller one takes several filter pairs
    key = lambda line: lower(line.strip(SPACE)) if len(line.strip(SPACE)) >= 10 else None
    holder = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holder[key(line)] = min(i, holder.get(key(line), i))
    found = line_dedup.drop_repeated_lines(docs).collect()
    assert len(found) == len(rows) and found[0]["row"] == 1 and found[0].digest == 2
    text_of = {i: (text or "").split("\n") for i, text, *_ in rows}
    for r in found:
        kept = [x for x in text_of[r.doc_id] if key(x) is None or holder[key(x)] == r.doc_id]
        assert (r.lines.text, r.lines.n_lines, r.lines.n_dropped) == ("\n".join(kept), len(text_of[r.doc_id]), len(text_of[r.doc_id]) - len(kept))


def test_documents_without_a_key_lose_lines_to_those_with_one(spark):
    rows = [(None, "shared by all\nshared by two"), (None, "shared by two"), (5, "shared by all")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.lines.text) for r in found) == [(0, "shared by two"), (0, "shared by two"), (5, "shared by all")]


def test_second_filter_holds_every_repeated_line(spark):
    digest = lambda i: line_dedup.line_digest(f"line number {i}".encode())
    lines = spark.createDataFrame([(b"".join(digest(i) for i in range(a, a + 600)),) for a in range(0, 3000, 500)], "digests binary").repartition(3)
    bits = 1 << 15
    plane = np.unpackbits(line_dedup.second_filter(lines, bits))
    held = lambda i: plane[line_dedup.places(np.frombuffer(digest(i), "<u8").reshape(1, 2), bits)].all()
    assert all(held(i) for a in range(500, 3000, 500) for i in range(a, a + 100))
    assert sum(held(i) for i in range(100, 500)) < 40


def test_perfect_hash_gives_every_word_its_own_slot():
    words = np.array([f"w{i}" for i in range(5000)], object)
    sizes, taken, ordered = PerfectHash.tables(words)
    table = PerfectHash(sizes, taken, pa.array(ordered, pa.string()))
    assert sorted(table.find(words)) == list(range(5000))
    assert (table.find(np.array([f"v{i}" for i in range(5000)], object)) == -1).all()


@pytest.mark.parametrize("small", [False, True])
def test_divergence_equals_exact_fractions(monkeypatch, rows, docs, small):
    if small:  # several shards, several passes over the texts, and room for few groups at once
        for name, value in {"SHARD": 3, "SENT": 2, "SLOTS": 8}.items():
            monkeypatch.setattr(source_audit, name, value)
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))) for _, text, lang, source in rows]
    held = defaultdict(Counter)
    for lang, _, words in texts:
        held[lang].update(set(words))
    kept = {lang: [w for w, n in c.items() if n >= 10] for lang, c in held.items()}
    counts = defaultdict(Counter)
    for lang, source, words in texts:
        for group in ((lang, source), (lang, None)):
            counts[group].update(w for w in words if w in kept[lang])
    share = {g: {w: 1 + 10**9 * (c[w] + 2) // (sum(c.values()) + 2 * len(kept[g[0]])) for w in kept[g[0]]} for g, c in counts.items()}
    differ = lambda p, q: (p - q) ** 2 // (p + q)
    want = []
    for lang, source in (g for g in counts if g[1] is not None):
        own, whole = share[lang, source], share[lang, None]
        pairs = [(-sum(differ(own[w], share[lang, o][w]) for w in own), o) for m, o in counts if m == lang and o not in (None, source)]
        terms = [(-differ(p, whole[w]), w) for w, p in own.items() if counts[lang, source][w] and p > whole[w]]
        for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:10])):
            want += [(lang, source, part, item, -v, rank) for rank, (v, item) in enumerate(sorted(found, key=lambda x: (x[0], x[1].encode())), 1)]
    assert sorted(map(tuple, source_audit.divergence(docs).collect())) == sorted(want)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert filter_audit.audit(filter_audit.mask_counts(empty, spark.createDataFrame([], LABELS))).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert source_audit.divergence(empty).count() == 0
