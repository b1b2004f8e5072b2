"""The audit of filter orders against applying the filters one after another."""

import random
import re
from itertools import permutations
from math import factorial

import pytest

from shiftlens.llm import filter_audit as fa


def test_paths_over_the_lattice():
    for n in range(1, 6):
        edges = fa.lattice_edges(n)
        assert len(edges) == n * 2 ** (n - 1)
        for e in edges:
            before = e.state.bit_count()
            assert e.paths == factorial(before) * factorial(n - 1 - before)


def _failures(text, doc_id, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and first.get(text, doc_id) < doc_id,
    }
    return {f for f, hit in tests.items() if hit}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for i in range(160):
        text = " ".join(rng.sample(words, rng.randint(30, 90)))
        if i % 3 == 0:
            text += " w1" * 60
        if i % 4 == 0:
            text = text.upper()
        if i % 5 == 0:
            text += " #1 | é"
        rows.append((i, text, f"s{i % 2}" if i % 7 else None))
    rows += [(200 + k, rows[k % 9][1], "s0") for k in range(60)]  # copies, some under another source
    rows += [(300, None, "s1"), (301, "", "s1"), (None, "", "s1"), (None, rows[0][1], None), (5, rows[5][1], "s1")]
    labels = [(i, int(i % 2 == 0), int(i % 6 == 0)) for i in range(0, 240, 2)] + [(4, None, 1), (999, 1, 1)]
    return rows, labels


def test_audit_equals_applying_every_order(spark, corpus):
    rows, labels = corpus
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    docs = [(part or "", _failures(text or "", i, first), i in good, i in toxic) for i, text, part in rows]
    want, totals = {}, {}
    for order in permutations("ABCDE"):
        for part in {d[0] for d in docs}:
            every = left = [d for d in docs if d[0] == part]
            for k, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                failing = sum(f in d[1] for d in every)
                alone = sum(d[1] == {f} for d in every)
                want[part, "".join(order), k] = [len(left), len(gone), failing - len(gone), alone, sum(d[2] for d in gone), sum(d[3] for d in gone)]
                totals[part, f] = totals.get((part, f), 0) + len(gone)
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, part string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = fa.audit_failures(fa.document_failures(df, marks), "ABCDE", ["good", "toxic"]).collect()
    assert len(got) == len(want)
    for r in got:
        expected = want[r.part, r.filter_order, r.step] + [totals[r.part, r.filter_order[r.step - 1]]]
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] == expected


def test_empty_table_and_long_chains(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert fa.audit_failures(fa.document_failures(df, marks), "ABCDE", ["good", "toxic"]).count() == 0
    with pytest.raises(ValueError):
        fa.audit_failures(df, "ABCDEFGH")
