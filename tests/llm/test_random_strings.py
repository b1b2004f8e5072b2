"""Random-looking strings are found by their likelihood ratio alone, and agree with a plain version."""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pytest

from shiftlens.llm import secret_scan

RUN = re.compile(r"[A-Za-z0-9+/_=-]+", re.ASCII)


@pytest.fixture(scope="module")
def ordinary(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").selectExpr("doc_id + 100 as doc_id", "text")


@pytest.fixture(scope="module")
def ratios(ordinary):
    return secret_scan.train_ratios(ordinary)


def _plain(text: str, ratios: np.ndarray) -> list[tuple[str, int, int]]:
    """Every string in turn, pair by pair."""
    known = secret_scan.known_secrets(text)
    found = [(secret_scan.KINDS[s.kind], s.start, s.end) for s in known]
    for m in RUN.finditer(text):
        codes = [secret_scan._SYMBOLS.index(c.encode()) for c in m[0]]
        pairs = list(zip(codes, codes[1:]))
        ratio = min(sum(ratios[p] for p in pairs), sum(ratios[p] for p in set(pairs)))
        if ratio >= secret_scan.LEAST_RATIO and not any(s.start < m.end() and m.start() < s.end for s in known):
            found.append(("random", m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_equals_a_plain_version(spark, ordinary, ratios):
    # keys and passwords are made up for the test
    rng = random.Random(8)
    key = lambda n, letters: "".join(rng.choices(letters, k=n))
    some = [
        f"é漢 {key(24, string.ascii_letters)} ü {key(14, string.ascii_letters + string.digits)}, password: {key(20, string.ascii_letters)}",
        f"{key(30, string.ascii_lowercase)}\n" * 3 + "the and of " * 5000 + key(40, "0123456789abcdef"),
        "-" * 400 + " " + "=-" * 90 + " of_the_and_other " + "the" * 500,
        None,
        "",
        "x",
    ]
    some += [" ".join(key(rng.randint(1, 30), string.ascii_letters + " é-/") for _ in range(20)) for _ in range(40)]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(some)], "doc_id long, text string, secrets string")
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    found = secret_scan.only_texts(docs).mapInArrow(
        lambda batches: secret_scan._scan(batches, shared.value), "doc_id long, secrets array<struct<kind:string,start:long,end:long>>"
    )
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in found.collect()}
    assert got == {k: _plain(t or "", ratios) for k, t in enumerate(some)}
    assert [s[0] for s in got[0]][0] == "random"  # letters only
    assert got[2] == []


def test_keys_without_digits_are_masked_and_words_stay(spark, ordinary):
    # a made-up key
    text = "my key is qZxKvBwTjQmXhGpRfWzD and stays"
    docs = ordinary.union(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    masked = secret_scan.mask_secrets(docs)
    assert {r["doc_id"]: r["text"] for r in masked.where("doc_id < 3").collect()} == {1: "my key is [secret] and stays", 2: None}
    changed = masked.join(ordinary.withColumnRenamed("text", "before"), "doc_id").where("text != before")
    assert changed.where("not before rlike 'token = '").count() == 0
