"""Near duplicates among documents that all share passages."""

from __future__ import annotations

import random
from functools import partial

import numpy as np
from pyspark.sql import functions as F

from shiftlens.llm import near_duplicates


def test_partners_are_found_among_documents_of_common_passages(spark):
    """All documents overlap by about 0.64; each has one partner, at 0.81, with an id far from its own."""
    rng = random.Random(5)
    common, texts = [f"w{k}" for k in range(300)], []
    for _ in range(1500):
        words = rng.sample(common, 234)
        others = rng.sample(sorted(set(common) - set(words)), 24)
        texts += [" ".join(words), " ".join(words[24:] + others)]
    ids = rng.sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs, words=1).collect()}
    found = sum(got[a] == got[b] for a, b in zip(ids[::2], ids[1::2]))
    assert found >= 0.99 * len(texts) / 2


def test_forests_link_what_all_pairs_link():
    """Whatever subset of the chosen pairs is refuted: if the last forest holds, nothing is missed."""
    rng = np.random.default_rng(6)
    for _ in range(60):
        n, most = int(rng.integers(2, 40)), int(rng.integers(1, 4))
        near = np.triu(rng.random((n, n)) < rng.random(), 1)
        groups = rng.integers(0, n, n)
        pairs = [(a, int(b), k) for a, found, k in near_duplicates._forests(lambda r: np.flatnonzero(near[r]), groups, most) for b in found]
        assert len(pairs) <= most * (n - 1) and len({(a, b) for a, b, _ in pairs}) == len(pairs)
        refuted = {(a, b) for a, b, k in pairs if k < most and rng.random() < 0.5}

        def labels(edges):
            at = groups.copy()
            for a, b in edges:
                at[at == at[a]] = at[b]
            return at

        got = labels([(a, b) for a, b, _ in pairs if (a, b) not in refuted])
        want = labels([(a, b) for a, b in np.argwhere(near) if (a, b) not in refuted])
        assert ((got[:, None] == got) == (want[:, None] == want)).all()


def test_region_of_near_copies_gives_few_pairs(spark):
    """600 copies with one word changed each, all in groups of their own, need a few pairs a row, not 180,000."""
    words = [f"w{k}" for k in range(120)]
    texts = [" ".join([*words[: k % 120], f"x{k}", *words[k % 120 + 1 :]]) for k in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    signed = docs.mapInArrow(
        partial(near_duplicates._signatures, words=1),
        "doc_id long, n_shingles long, mark1 long, mark2 long, keys array<long>, sketch array<long>",
    ).withColumn("component", F.col("doc_id"))
    assert 599 <= near_duplicates.crowded_pairs(signed, 80).count() <= 32 * near_duplicates.FORESTS * 600
    groups = near_duplicates.near_duplicate_groups(docs, words=1)
    assert groups.where("component_id != 0").count() == 0
