"""Piece encoding of very long words and runs of blanks, where very many cuts cost the same."""

import os
import time

import numpy as np
import pytest

from shiftlens.llm import piece_encoder


@pytest.fixture(scope="module")
def lattice():
    return piece_encoder.PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_equal_letters_end_in_seconds(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["x" * 50_000, " " * 3001 + "a", "ab" * 150, "ta" * 400, "xy " * 2000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    piece_encoder.encode_texts(df.limit(1), file).count()
    begun = time.monotonic()
    rows = piece_encoder.encode_texts(df, file).collect()
    assert time.monotonic() - begun < 30
    assert all(r.exact and len(r.alternatives) == 3 for r in rows)


def test_long_and_short_units_are_cut_alike(lattice):
    for text in (b" hello", b"   tables", b" " * 40, b" xxxxxxxxxxxx", " 漢字é".encode()):
        words = piece_encoder._Words(lattice, np.frombuffer(text, np.uint8), np.array([len(text)]))
        alone = lattice.best_paths(text, lattice.forward(text), 5)
        assert words.total[0] == pytest.approx(alone[0][0])
        assert words.gap[0] == (pytest.approx(alone[0][0] - alone[1][0], abs=1e-9) if len(alone) > 1 else np.inf)
        assert [s for s, _ in words.paths(0, 5)] == pytest.approx([s for s, _ in alone])


def test_n_best_paths_with_ties_equal_a_plain_search(lattice):
    for text in (b" xxxxxxx", b" oooo", b"      a", b" banana"):
        tops = [[0.0]] + [[] for _ in text]  # the best scores with which each place is reached
        for b in range(1, len(text) + 1):
            tops[b] = sorted((s + score for a, _, score in lattice.into(text, b) for s in tops[a]), reverse=True)[:6]
        found = lattice.best_paths(text, lattice.forward(text), 6)
        assert [s for s, _ in found] == pytest.approx(tops[-1])
        assert len({tuple(p) for _, p in found}) == len(found)
