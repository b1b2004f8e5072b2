"""Encoding long runs of text takes little memory in a worker."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from shiftlens.llm.piece_encoder import PieceLattice, _encode


def test_memory_does_not_follow_the_size_of_a_batch():
    # made up for the test: words of random letters
    rng = np.random.default_rng(1)
    words = np.array(["".join(w) for w in rng.choice(list("etaoinshr"), (3_000, 5))])
    texts = [" ".join(rng.choice(words, 1_000)) for _ in range(700)]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    lattice = PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tracemalloc.start()
    rows = sum(part.num_rows for part in _encode([batch], lattice, 1))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 100e6
