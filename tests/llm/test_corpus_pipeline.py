"""Every decision of the corpus pipeline meets its own row."""

from __future__ import annotations

import random
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline


def _prose(rng, n):
    """Made-up words."""
    return " ".join("".join(rng.choices(["ta", "re", "mo", "shi", "lu", "en"], k=3)) for _ in range(n))


def test_rows_without_an_id_or_with_the_same_one(spark, tmp_path):
    rng = random.Random(1)
    item, clean, a, b = (_prose(rng, 60) for _ in range(4))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"x {item} y"), (None, clean), (7, a), (7, b), (7, b)], "doc_id long, text string")
    left = corpus_pipeline.drop_leaked_benchmarks(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(r["text"] for r in left.collect()) == sorted([clean, a, b, b])
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert sorted(r["text"] for r in one.collect()) == sorted([f"x {item} y", clean, a, b])


def test_kept_rows_that_share_a_bit_with_dropped_ones_stay(spark, monkeypatch):
    docs = spark.range(3000).selectExpr("id as _row", "cast(id as string) as text")
    dropped = docs.where("_row % 3 = 0").selectExpr("_row as doc_id")
    for words in (1, 16, 1 << 20):  # the fewer words, the more rows share a bit
        monkeypatch.setattr(corpus_pipeline, "WORDS", words)
        left = corpus_pipeline._without(docs, dropped.union(dropped))
        assert left.columns == docs.columns
        assert sorted(int(r["text"]) for r in left.collect()) == [k for k in range(3000) if k % 3]
    assert corpus_pipeline._without(docs, dropped.where("false")).count() == 3000
