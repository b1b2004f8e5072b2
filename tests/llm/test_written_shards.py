"""Shards of whole documents."""

from __future__ import annotations

from shiftlens.llm import shard_table


def test_written_shards_hold_the_documents(spark, tmp_path):
    rows = [(k, f"text {k}") for k in range(200)] + [(None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    placed = shard_table.place_rows(docs, ["doc_id"])
    assert placed.columns == ["doc_id", "text", "slot", "shard"]
    shard_table.write_shards(placed, f"{tmp_path}/shards", 4)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted((r["text"], r["doc_id"]) for r in back.collect()) == sorted((t, k) for k, t in rows)
    assert back.select("shard").distinct().count() > 1
