"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.session import cut_lineage


#: Tables of up to so many narrow rows (about 16 MB) are broadcast; larger ones are joined by shuffling.
SMALL_ROWS = 1_000_000


def joinable(df: DataFrame, rows: int) -> DataFrame:
    """``df`` of about ``rows`` narrow rows, as the side of a join that suits its size."""
    return F.broadcast(df) if rows <= SMALL_ROWS else df


def compact(df: DataFrame, rows: int) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, in no more parts than ``rows`` rows need."""
    return cut_lineage(df.coalesce(1 + rows // 100_000))


def _star(edges: DataFrame, keep: Column, rows: int) -> DataFrame:
    """Tie each node's neighbours to the least node among them and itself.

    ``edges`` holds (u, v) in the directions to look at; ``keep`` says which
    neighbours v move.  The least node comes from a map-side aggregate, so a node
    with very many neighbours never stands in one group.
    """
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")).coalesce(1 + rows // 100_000)
    moved = edges.join(joinable(least, rows), "u").where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select("u", F.col("m").alias("v"))
    return moved.union(own).where("u != v")


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node in ``edges`` (a, b); the component is its least node.

    Alternates two steps that shorten paths until every node points at the least
    node it can reach, which takes a number of turns that grows with the
    logarithm of the longest path.  Each turn is written to the shared checkpoint
    folder.  Self loops, repeated edges and either direction are accepted.
    """
    rows = 2 * edges.count()
    tree = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    before = None
    while True:
        both = tree.union(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both, F.col("v") > F.col("u"), rows)
        tree = compact(_star(large, F.lit(True), rows).distinct(), rows)
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    ids = tree.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return ids.union(tree.select("v", "v").distinct())
