"""What each filter of a chain removes, in every order of the chain.

A document's failures form a set of filters.  Applied filters form a set too: the
subsets of the chain are the states of a lattice, and applying one more filter is an
edge.  What an edge removes depends on the state alone, not on the order that led to
it.  So documents are counted once per set of failures, and each edge is worked out
once.  Two path counts, orders that reach an edge's state and orders that go on from
its end, tell how many orders use the edge; weighted with them, removals add up to
Shapley values.  The steps of one order are read off the same edges.

Null texts count as empty.  A null part becomes the empty text.  A text is a copy if the
same text stands under a smaller id anywhere in the table; rows without an id are
neither copies nor originals.  Repeated rows are counted each.  Of repeated labels, any
that is set counts.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.llm.text import read_documents
from shiftlens.session import cut_lineage

SPACES = r"[\x20\x09-\x0D]+"
#: Orders grow as the factorial of the filters, and so do the rows that are returned.
MOST_FILTERS = 7


class Edge(NamedTuple):
    """Apply filter ``added`` to a chain that has applied the set ``state``."""

    state: int
    added: int
    paths: int


def lattice_edges(n: int) -> list[Edge]:
    """All edges between subsets of ``n`` filters, with the number of orders that use each."""
    full = (1 << n) - 1
    forward, backward = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        forward[state] = sum(forward[state ^ (1 << f)] for f in range(n) if state >> f & 1)
    for state in range(full - 1, -1, -1):
        backward[state] = sum(backward[state | (1 << f)] for f in range(n) if not state >> f & 1)
    return [
        Edge(state, f, forward[state] * backward[state | (1 << f)])
        for state in range(full + 1)
        for f in range(n)
        if not state >> f & 1
    ]


def order_steps(names: Sequence[str]) -> list[tuple[str, int, int, int]]:
    """(order, step, state before it, filter) for every step of every order."""
    steps = []
    for order in permutations(range(len(names))):
        state, label = 0, "".join(names[f] for f in order)
        for k, f in enumerate(order, 1):
            steps.append((label, k, state, f))
            state |= 1 << f
    return steps


def audit_failures(failures: DataFrame, names: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """Audit rows ``part, failed, n, <marks>``: counts by set of failed filters (bit f: ``names[f]``).

    Returns per part, order and step: kept, removed, redundant (failing, but removed
    earlier), unique_fails (failing this filter alone), ``<mark>_lost`` for each mark, and
    shapley (removals summed over all orders).
    """
    if len(names) > MOST_FILTERS:
        raise ValueError(f"{len(names)} filters have too many orders; {MOST_FILTERS} at most")
    n = len(names)
    spark = failures.sparkSession
    counts = failures.groupBy("part", "failed").agg(F.sum("n").alias("n"), *[F.sum(m).alias(m) for m in marks])
    edges = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in e._asdict().items()]) for e in lattice_edges(n)])
    bit = F.expr("shiftleft(1, added)")
    fails = F.col("failed").bitwiseAND(bit) != 0
    earlier = F.col("failed").bitwiseAND(F.col("state")) != 0

    def amount(test: Column, of: str = "n") -> Column:
        return F.sum(F.when(test, F.col(of)).otherwise(0))

    on_edges = counts.select("*", F.inline(edges)).groupBy("part", "state", "added", "paths").agg(
        amount(~fails & ~earlier).alias("kept"),
        amount(fails & ~earlier).alias("removed"),
        amount(fails & earlier).alias("redundant"),
        amount(F.col("failed") == bit).alias("unique_fails"),
        *[amount(fails & ~earlier, m).alias(f"{m}_lost") for m in marks],
    )
    shapley = F.sum(F.col("paths") * F.col("removed")).over(Window.partitionBy("part", "added"))
    steps = spark.createDataFrame(order_steps(names), "filter_order string, step int, state int, added int")
    figures = ["kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks], "shapley"]
    # the steps are bounded by the number of filters
    joined = on_edges.withColumn("shapley", shapley).join(F.broadcast(steps), ["state", "added"])
    return joined.select("part", "filter_order", "step", *[F.col(c).cast("long").alias(c) for c in figures])


def text_failures(text: Column) -> list[Column]:
    """The four tests on a text alone: too short, repetitive, shouting, with symbols."""
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [n < 50, 100 * distinct < 65 * n, 100 * capitals > 5 * F.length(text), text.rlike(r"[#$%&*|]")]


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part and failed filters: A to D by text, E for copies; with label counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    failed = sum((F.when(test, 1 << f).otherwise(0) for f, test in enumerate(text_failures(F.col("_text")))), F.lit(0))
    rows = cut_lineage(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source"), F.lit("")).alias("part"), text.alias("_text"))
        .select("doc_id", "part", failed.alias("_failed"), F.sha2("_text", 256).alias("_same"))
    )
    # A text's first row has the smallest id: it is found by id and text, so copies spread over tasks
    firsts = rows.where("doc_id IS NOT NULL").groupBy("_same").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    copy = F.when(F.col("doc_id").isNotNull() & F.col("_first").isNull(), 16).otherwise(0)
    judged = rows.join(firsts, ["doc_id", "_same"], "left").join(marks, "doc_id", "left")
    return judged.groupBy("part", (F.col("_failed") + copy).alias("failed")).agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("good", "toxic")]
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit five filters over ``documents``, by source and in all 120 orders."""
    failures = document_failures(read_documents(spark, data_dir), read_documents(spark, data_dir, "labels"))
    return audit_failures(failures, "ABCDE", ["good", "toxic"])
