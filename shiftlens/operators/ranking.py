"""Distributed row numbering and running sums.

Count windows, rank buckets and exact percentiles all need the position of a
row in a total order, possibly within a group.  A window function with
``partitionBy(group)`` would put a whole group (or, ungrouped, the whole
table) in one task, which fails when one key holds a third of the rows.

Instead the rows are range-partitioned and sorted by (group, order), and written
once to the shared checkpoint folder with their partition and place in it.  A
small table of counts per (partition, group) then gives each block its offset.
A hot group simply spans many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.session import stored


def _sorted_blocks(df: DataFrame, keys: Sequence[str], partitions: int | None) -> DataFrame:
    """``df`` sorted by ``keys`` over range partitions, with its block ``_b`` and row id ``_rid``.

    Row ids rise within a block without gaps.  The result is stored, so every
    reader sees each row in the same place even after executors are lost.  Without
    ``partitions`` adaptive execution joins small neighbouring ranges, so a short table
    is not written as hundreds of files.
    """
    placed = df.repartitionByRange(*([partitions] if partitions else []), *keys).sortWithinPartitions(*keys)
    rows = stored(placed.withColumn("_rid", F.monotonically_increasing_id()), "sorted_rows")
    return rows.withColumn("_b", F.shiftright("_rid", 33))  # the upper bits hold the partition


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    name: str = "seq",
    partitions: int | None = None,
    count_name: str | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group, in ascending order of ``order_cols``.

    ``order_cols`` must form a total order inside a group (include a unique
    key).  A row's number is the count of its group's rows in earlier blocks
    plus its place in its own block, so no group is ever collected into a
    single task.  With ``count_name``, the group's row count is added.  With
    ``earlier`` (group..., _n), a group's numbers go on after its ``_n``.
    """
    tagged = _sorted_blocks(df, [*group_cols, *order_cols], partitions)
    grp = [F.col(c) for c in group_cols]
    blocks = tagged.groupBy("_b", *grp).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_rid").alias("_first"))
    w = Window.partitionBy(*group_cols).orderBy("_b") if group_cols else Window.orderBy("_b")
    # The block table has at most (partitions + groups) rows; without groups it is
    # bounded by the number of partitions and is broadcast explicitly.
    blocks = blocks.withColumn(
        "_before",
        F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if count_name:
        blocks = blocks.withColumn(count_name, F.sum("_cnt").over(Window.partitionBy(*group_cols)).cast("long"))
    blocks = blocks.drop("_cnt")
    if earlier is not None:
        past = earlier.select(*[F.col(c).alias(f"_e_{c}") for c in group_cols], "_n")
        same = [F.col(c).eqNullSafe(F.col(f"_e_{c}")) for c in group_cols] or [F.lit(True)]
        blocks = blocks.join(past, same, "left").drop(*[f"_e_{c}" for c in group_cols])
        blocks = blocks.withColumn("_before", F.col("_before") + F.coalesce("_n", F.lit(0))).drop("_n")
    extra = [count_name] if count_name else []
    if not group_cols:
        joined = tagged.join(F.broadcast(blocks), "_b")
    else:
        b = blocks.select("_b", *[F.col(c).alias(f"_b_{c}") for c in group_cols], "_first", "_before", *extra).withColumnRenamed(
            "_b", "_bb"
        )
        cond = tagged["_b"] == b["_bb"]
        for c in group_cols:
            cond = cond & tagged[c].eqNullSafe(b[f"_b_{c}"])
        joined = tagged.join(b, cond).drop("_bb").drop(*[f"_b_{c}" for c in group_cols])
    return joined.withColumn(name, (F.col("_before") + F.col("_rid") - F.col("_first") + F.lit(1)).cast("long")).drop(
        "_rid", "_b", "_first", "_before"
    )


def running_sums(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` within each group, in ``order_col`` order.

    Also adds ``prev_<order_col>``, the previous row's value of ``order_col``
    within the group (null on the first row).  ``order_col`` must be unique
    within a group.  Rows are range-partitioned on (group, order); each block
    sums on its own and a small table of block totals carries the sums (and the
    last value) across blocks, so a group of any size spans many tasks.
    """
    blk = _sorted_blocks(df, [*group_cols, order_col], partitions).drop("_rid").withColumnRenamed("_b", "_blk")
    w_in = Window.partitionBy("_blk", *group_cols).orderBy(order_col)
    w_rows = w_in.rowsBetween(Window.unboundedPreceding, 0)
    blk = blk.withColumn("_prev_in", F.lag(order_col).over(w_in))
    for c in sum_cols:
        blk = blk.withColumn(f"_run_{c}", F.sum(c).over(w_rows))
    totals = blk.groupBy("_blk", *group_cols).agg(
        F.max(order_col).alias("_bmax"), *[F.sum(c).alias(f"_tot_{c}") for c in sum_cols]
    )
    w_b = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = totals.select(
        "_blk",
        *group_cols,
        F.max("_bmax").over(w_b).alias("_prev_blk"),
        *[F.coalesce(F.sum(f"_tot_{c}").over(w_b), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    if group_cols:
        t = totals.select("_blk", *[F.col(c).alias(f"_t_{c}") for c in group_cols], "_prev_blk", *[f"_off_{c}" for c in sum_cols])
        cond = blk["_blk"] == t["_blk"]
        for c in group_cols:
            cond = cond & blk[c].eqNullSafe(t[f"_t_{c}"])
        out = blk.join(t, cond).drop(t["_blk"]).drop(*[f"_t_{c}" for c in group_cols])
    else:
        out = blk.join(F.broadcast(totals), "_blk")
    out = out.withColumn(f"prev_{order_col}", F.coalesce(F.col("_prev_in"), F.col("_prev_blk")))
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_run_{c}") + F.col(f"_off_{c}"))
    return out.drop("_blk", "_prev_in", "_prev_blk", *[f"_run_{c}" for c in sum_cols], *[f"_off_{c}" for c in sum_cols])


def carry_forward(
    df: DataFrame, order_cols: Sequence[str], value: str, group_cols: Sequence[str], name: str, of: str = "last"
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` up to each row of its group, in ``order_cols`` order.

    This joins two event streams as of each other's times once they are stacked: one
    side sets ``value``, the other leaves it null and finds what held at its time.  Each
    block carries on its own, and a small table of the blocks' values carries across
    them, so a group with most of the rows spans many tasks.  ``of`` can also be "min"
    or "max": the least or greatest value so far.
    """
    choose = {"last": lambda c: F.last(c, ignorenulls=True), "min": F.min, "max": F.max}[of]

    blocks = _sorted_blocks(df, [*group_cols, *order_cols], None)
    here = Window.partitionBy("_b", *group_cols).orderBy("_rid").rowsBetween(Window.unboundedPreceding, 0)
    end = F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_rid"))) if of == "last" else choose(value)
    ends = blocks.groupBy("_b", *group_cols).agg(end.alias("_end"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(F.col("_b").alias("_eb"), *[F.col(c).alias(f"_e_{c}") for c in group_cols], choose("_end").over(before).alias("_before"))
    same = [F.col("_b") == F.col("_eb"), *[F.col(c).eqNullSafe(F.col(f"_e_{c}")) for c in group_cols]]
    out = blocks.withColumn("_in", choose(value).over(here)).join(ends, same)
    now = {"last": F.coalesce, "min": F.least, "max": F.greatest}[of]("_in", "_before")
    return out.withColumn(name, now).drop("_rid", "_b", "_eb", "_in", "_before", *[f"_e_{c}" for c in group_cols])
