"""Preparing feature tables: aligning, selecting, profiling missing cells, altering.

The altering operators (shift, replace, noise) make drifted copies of a real
table to test that a monitor notices the change.  Their random draws depend
only on (row key, seed), so reruns and repartitioning give identical tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shiftlens.functions import draws
from shiftlens.functions.status import missing


def common_columns(base: DataFrame, cur: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names present in both tables, exact and case-sensitive, in baseline order."""
    cur_names = set(cur.columns)
    return [c for c in base.columns if c in cur_names and c not in set(exclude)]


def align_columns(base: DataFrame, cur: DataFrame, exclude: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    cols = common_columns(base, cur, exclude)
    return base.select(*cols), cur.select(*cols)


def column_types(base: DataFrame, cur: DataFrame) -> list[tuple[str, int, str, str]]:
    """(column, 1-based position in base, base SQL type, current SQL type) of shared columns."""
    ctypes = {f.name: f.dataType.simpleString() for f in cur.schema.fields}
    out = []
    for i, f in enumerate(base.schema.fields, start=1):
        if f.name in ctypes:
            out.append((f.name, i, f.dataType.simpleString(), ctypes[f.name]))
    return out


def feature_columns(df: DataFrame, prefix: str = "feature") -> list[str]:
    return [c for c in df.columns if c.startswith(prefix)]


def shared_features(base: DataFrame, cur: DataFrame, prefix: str = "feature") -> list[str]:
    return [c for c in common_columns(base, cur) if c.startswith(prefix)]


def select_features(df: DataFrame, prefix: str = "feature", label: str | None = "target", keep: Sequence[str] = ()) -> DataFrame:
    cols = [*keep, *feature_columns(df, prefix)]
    if label:
        cols.append(label)
    return df.select(*cols)


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def missing_cell(df: DataFrame, name: str):
    return missing(F.col(name), _is_floating(df, name))


def missing_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and missing cells per column, plus a '*' row with the table's total.

    One aggregate pass over the table; a cell is missing when null, or NaN in a
    floating column.
    """
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(missing_cell(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)
    ]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("n_missing")) for i, c in enumerate(df.columns)]
    total = sum((F.col(f"_m{i}") for i in range(len(df.columns))), F.lit(0))
    entries.append(F.struct(F.lit("*").alias("column"), total.alias("n_missing")))
    return one.select(F.lit(table_name).alias("table_name"), F.col("_n").alias("n_rows"), F.inline(F.array(*entries))).select(
        "table_name", "column", F.col("n_rows").cast("long"), F.col("n_missing").cast("long")
    )


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no missing cell (null, or NaN in a floating column)."""
    cols = list(cols or df.columns)
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~missing_cell(df, c)
    return df.where(cond)


def require_finite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose listed columns are all present and finite."""
    cond = F.lit(True)
    for c in cols:
        v = F.col(c)
        cond = cond & v.isNotNull()
        if _is_floating(df, c):
            cond = cond & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return df.where(cond)


def inject_shift(df: DataFrame, offsets: Mapping[str, float]) -> DataFrame:
    """Add a constant to each named column; null and NaN stay as they are."""
    return df.withColumns({c: (F.col(c) + F.lit(float(v))).cast(df.schema[c].dataType) for c, v in offsets.items()})


def inject_replace(
    df: DataFrame,
    column: str,
    dist: str = "uniform",
    key: Sequence[str] = ("row_id",),
    seed: int = 42,
    low: float = 1000.0,
    high: float = 2000.0,
    mean: float = 1000.0,
    sd: float = 10.0,
) -> DataFrame:
    """Replace a column with draws keyed by (key, seed): uniform [low, high) or normal (mean, sd)."""
    if dist == "uniform":
        v = draws.uniform(list(key), seed, low, high, stream=f"replace:{column}")
    elif dist == "normal":
        v = draws.normal(list(key), seed, mean, sd, stream=f"replace:{column}")
    else:
        raise ValueError(f"unknown distribution: {dist}")
    return df.withColumn(column, v.cast(df.schema[column].dataType))


def inject_noise(
    df: DataFrame,
    cols: Sequence[str],
    mean: float = 0.5,
    sd: float = 0.5,
    key: Sequence[str] = ("row_id",),
    seed: int = 42,
) -> DataFrame:
    """Add an independent normal draw, keyed by (key, column, seed), to every cell."""
    return df.withColumns(
        {c: F.col(c) + draws.normal(list(key), seed, mean, sd, stream=f"noise:{c}") for c in cols}
    )
