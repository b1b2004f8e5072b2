"""Feature files as CSV: a header row, no index column, types inferred on read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_write(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header (null as empty, NaN as NaN)."""
    df.write.mode("overwrite").options(header="true", **KEEP_SPACES).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: str | None = None, text: Sequence[str] = ()) -> DataFrame:
    """Read CSV with a header; types are inferred unless a schema is given.

    Columns named in ``text`` stay text even if all their values look like numbers.
    """
    options = {"header": "true", **KEEP_SPACES}
    if schema is None:
        found = spark.read.options(inferSchema="true", **options).csv(path).schema
        schema = StructType([StructField(f.name, StringType() if f.name in text else f.dataType) for f in found])
    return spark.read.options(**options).schema(schema).csv(path)
