"""Drift status bands.

A PSI below ``low`` is "No Drift" (code 0), below ``high`` "Possible Drift"
(code 1), otherwise "Likely Drift" (code 2).  Bands use ``<``, so exactly 0.1
is Possible Drift and exactly 0.25 Likely Drift.  A null or NaN PSI has no
status and code -1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status labels, lowest band first, and their codes.
NO_DRIFT = "No Drift"
POSSIBLE_DRIFT = "Possible Drift"
LIKELY_DRIFT = "Likely Drift"
LOW = 0.1
HIGH = 0.25


def _known(psi: Column) -> Column:
    return psi.isNotNull() & ~F.isnan(psi)


def drift_status(psi: Column | str, low: float = LOW, high: float = HIGH) -> Column:
    psi = F.col(psi) if isinstance(psi, str) else psi
    return (
        F.when(~_known(psi), F.lit(None).cast("string"))
        .when(psi < F.lit(low), F.lit(NO_DRIFT))
        .when(psi < F.lit(high), F.lit(POSSIBLE_DRIFT))
        .otherwise(F.lit(LIKELY_DRIFT))
    )


def status_code(psi: Column | str, low: float = LOW, high: float = HIGH) -> Column:
    psi = F.col(psi) if isinstance(psi, str) else psi
    return (
        F.when(~_known(psi), F.lit(-1))
        .when(psi < F.lit(low), F.lit(0))
        .when(psi < F.lit(high), F.lit(1))
        .otherwise(F.lit(2))
        .cast("int")
    )


def finite(c: Column | str) -> Column:
    """True for a value that is not null, not NaN and not infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def missing(c: Column | str, floating: bool = True) -> Column:
    """True for null, or NaN in a floating column."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()
