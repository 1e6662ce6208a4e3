"""Statistics used by the screens, written as Spark expressions and aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """Floating division that gives NULL on a zero divisor instead of failing."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def moment_variance(x: Column) -> Column:
    """Aggregate population variance as mean of squares minus squared mean (NULLs skipped)."""
    return F.avg(x * x) - F.avg(x) * F.avg(x)


def flag(cond: Column) -> Column:
    """Boolean that is true only when ``cond`` is true; a NULL condition gives false."""
    return F.when(cond, F.lit(True)).otherwise(F.lit(False))


def pass_fail_score(failed: Column) -> Column:
    """Score of a screen: +1 when the flag is not false (fail), -1 when it is false (pass)."""
    return F.when(failed.eqNullSafe(F.lit(False)), F.lit(-1)).otherwise(F.lit(1)).cast("bigint")
