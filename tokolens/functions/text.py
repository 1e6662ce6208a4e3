"""Comparable forms of the free text that shop pages show."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squeezed(text: Column | str) -> Column:
    """Text with white space runs made one space, ends trimmed, in lower case."""
    col = F.col(text) if isinstance(text, str) else text
    return F.lower(F.trim(F.regexp_replace(col, r"(?U)\s+", " ")))
