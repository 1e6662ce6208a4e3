"""Terms of a text: runs of letters (any non-ASCII character counts as one) and, where wanted, digits.

Only the letters A to Z are put in lower case, so that a term is the same on every platform.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other characters as they are."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def words(text: Column) -> Column:
    """The text's runs of letters, in lower case; the array can begin or end with an empty string."""
    return F.split(lower_ascii(text), r"[\x00-\x60\x7B-\x7F]+")


_KEPT = (ascii_lowercase + digits).encode()
_TO_TERMS = bytes(b if b in _KEPT or b > 127 else b + 32 if chr(b) in ascii_uppercase else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The runs of letters and digits of a UTF-8 text, in lower case, with repeats."""
    return (text or b"").translate(_TO_TERMS).split()
