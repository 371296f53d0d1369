"""Text column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word and punctuation tokens: a maximal run of letters (any script), digits and underscore, or any
# other single character that is not white space (space, tab, newline, carriage return, form feed).
TOKEN_PATTERN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_ \t\n\r\f]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(c: str | Column, lower: bool = True, pattern: str = TOKEN_PATTERN) -> Column:
    """Split text into word and punctuation tokens; null text gives null, blank text an empty array."""
    c = _col(c)
    # Letter by letter: a whole word would turn its last sigma into another letter, and a dotted I into two.
    source = F.lower(F.translate(c, "Σİ", "σi")) if lower else c
    return F.regexp_extract_all(source, F.lit(pattern), 0)


def first_tokens(tokens: str | Column, n: int) -> Column:
    """The first ``n`` tokens of an array (all of them when it is shorter)."""
    return F.slice(_col(tokens), 1, n)


def pad_right(ids: str | Column, length: int, pad: int = 0) -> Column:
    """Right-pad an integer array with ``pad`` to exactly ``length`` values (truncating longer ones)."""
    ids = F.slice(_col(ids), 1, length)
    missing = F.greatest(F.lit(length) - F.size(ids), F.lit(0))
    return F.concat(ids, F.array_repeat(F.lit(pad).cast("int"), missing))
