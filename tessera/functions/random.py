"""Seeded draws that depend only on their key, never on partitioning or task order.

``draw(seed, id, step, tag)`` is the first eight hex digits of ``md5('seed:id:step:tag')`` read as
an unsigned 32-bit integer. The same value is produced on the JVM (``draw``) and in Python
(``draw_py``), so a vectorised Python helper and a SQL expression agree draw for draw.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_RANGE = 1 << 32


def draw(seed: int | Column, key: str | Column, step: int | Column = 0, tag: str = "") -> Column:
    """Uniform integer in ``[0, 2**32)`` keyed by ``seed:key:step:tag``."""
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)

    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws(":", lit(seed).cast("string"), key_col.cast("string"), lit(step).cast("string"), F.lit(tag))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def draw_py(seed: int, key, step: int = 0, tag: str = "") -> int:
    """Python twin of :func:`draw`."""
    text = f"{seed}:{key}:{step}:{tag}".encode()
    return int(hashlib.md5(text).hexdigest()[:8], 16)


def uniform_int(seed: int, key: str | Column, n: int | Column, step: int | Column = 0, tag: str = "") -> Column:
    """Integer in ``[0, n)`` from :func:`draw`."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(draw(seed, key, step, tag), n_col.cast("bigint")).cast("int")
