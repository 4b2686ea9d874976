"""Reproducible per-row uniform numbers from a row key.

``randomSplit`` and ``sample`` depend on how rows fall into partitions, so the
same seed can put a row on different sides after a repartition. Here a row's
draw depends only on its key: u = (first 8 hex digits of md5('<seed>:<key>'))
/ 2^32, which lies in [0, 1) and is the same on every engine that has md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_text(*parts: Column | str) -> Column:
    """Join key parts with ':' after casting each to text."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(c.cast("string"))
    return F.concat(*pieces)


def unit_draw(seed: int | str, *parts: Column | str) -> Column:
    """Uniform number in [0, 1) from md5('<seed>:' + key parts joined by ':')."""
    text = F.concat(F.lit(f"{seed}:"), key_text(*parts))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)
