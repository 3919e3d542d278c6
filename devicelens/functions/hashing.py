"""Seeded, partitioning-independent randomness.

Spark's ``rand``/``sample``/``randomSplit`` depend on how rows are partitioned, so a
re-run on a different cluster (or after an executor loss) could pick other rows.
Here every random draw is a hash of (seed, purpose tag, row key): the same row gets
the same draw wherever and whenever it is evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 13 hex digits = 52 bits, so the value fits a long and maps exactly onto a double.
_HEX_DIGITS = 13
_SCALE = float(2**52)


def seeded_hash(seed: int, tag: str, *keys: Column | str) -> Column:
    """52-bit integer draw: the first 13 hex digits of md5('seed|tag|key...')."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long")


def seeded_uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """Uniform draw in [0, 1) derived from :func:`seeded_hash`."""
    return seeded_hash(seed, tag, *keys).cast("double") / F.lit(_SCALE)
