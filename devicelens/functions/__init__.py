"""Column expressions shared by the operators (JVM-side, codegen friendly)."""

from devicelens.functions.hashing import seeded_hash, seeded_uniform
from devicelens.functions.text import (
    blank_to_null,
    parse_decimal,
    coerce_flag,
    canonical_version,
    nan_to_null,
)

__all__ = [
    "seeded_hash",
    "seeded_uniform",
    "blank_to_null",
    "parse_decimal",
    "coerce_flag",
    "canonical_version",
    "nan_to_null",
]
