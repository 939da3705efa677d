"""Column expressions shared by the readers, the factor operators and the profiles.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it
stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**32: the 8 leading hex digits of an md5 digest read as an unsigned integer lie in [0, 2**32).
_HASH_RANGE = 4294967296.0

# Text of a signed integer as the rating files write it: optional minus, ASCII digits only.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def strip_one_cr(value: Column) -> Column:
    """Drop exactly one trailing carriage return (files written with CRLF endings)."""
    return F.when(F.endswith(value, F.lit("\r")), F.left(value, F.length(value) - 1)).otherwise(value)


def trim_blanks(value: Column) -> Column:
    """Trim ASCII spaces and tabs only; a no-break space or other Unicode space stays."""
    return F.btrim(value, F.lit(" \t"))


def trim_spaces(value: Column) -> Column:
    """Trim ASCII spaces only (block-format rows)."""
    return F.btrim(value, F.lit(" "))


def parse_long(text: Column) -> Column:
    """An optional minus and ASCII digits that fit 64 bits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """An optional minus and ASCII digits that fit 32 bits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def seeded_unit(seed: Column | int, side: str, entity: Column, component: Column) -> Column:
    """Uniform value in [0, 1) from md5('<seed>:<side>:<id>:<component>').

    The first 8 hex digits of the digest are read as an unsigned 32-bit integer. The value
    depends only on its four inputs, never on partitioning or row order.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    text = F.concat_ws(":", seed_col.cast("string"), F.lit(side), entity.cast("string"),
                       component.cast("string"))
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / F.lit(_HASH_RANGE)


def seeded_vector(entity: Column, side: str, rank: int, seed: Column | int,
                  low: float = 1.0, high: float = 5.0) -> Column:
    """Initial factor vector: component j is ``low + u_j * (high - low) + 1``.

    With the default rating bounds 1 and 5 this is ``2 + 4 u_j``, so values lie in [2, 6).
    """
    span = float(high) - float(low)
    offset = float(low) + 1.0
    return F.transform(
        F.sequence(F.lit(0), F.lit(int(rank) - 1)),
        lambda j: F.lit(offset) + F.lit(span) * seeded_unit(seed, side, entity, j),
    )


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def squared_norm(a: Column) -> Column:
    """Sum of squares of a double array."""
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x)


def no_negative_zero(x: Column) -> Column:
    """Turn -0.0 into 0.0 (adding 0.0 does it under IEEE rounding)."""
    return x + F.lit(0.0)
