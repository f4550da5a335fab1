"""Validation and conversion of raw text fields.

Raw records keep every field as text. A value is trusted only after it passes an
explicit pattern, because Spark's casts are more lenient than the files' rules:
``CAST(' 7' AS INT)`` trims the padding and succeeds, while a strict reader
rejects it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits, nothing else (``$`` would also match
# before a final line break).
INT_PATTERN = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number with an optional fraction ("-3", "2.5", ".5").
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# What a common floating-point parser reads: also padding, exponents, a type letter,
# hexadecimal numbers and the two special words.
FLOAT_PATTERN = (r"^[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
                 r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[dDfF]?)[\x00-\x20]*\z")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c, name: str | None = None) -> Column:
    """True when the field is neither missing (``NA`` or null) nor, given ``name``,
    a repeated header word equal to its column name."""
    col = _col(c)
    cond = col.isNotNull() & (col != F.lit("NA"))
    if name is not None:
        cond = cond & (col != F.lit(name))
    return cond


def is_int_text(c) -> Column:
    """Text that is an optionally signed decimal integer (any width)."""
    return _col(c).rlike(INT_PATTERN)


def int32_or_null(c) -> Column:
    """The 32-bit integer value of integer text; null for anything else,
    including out-of-range values, padding and fractions."""
    col = _col(c)
    return F.when(col.rlike(INT_PATTERN), col.try_cast("int"))


def is_int32_text(c) -> Column:
    """Text that is an optionally signed decimal integer within 32 bits."""
    return int32_or_null(c).isNotNull()


def strict_int(c, label: str | None = None) -> Column:
    """Integer value of the text, failing the job on anything that is not a
    32-bit integer. Use after the missing-value and header guards."""
    col = _col(c)
    what = label or (c if isinstance(c, str) else "value")
    failure = F.raise_error(F.concat(F.lit(f"not an integer in {what}: '"),
                                     F.coalesce(col, F.lit("<null>")), F.lit("'")))
    return F.coalesce(int32_or_null(col), failure.cast("int"))


def is_decimal_text(c) -> Column:
    """Text that is a plain decimal number: '-3' and '2.5' are, '' and '-' are not."""
    return _col(c).rlike(DECIMAL_PATTERN)


def decimal_or_null(c) -> Column:
    """The double value of decimal-number text, null for anything else."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def float_or_null(c) -> Column:
    """The double value of any text that a floating-point parser reads, such as ' 7' and '1e3';
    null for anything else."""
    col = _col(c)
    return F.when(col.rlike(FLOAT_PATTERN), col.try_cast("double"))
