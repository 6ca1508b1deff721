"""Reusable column expressions, all JVM-side so they stay in whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# ASCII white space trimmed from cells and site codes: space, tab, CR, LF.
ASCII_SPACE = " \t\r\n"

# A plain decimal number: optional sign, digits with optional fraction (or a
# point then digits), optional exponent. Anything else is not a number.
NUMERIC_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, dtype: DataType | None = None) -> Column:
    """True when the value is null, or NaN for floating columns."""
    c = _col(c)
    if dtype is None or isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clean_double(c) -> Column:
    """The value as double with NaN turned into null, so aggregates skip it."""
    c = _col(c).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def trim_ascii(c) -> Column:
    """Strip leading and trailing ASCII white space only."""
    return F.btrim(_col(c), F.lit(ASCII_SPACE))


def numeric_literal(c) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return trim_ascii(c).rlike(NUMERIC_LITERAL)


def parse_number(c) -> Column:
    """Parse text as double; anything but a plain decimal number becomes null."""
    t = trim_ascii(c)
    return F.when(t.rlike(NUMERIC_LITERAL), t.try_cast("double"))


def site_key(c) -> Column:
    """Collecting site: code with ASCII padding removed and upper-cased."""
    return F.upper(trim_ascii(c))


def sigmoid(z) -> Column:
    """Logistic function, 1 / (1 + e^-z)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(z)))


def bce_with_logits(z, y) -> Column:
    """Binary cross-entropy from a logit, stable for large |z|."""
    z, y = _col(z), _col(y)
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
