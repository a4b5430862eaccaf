"""String cleaning and strict number parsing, all as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits, nothing else (Java regex: \d is ASCII-only).
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# A plain decimal number: sign, digits, optional point and fraction, optional exponent.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Leading and trailing white space as Python's str.strip sees it for ASCII text.
_EDGE_SPACE = r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_email(c: Column | str) -> Column:
    """Trim U+0020 spaces at both ends (tabs stay), then lower-case. No validation."""
    return F.lower(F.trim(_col(c)))


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def _strict(raw: Column, value: Column, what: str) -> Column:
    # Non-null text that does not parse stops the query with the offending text.
    return F.when(raw.isNull() | value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"not {what}: "), raw)))


def parse_int32(c: Column | str, strict: bool = False) -> Column:
    """Whole number within 32 bits, ignoring surrounding white space; null for anything else,
    or an error for non-null text that does not parse when ``strict``."""
    s = strip_space(c)
    value = F.when(s.rlike(_WHOLE_NUMBER), s.try_cast("int"))
    return _strict(_col(c), value, "a 32-bit integer") if strict else value


def is_int32(c: Column | str) -> Column:
    """True when :func:`parse_int32` yields a value."""
    return parse_int32(c).isNotNull()


def parse_plain_decimal(c: Column | str) -> Column:
    """The double of a plain decimal number (``12``, ``-3.5``, ``1e3``); null otherwise.

    Grouped digits (``1,234.56``), ``NaN``, words and padded text are not plain decimals.
    """
    s = _col(c)
    return F.when(s.rlike(_PLAIN_DECIMAL), s.try_cast("double"))


def revenue_or_zero(c: Column | str, strict: bool = False) -> Column:
    """Revenue as cleaned for silver: the plain decimal's value, else 0.0 (null and NaN too).

    With ``strict``, non-null text that is not a plain decimal number is an error instead.
    """
    v = parse_plain_decimal(c)
    if strict:
        v = _strict(_col(c), v, "a plain decimal number")
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)
