"""Lenient casts and type inference for text columns.

Spark 4 runs with ANSI semantics: ``cast('159.5' AS INT)`` raises and
``try_cast`` returns NULL. Sheet and CSV data need the older, forgiving
behaviour, stated explicitly here: a value is read as a number only when its
trimmed text is a plain decimal, integers are truncated toward zero, and
anything unreadable or out of range becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with at most one decimal point, at least one digit.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# Optional sign and digits only.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# A decimal number that may carry an exponent.
DECIMAL_WITH_EXPONENT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Timestamp layout accepted by type inference.
INFER_TIMESTAMP_FORMAT = "MM-dd-yyyy HH:mm:ss"


def _trimmed(col: Column | str) -> Column:
    return F.trim(F.col(col) if isinstance(col, str) else col)


def lenient_int(col: Column | str) -> Column:
    """Text to int: plain decimal text, truncated toward zero, in the int range; else NULL."""
    t = _trimmed(col)
    whole = F.regexp_extract(t, "^[+-]?[0-9]*", 0)
    number = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(t.rlike(PLAIN_DECIMAL), number)


def lenient_float(col: Column | str) -> Column:
    """Text to float: plain decimal text, else NULL."""
    t = _trimmed(col)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("float"))


def accepts_int(col: Column | str) -> Column:
    t = _trimmed(col)
    return t.rlike(PLAIN_INTEGER) & t.try_cast("int").isNotNull()


def accepts_bigint(col: Column | str) -> Column:
    t = _trimmed(col)
    return t.rlike(PLAIN_INTEGER) & t.try_cast("bigint").isNotNull()


def accepts_double(col: Column | str) -> Column:
    t = _trimmed(col)
    return t.rlike(DECIMAL_WITH_EXPONENT) & t.try_cast("double").isNotNull()


def accepts_timestamp(col: Column | str) -> Column:
    t = _trimmed(col)
    return F.try_to_timestamp(t, F.lit(INFER_TIMESTAMP_FORMAT)).isNotNull()
