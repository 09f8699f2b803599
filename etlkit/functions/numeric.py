"""Numeric expressions: unit conversion, rounding, buckets and compact printing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset between the Kelvin and Celsius scales.
KELVIN_OFFSET = 273.15


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def kelvin_to_celsius(col: Column | str) -> Column:
    """Kelvin to Celsius, rounded to two decimals."""
    return F.round(_c(col) - F.lit(KELVIN_OFFSET), 2)


def months_to_years(col: Column | str) -> Column:
    """Payment number in months to elapsed years, one decimal, halves to even."""
    return F.bround(_c(col).cast("double") / F.lit(12.0), 1)


def range_bucket(col: Column | str, edges: Sequence[float], labels: Sequence[str],
                 null_label: str | None = None) -> Column:
    """Label a value by half-open ranges: each edge belongs to the upper bucket.

    ``labels`` has one entry more than ``edges``. A NULL value gets
    ``null_label`` (NULL by default).
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have one entry more than edges")
    c = _c(col)
    expr = None
    for edge, label in zip(edges, labels[:-1]):
        expr = (F.when(c < F.lit(edge), F.lit(label)) if expr is None
                else expr.when(c < F.lit(edge), F.lit(label)))
    expr = (expr.when(c.isNotNull(), F.lit(labels[-1])) if expr is not None
            else F.when(c.isNotNull(), F.lit(labels[-1])))
    return expr.otherwise(F.lit(null_label)) if null_label is not None else expr


def compact_number(col: Column | str, decimals: int = 2, null_text: str = "n/a") -> Column:
    """Print a number with at most ``decimals`` places and no trailing zeros or point."""
    c = _c(col).cast("double") + F.lit(0.0)
    text = F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", c))
    text = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    text = F.when(text == F.lit("-0"), F.lit("0")).otherwise(text)
    return F.coalesce(text, F.lit(null_text))


def threshold_class(col: Column | str, threshold: int, above: str, below: str) -> Column:
    """Truncate toward zero to a whole number; ``above`` if >= threshold, else ``below``."""
    whole = _c(col).try_cast("bigint")
    return F.when(whole >= F.lit(threshold), F.lit(above)).when(whole.isNotNull(), F.lit(below))
