"""Table profiling in one pass: missing values, NULL counts and inferred column types.

Each profile is a single aggregation with one conditional count per column,
so it is computed with partial aggregation on every partition and a tiny
final merge, however wide or long the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlkit.functions.casting import (accepts_bigint, accepts_double, accepts_int,
                                      accepts_timestamp)


def is_missing(col: Column) -> Column:
    """NULL, the empty string, or text reading as not-a-number (any case, spaces ignored)."""
    text = col.cast("string")
    return col.isNull() | (text == F.lit("")) | (F.lower(F.trim(text)) == F.lit("nan"))


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: per column, the number of missing values (see :func:`is_missing`)."""
    cols = list(cols or df.columns)
    return df.agg(*[F.count_if(is_missing(F.col(c))).cast("bigint").alias(c) for c in cols])


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: per column, the number of NULLs."""
    cols = list(cols or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])


def profile_to_long(profile: DataFrame, name_col: str = "col_name",
                    value_col: str = "null_count") -> DataFrame:
    """Turn a one-row profile into one row per column."""
    return profile.unpivot([], profile.columns, name_col, value_col)


# Candidate types in the order they are tried; the first that accepts every value wins.
INFERRED_TYPES = ["int", "bigint", "double", "timestamp", "string"]


def infer_types(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per text column, the narrowest type accepting all its non-NULL trimmed values.

    One aggregation counts, per column and candidate type, the non-NULL values
    the type rejects; all rows count. A column without values is 'string'.
    """
    cols = list(cols or df.columns)
    tests = {"int": accepts_int, "bigint": accepts_bigint, "double": accepts_double,
             "timestamp": accepts_timestamp}
    aggs = [F.count_if(F.col(c).isNotNull()).alias(f"{c}__n") for c in cols]
    for c in cols:
        for t, test in tests.items():
            aggs.append(F.count_if(F.col(c).isNotNull() & ~F.coalesce(test(c), F.lit(False)))
                        .alias(f"{c}__{t}"))
    stats = df.agg(*aggs)
    chosen = []
    for c in cols:
        expr = F.when(F.col(f"{c}__n") == 0, F.lit("string"))
        for t in tests:
            expr = expr.when(F.col(f"{c}__{t}") == 0, F.lit(t))
        chosen.append(expr.otherwise(F.lit("string")).alias(c))
    return profile_to_long(stats.select(*chosen), "col_name", "data_type")
