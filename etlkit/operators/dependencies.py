"""Find which columns determine which others, from the smallest sets of columns upwards."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Test = tuple[tuple[str, ...], str]


def exceptions_of(rows: DataFrame, tests: Sequence[Test], count_col: str) -> dict[Test, int]:
    """For each set of columns and another column: how many rows keep the set from determining it.

    That is the smallest number of rows to remove. Rows with a NULL in any of the columns don't count.
    All tests share one pass; what moves are the distinct combinations of values. Tests over the same
    columns, such as a by b and b by a, share these.
    """
    joint = sorted({tuple(sorted({*own, other})) for own, other in tests})
    cases = F.array(*[F.struct(F.lit(i).alias("case"), F.array(*[F.col(c).cast("string") for c in used]).alias("parts"))
                      for i, used in enumerate(joint)])
    # For each combination of columns its tests, with the place of the column that is to be determined.
    places = F.array(*[F.array(*[F.struct(F.lit(i).alias("test"), F.lit(used.index(other)).alias("at"))
                                 for i, (own, other) in enumerate(tests) if {*own, other} == set(used)])
                       for used in joint])
    key = F.filter("parts", lambda part, place: place != F.col("at"))
    found = (rows.select(F.col(count_col).alias("n"), F.inline(cases))
             .filter(F.forall("parts", lambda part: part.isNotNull()))
             .groupBy("case", "parts").agg(F.sum("n").alias("n"))
             .select("parts", "n", F.inline(F.get(places, F.col("case"))))
             .groupBy("test", key.alias("key")).agg((F.sum("n") - F.max("n")).alias("n"))
             .groupBy("test").agg(F.sum("n")).collect())
    counts = dict(found)
    return {test: counts.get(i, 0) for i, test in enumerate(tests)}


def determinants(rows: DataFrame, cols: Sequence[str], most: float, count_col: str
                 ) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """Smallest sets of ``cols`` that determine another one with at most ``most`` exceptions.

    ``rows`` holds each combination of values once, with its number of rows in ``count_col``. Sets are
    tried by size, and those that hold a smaller determinant of the same column are left out. More
    columns never mean more exceptions. So if all columns that fail alone fail together too, none of
    their sets is tried.
    """
    known: dict[str, list[set[str]]] = {c: [] for c in cols}
    open_cols = list(cols)
    for size in range(1, len(cols)):
        if size == 2:
            together = [(tuple(c for c in cols if c != other and {c} not in known[other]), other) for other in cols]
            together = [(own, other) for own, other in together if len(own) > 2]
            hopeless = {other for (_, other), exceptions in exceptions_of(rows, together, count_col).items()
                        if exceptions > most} if together else set()
            open_cols = [c for c in cols if c not in hopeless]
        tests = [(own, other) for own in combinations(cols, size) for other in open_cols
                 if other not in own and not any(small <= set(own) for small in known[other])]
        if tests:
            for (own, other), exceptions in exceptions_of(rows, tests, count_col).items():
                if exceptions <= most:
                    known[other].append(set(own))
                    yield own, other, exceptions
