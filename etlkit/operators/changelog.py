"""Entity-attribute-value change logs: pivot to instants and build state timelines.

A change log holds one row per changed field: (entity, time, field, value).
``pivot_changes`` turns it into one row per entity, instant and combination of
the tracked fields' new values; ``state_timeline`` then carries each tracked
field forward within the entity and measures the time to the next change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlkit.operators.ordered import blocked_ordered

BLOCK = "__block"


def time_block(time_col: Column, block_seconds: int) -> Column:
    """Coarse time bucket used to split one entity's rows across tasks."""
    return F.coalesce(F.floor(time_col / F.lit(block_seconds)).cast("bigint"), F.lit(0))


def filter_fields(df: DataFrame, field_col: str, fields: Sequence[str]) -> DataFrame:
    """Keep rows whose field name, compared without letter case, is listed."""
    return df.filter(F.lower(F.col(field_col)).isin([f.lower() for f in fields]))


def pivot_changes(log: DataFrame, entity: str, time: str, field: str, value: str,
                  fields: dict[str, str], flag_field: str | None = None,
                  flag_col: str = "assigned", block_seconds: int = 86400) -> DataFrame:
    """One row per entity, instant and combination of tracked-field values.

    ``fields`` maps a field name (matched without case) to its output column.
    At each distinct (entity, time) the set of distinct new values of each
    field (NULL included) is taken; the output holds their cross product, an
    empty set contributing one NULL. ``flag_col`` is 1 where ``flag_field``
    changed at that instant (even to NULL), else NULL. Repeated log rows
    change nothing.

    The log is shuffled once, on (entity, time block); the grouping and every
    later window of the same key reuse that partitioning.
    """
    lowered = F.lower(F.col(field))
    src = filter_fields(log.filter(F.col(entity).isNotNull() & F.col(time).isNotNull()),
                        field, list(fields)).select(
        F.col(entity), F.col(time), lowered.alias("__f"), F.col(value).alias("__v"))
    src = src.withColumn(BLOCK, time_block(F.col(time), block_seconds))
    src = src.repartition(F.col(entity), F.col(BLOCK))

    aggs = []
    for name, out in fields.items():
        aggs.append(F.collect_set(F.when(F.col("__f") == F.lit(name.lower()),
                                         F.struct(F.col("__v").alias("v")))).alias(f"__set_{out}"))
    inst = src.groupBy(entity, BLOCK, time).agg(*aggs)
    for name, out in fields.items():
        inst = inst.withColumn(f"__one_{out}", F.explode_outer(f"__set_{out}"))
        inst = inst.withColumn(out, F.col(f"__one_{out}").getField("v")).drop(f"__one_{out}")
    if flag_field is not None:
        inst = inst.withColumn(flag_col, F.when(F.size(f"__set_{fields[flag_field]}") > 0,
                                                F.lit(1)))
    return inst.drop(*[f"__set_{out}" for out in fields.values()])


def state_timeline(instants: DataFrame, entity: str, time: str, state_cols: Sequence[str],
                   initial: str = "", neighbours: bool = False) -> DataFrame:
    """Carry state columns forward within each entity and add the next change time.

    Rows are ordered by time, then the raw state values, NULLs first. Each
    state column becomes the last non-NULL raw value at or before the row
    (``initial`` if none); the raw values stay as ``raw_<col>``. ``next_time``
    is the entity's next row time (NULL on its last row). With ``neighbours``
    the carried state of the previous row is added as ``prev_<col>``, and the time from which the first
    state column has had its value without a break as ``<col>_since``.
    Expects the ``__block`` column of :func:`pivot_changes`.
    """
    order = [F.col(time).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in state_cols]
    out = blocked_ordered(instants, [entity], BLOCK, order, carry=state_cols, lead=[time],
                          prev_carried=neighbours,
                          since=(state_cols[0], time, initial) if neighbours else None)
    cols: dict[str, Column] = {f"raw_{c}": F.col(c) for c in state_cols}
    cols.update({c: F.coalesce(F.col(f"{c}__carried"), F.lit(initial)) for c in state_cols})
    cols["next_time"] = F.col(f"{time}__next")
    if neighbours:
        cols.update({f"prev_{c}": F.when(F.col("__has_prev"),
                                         F.coalesce(F.col(f"{c}__prev"), F.lit(initial)))
                     for c in state_cols})
        cols[f"{state_cols[0]}_since"] = F.col(f"{state_cols[0]}__since")
    drop = [f"{c}__carried" for c in state_cols] + [f"{time}__next"]
    if neighbours:
        drop += [f"{c}__prev" for c in state_cols] + ["__has_prev", f"{state_cols[0]}__since"]
    # Raw values are read before being overwritten by the carried ones.
    staged = out.withColumns({f"raw_{c}": F.col(c) for c in state_cols})
    return staged.withColumns({k: v for k, v in cols.items() if not k.startswith("raw_")}
                              ).drop(*drop)
