"""Operators over ordered rows: carries, neighbours, running sums, ordered concat.

Ordered work is partitioned by an entity key. A single entity may hold a
large share of all rows (one long-running ticket, one huge sheet), and a plain
``Window.partitionBy(key)`` would send all of it to one task. The operators
here therefore split each entity into *blocks* (a coarse function of the
ordering, such as a day of change times or a range of row numbers):

1. Rows are windowed per ``(key, block)``: local carries, local neighbours.
2. Each block is reduced to its last row (with the carried values and the
   block's first row), and a window over the small table of blocks carries values
   from block to block.
3. The summaries are joined back on ``(key, block)``; the large side is
   already partitioned on exactly those columns, so only the small side moves.

The result equals a single window over the whole entity for any block size,
and no task ever holds more than one block of one entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"
_LAST = "__block_ends"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def blocked_ordered(df: DataFrame, keys: Sequence[str], block: str, order: Sequence[Column],
                    carry: Sequence[str] = (), lead: Sequence[str] = (),
                    prev_carried: bool = False, since: tuple[str, str, str] | None = None) -> DataFrame:
    """Carry, lead and previous-row values within each key, computed block by block.

    ``block`` names a column that is a non-decreasing function of ``order``
    within a key. For every ``c`` in ``carry`` adds ``c__carried``: the last
    non-NULL value of ``c`` at or before the row. For every ``x`` in ``lead``
    adds ``x__next``: the value of ``x`` on the next row of the key (NULL on
    the last row). With ``prev_carried`` also adds ``c__prev`` (the carried
    value of the previous row) and ``__has_prev``.

    ``since`` (with ``prev_carried``) is ``(c, time, initial)``, where ``time`` is in ``lead``, comes first
    in ``order`` and is never NULL. It adds ``c__since``: the time from which ``c`` has carried its present
    value without a break, ``initial`` being its value before the first one.
    """
    keys = list(keys)
    part = keys + [block]
    w_local = Window.partitionBy(*part).orderBy(*order)
    running = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local = df.withColumns({
        _RN: F.row_number().over(w_local),
        _LAST: F.lead(F.lit(True)).over(w_local).isNull(),
        **{f"{c}__lc": F.last(c, ignorenulls=True).over(running) for c in carry},
        **{f"{x}__ln": F.lead(x).over(w_local) for x in lead},
        **{f"{x}__bf": F.first(x).over(running) for x in lead},
    })
    if prev_carried:
        local = local.withColumns({f"{c}__lp": F.lag(f"{c}__lc").over(w_local) for c in carry})
    runs = ["__first", "__first_at", "__changed_at"] if since else []
    if since:
        # The block's first value goes on with the run before it or not; later changes are certain.
        state, time, initial = since
        local = local.withColumns({
            "__first": F.first(state, ignorenulls=True).over(running),
            "__first_at": F.min(F.when(F.col(state).isNotNull(), F.col(time))).over(running),
            "__changed_at": F.max(F.when(F.col(f"{state}__lp") != F.col(f"{state}__lc"),
                                         F.col(time))).over(running)})
        begun = F.coalesce("__changed_at", F.when(
            F.col("__first") != F.coalesce(f"{state}__in", F.lit(initial)), F.col("__first_at")))

    w_blocks = Window.partitionBy(*keys).orderBy(block)
    before = w_blocks.rowsBetween(Window.unboundedPreceding, -1)
    blocks = local.filter(_LAST).select(
        *part,
        *[F.last(f"{c}__lc", ignorenulls=True).over(before).alias(f"{c}__in") for c in carry],
        *[F.lead(f"{x}__bf").over(w_blocks).alias(f"{x}__nb") for x in lead],
        (F.count(F.lit(1)).over(before) > 0).alias("__prev_block"),
        *([f"{time}__bf", *runs] if since else []),
    )
    if since:
        blocks = blocks.withColumn("__since_in", F.coalesce(
            F.max(begun).over(before), F.min(f"{time}__bf").over(w_blocks))).drop(f"{time}__bf", *runs)

    joined = local.join(blocks, on=part, how="inner")
    out = {}
    for c in carry:
        out[f"{c}__carried"] = F.coalesce(F.col(f"{c}__lc"), F.col(f"{c}__in"))
    for x in lead:
        out[f"{x}__next"] = F.when(F.col(_LAST), F.col(f"{x}__nb")).otherwise(
            F.col(f"{x}__ln"))
    if prev_carried:
        for c in carry:
            out[f"{c}__prev"] = F.coalesce(F.col(f"{c}__lp"), F.col(f"{c}__in"))
        out["__has_prev"] = (F.col(_RN) > 1) | F.col("__prev_block")
    if since:
        out[f"{state}__since"] = F.coalesce(begun, "__since_in")
    others = [c for c in df.columns if c not in part]
    return joined.select(*part, *others, *[value.alias(name) for name, value in out.items()])


def fill_down(df: DataFrame, cols: Sequence[str], keys: Sequence[str], order_col: str,
              block_rows: int = 65536) -> DataFrame:
    """Fill NULLs in ``cols`` with the nearest earlier non-NULL value of the same key.

    Rows are ordered by ``order_col`` (an integer ordinal such as a sheet row
    number) and processed in blocks of ``block_rows`` ordinals, so one huge
    key never lands in a single task. Leading NULLs of a key stay NULL, and
    rows whose key parts are NULL form a key of their own.
    """
    blk, key = "__fill_block", "__fill_key"
    # As a struct, a key with NULL parts equals itself; rows without an ordinal come first.
    staged = df.withColumns({
        blk: F.coalesce(F.floor(F.col(order_col) / F.lit(block_rows)), F.lit(-(1 << 62))),
        key: F.struct(*_cols(keys))})
    staged = staged.repartition(F.col(key), F.col(blk))
    filled = blocked_ordered(staged, [key], blk, [F.col(order_col)], carry=cols).drop(key)
    return filled.withColumns({c: F.col(f"{c}__carried") for c in cols}).drop(
        *[f"{c}__carried" for c in cols], blk)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                cols: Sequence[str], suffix: str = "cum_", keep_nulls: bool = False,
                result_type: str | None = None) -> DataFrame:
    """Running totals of ``cols`` per key, in ``order``.

    A NULL input is skipped (the previous total carries); the total is NULL
    while no value has been seen. With ``keep_nulls`` the total is NULL on
    rows whose own input is NULL, and later rows continue without it.
    Each key must be of bounded size (a schedule, a sheet): the window holds
    one key per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                               Window.currentRow)
    out = {}
    for c in cols:
        total = F.sum(F.col(c)).over(w)
        if keep_nulls:
            total = F.when(F.col(c).isNotNull(), total)
        if result_type:
            total = total.cast(result_type)
        out[f"{suffix}{c.removeprefix(suffix)}"] = total
    return df.withColumns(out)


def blocked_running_sum(df: DataFrame, keys: Sequence[str], block: str, order: Sequence[str],
                        col: str, out: str = "total") -> DataFrame:
    """Running total of ``col`` per key in ``order``, computed in two levels.

    ``block`` is a non-decreasing function of ``order`` within a key. Each block is summed on its own,
    the small table of block sums says where it starts, so one key may span any number of tasks.
    """
    part = [*keys, block]
    local = df.repartition(*part)
    sums = local.groupBy(*part).agg(F.sum(col).alias("__sum"))
    before = F.sum("__sum").over(Window.partitionBy(*keys).orderBy(block)) - F.col("__sum")
    own = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (local.withColumn("__own", F.sum(col).over(own))
            .join(sums.select(*part, before.alias("__before")), part)
            .withColumn(out, F.col("__before") + F.col("__own")).drop("__before", "__own"))


def number_rows(df: DataFrame, coarse: Sequence[str], order: Sequence[str],
                out: str = "position") -> DataFrame:
    """Number all rows from 1 without gaps, sorted by ``coarse`` and then ``order``.

    Rows are numbered within each combination of ``coarse`` values in parallel; the table of these
    groups' sizes says where each begins. Only that table is sorted in one task, so ``coarse``
    should have few combinations, such as days. Its values must not be NULL.
    """
    sizes = df.groupBy(*coarse).agg(F.count(F.lit(1)).alias("__size"))
    before = F.sum("__size").over(Window.orderBy(*coarse)) - F.col("__size")
    own = F.row_number().over(Window.partitionBy(*coarse).orderBy(*order))
    return (df.join(sizes.select(*coarse, before.alias("__before")), list(coarse))
            .withColumn(out, F.col("__before") + own).drop("__before"))


def ordered_concat(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                   sep: str, block: str | None = None, out: str = "joined") -> DataFrame:
    """Join ``value`` per key in ``order`` with ``sep``, skipping NULLs; never truncated.

    With ``block`` the strings are first joined per ``(key, block)`` in parallel
    and then the block strings per key, so sorting never happens over all
    rows of a large key in one task.
    """
    entries = F.sort_array(F.collect_list(F.struct(*[F.col(o) for o in order], F.col(value)
                                                    .alias("__v"))))
    src = df.filter(F.col(value).isNotNull())
    if block is None:
        return src.groupBy(*keys).agg(F.array_join(entries.getField("__v"), sep).alias(out))
    per_block = src.groupBy(*keys, block).agg(
        F.array_join(entries.getField("__v"), sep).alias("__part"))
    parts = F.sort_array(F.collect_list(F.struct(F.col(block), F.col("__part"))))
    return per_block.groupBy(*keys).agg(F.array_join(parts.getField("__part"), sep).alias(out))
