"""Shard documents evenly while linked documents stay together: balanced label propagation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etlkit.llm.common import Stages


def _settle(rows: DataFrame, shards: int, total: int, parts: int = 64) -> DataFrame:
    """Move the fewest rows that make shard sizes differ by one at most, and number the slots.

    Slots follow the units' order, those without links (``loose``) last, so that they leave a full
    shard first and then neighbours do. Slots come from counts per part of a shard: no task sorts a
    whole shard.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64("unit"), F.lit(parts))
                           + F.when(F.col("loose"), parts).otherwise(0))
    below = Window.partitionBy("shard").orderBy("part")
    counts = (rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .withColumn("below", F.sum("n").over(below) - F.col("n")))
    in_part = Window.partitionBy("shard", "part").orderBy("unit", "row")
    rows = (rows.join(F.broadcast(counts.drop("n")), ["shard", "part"])
            .withColumn("slot", F.col("below") + F.row_number().over(in_part) - 1))

    have = {r["shard"]: r["n"] for r in counts.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    before, gaps, surplus, room = [], [], 0, 0
    for s in range(shards):
        n = have.get(s, 0)
        before.append(surplus)
        surplus += max(0, n - quota[s])
        if n < quota[s]:
            gaps.append((room, room + quota[s] - n, s, n))
            room += quota[s] - n
    at = F.lit(None).cast("int")
    slot = F.lit(None).cast("long")
    for first, end, s, n in gaps:
        here = (F.col("move") >= first) & (F.col("move") < end)
        at = F.when(here, s).otherwise(at)
        slot = F.when(here, F.col("move") - first + n).otherwise(slot)
    quotas, befores = (F.array(*map(F.lit, x)) for x in (quota, before))
    over = F.col("slot") - F.get(quotas, F.col("shard"))
    return (rows.withColumn("move", F.when(over >= 0, over + F.get(befores, F.col("shard"))))
            .withColumns({"shard": F.when(F.col("move").isNull(), F.col("shard")).otherwise(at),
                          "slot": F.when(F.col("move").isNull(), F.col("slot")).otherwise(slot)}))


def grant_moves(flow: np.ndarray, free: np.ndarray) -> np.ndarray:
    """For each shard, the share of the rows that ask for it (``flow``, from and to) that may enter.

    What leaves a shard makes room in it, so full shards exchange rows, also in a ring of several.
    """
    asked = flow.sum(axis=0)
    share = np.ones(len(flow))
    while True:
        room = np.maximum(free, 0) + flow @ share
        new = np.minimum(share, room / np.maximum(asked, 1))
        if (share - new).max() < 1e-4:
            return new
        share = new


def shard_documents(df: DataFrame, stages: Stages, shards: int = 24, slack: float = 0.03,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents to ``shards`` shards whose row counts differ by one at most.

    Documents are linked by equal texts and by every line of 20 or more characters that they have
    in common. Equal texts form a unit, cut where it exceeds an eighth of a shard. In each round
    a unit asks for the shard that holds the largest shares of its neighbours. Units without links
    give way, so only linked ones use up a shard's capacity (``slack`` over the mean), and rows that
    leave make room for others. Rounds go on until hardly a row moves, or no fewer want to.
    Neighbours are counted per line and shard, so no pair of documents is ever formed.

    Returns ``id_col``, ``size`` (UTF-8 bytes and 8), ``text_crc32``, ``shard``, ``slot`` (gapless
    from 0). A NULL text counts as empty. Repeated rows each get a slot; an empty table gives none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: F.length(x) >= 20),
                        lambda x: F.xxhash64(x))
    rows = stages.store(df.select(
        F.col(id_col), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same"),
        F.array_distinct(lines).alias("lines"),
        F.monotonically_increasing_id().alias("row")))
    total = rows.count()
    largest = max(1, total // (8 * shards))
    # At most 8 * shards + 8 texts can have more copies than that.
    big = (rows.groupBy("same").count().filter(F.col("count") > largest)
           .withColumn("cuts", F.ceil(F.col("count") / largest)).select("same", "cuts"))
    rows = stages.store(rows.join(F.broadcast(big), "same", "left").withColumn(
        "unit", F.when(F.col("cuts").isNull(), F.col("same")).otherwise(
            F.xxhash64("same", F.pmod(F.xxhash64("row"), F.col("cuts"))))).drop("cuts"))

    units = stages.store(rows.groupBy("unit").agg(F.count("*").alias("n")).withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(0), "unit"), F.lit(shards)).cast("int")))
    links = stages.store(
        rows.select("unit", F.explode(F.array_union(F.array("same"), "lines")).alias("hub")).distinct())
    # A line may be in most documents. At most 1000 hubs for each link of a mean document have more than
    # a thousandth of the rows, so what is known of those is broadcast, and their links stay spread
    # over all tasks.
    sizes = links.groupBy("hub").count().filter("count > 1")
    often = F.col("count") > total // 1000
    marked = links.join(F.broadcast(sizes.filter(often).select("hub", F.lit(True).alias("often"))),
                        "hub", "left")
    links = stages.store(marked.filter("often").unionByName(
        marked.filter("often is null").join(sizes.filter(~often).select("hub"), "hub")
        .withColumn("often", F.lit(False))))
    capacity = (1 + slack) * total / shards
    few, fewest, idle, turn = total // 1000, total + 1, 0, 0
    while idle < 3:
        seats = links.join(units, "unit")
        # A hash decides between equal shards, the same for all neighbours, so that none is favoured.
        best = (seats.groupBy("often", "hub", "shard").agg(F.sum("n").alias("near"))
                .withColumn("tie", F.xxhash64("hub", "shard")).groupBy("often", "hub")
                .agg(F.max(F.struct("near", "tie", "shard")).alias("top"), F.sum("near").alias("all"))
                .select("often", "hub", "top.shard", "top.tie",
                        (F.col("top.near") * (1 << 20) / F.col("all")).cast("long").alias("near")))
        near = (links.filter("often").join(F.broadcast(best.filter("often")), ["often", "hub"])
                .unionByName(links.filter("not often").join(best.filter("not often"), ["often", "hub"])))
        wish = (near.groupBy("unit", "shard").agg(F.sum("near").alias("near"), F.max("tie").alias("tie"))
                .groupBy("unit").agg(F.max(F.struct("near", "tie", "shard")).alias("top"))
                .select("unit", F.col("top.shard").alias("wish")))
        asked = stages.store(units.select("unit", "n", "shard").join(wish, "unit", "left"))
        flow = np.zeros((shards, shards))
        wishes = asked.filter("wish is not null").groupBy("shard", "wish").agg(F.sum("n").alias("n"))
        for r in wishes.collect():
            flow[r["shard"], r["wish"]] = r["n"]
        used = flow.sum(axis=1)
        np.fill_diagonal(flow, 0)
        share = grant_moves(flow, (1 + slack) * total / shards - used)
        draw = F.pmod(F.xxhash64("unit", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        granted = draw < F.get(F.array(*map(F.lit, share.tolist())), F.col("wish"))
        units = asked.select("unit", "n", F.col("wish").isNull().alias("loose"),
                             F.when(granted, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
        if (flow @ share).sum() <= few:
            break
        idle = 0 if flow.sum() < 0.99 * fewest else idle + 1
        fewest, turn = min(fewest, flow.sum()), turn + 1
    placed = stages.store(rows.select(id_col, "size", "text_crc32", "unit", "row")
                          .join(units.select("unit", "shard", "loose"), "unit"))
    return _settle(placed, shards, total).select(id_col, "size", "text_crc32", "shard", "slot")
