"""Match texts that are spelled slightly differently, and join matches into groups."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def within_edits(names: DataFrame, keys: Sequence[str], text: str, id_col: str, edits: int = 2) -> DataFrame:
    """Pairs (a, b) of ids whose texts are at most ``edits`` insertions, removals or replacements apart.

    Only rows with equal ``keys`` are compared. A text is cut into one part more than the edits, so a
    near text holds some part unchanged. Of these parts one has fewer edits before it than parts, and
    no more edits behind it than parts, which leaves few places where it can stand. Rows meet where
    that part, its place and the text's length agree; the distance is measured within the join, so
    candidates are never stored. Every pair comes once or more, in either order.
    """
    parts = edits + 1
    rows = names.select(*keys, F.col(id_col).alias("id"), F.col(text).alias("text"),
                        F.length(text).alias("length"))
    part = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("part")
    first = F.floor(F.col("part") * F.col("of") / parts)
    size = (F.floor((F.col("part") + 1) * F.col("of") / parts) - first).cast("int")

    held = rows.withColumn("of", F.col("length")).select("*", part).select(
        *keys, "of", "part", F.col("id").alias("a"), F.col("text").alias("near"),
        F.substring("text", (first + 1).cast("int"), size).alias("piece"))
    lengths = F.explode(F.sequence(F.greatest(F.col("length") - edits, F.lit(0)), F.col("length"))).alias("of")
    # Edits before the part move it away from its place, those behind it from its place seen from the end.
    longer, behind = F.col("length") - F.col("of"), F.lit(edits) - F.col("part")
    shift = F.explode(F.sequence(F.greatest(-F.col("part"), longer - behind),
                                 F.least(F.col("part"), longer + behind))).alias("shift")
    start = first + F.col("shift")
    asked = (rows.select("*", lengths).select("*", part).select("*", shift)
             .filter((start >= 0) & (start + size <= F.col("length")))
             .select(*keys, "of", "part", F.col("id").alias("b"), "text",
                     F.substring("text", (start + 1).cast("int"), size).alias("piece")))
    # Both sides hold many rows per text, which size estimates miss: neither may be broadcast.
    joined = held.hint("merge").join(asked, [*keys, "of", "part", "piece"])
    return joined.filter((F.col("a") != F.col("b")) & (F.levenshtein("near", "text", edits) >= 0)).select(
        "a", "b").distinct()


def connected_groups(pairs: DataFrame, folder: str) -> DataFrame:
    """Each id of ``pairs`` (a, b) with ``group_id``, the smallest id that it reaches.

    Every round takes over the smallest id known next door and the one known there, so long chains
    need few rounds. Rounds are stored below ``folder``.
    """
    spark, count = pairs.sparkSession, 0

    def store(df: DataFrame) -> DataFrame:
        nonlocal count
        count += 1
        path = os.path.join(folder, f"round-{count:03d}")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    pairs = pairs.toDF("id", "next")
    near = store(pairs.union(pairs.select("next", "id")).distinct())
    groups = store(near.groupBy("id").agg(F.min("next").alias("next")).select(
        "id", F.least("id", "next").alias("group_id")))
    while True:
        around = (near.join(groups.select(F.col("id").alias("next"), "group_id"), "next")
                  .groupBy("id").agg(F.min("group_id").alias("around")))
        step = groups.join(around, "id").select("id", F.col("group_id").alias("was"),
                                                F.least("group_id", "around").alias("via"))
        beyond = groups.select(F.col("id").alias("via"), F.col("group_id").alias("beyond"))
        new = store(step.join(beyond, "via").select("id", "was", F.least("via", "beyond").alias("group_id")))
        if new.filter("was != group_id").isEmpty():
            return new.select("id", "group_id")
        groups = new.select("id", "group_id")
