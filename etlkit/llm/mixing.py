"""Mix sources of documents by temperature, and deal the mixture out in shuffled blocks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etlkit.llm.common import Stages


def mixture_weights(shares: DataFrame, most_repeats: float | None = None,
                    least_entropy: float | None = None, rounds: int = 40) -> tuple[float, float]:
    """The exponent that flattens source shares just far enough, and the sum of the powers.

    ``shares`` has one row per source with its ``share`` of all tokens. Weights are the shares to
    the power of the exponent, normalised. The exponent is bisected between 0 (all sources alike)
    and 1 (as they are): the lowest that repeats no source more than ``most_repeats`` times when
    the largest is used once, or else the highest whose weights have ``least_entropy`` nats.
    """
    if (most_repeats is None) == (least_entropy is None):
        raise ValueError("give either most_repeats or least_entropy")
    low, high = 0.0, 1.0

    def measure(power: float) -> tuple[float, float, float]:
        p = F.pow("share", F.lit(power))
        row = shares.agg(F.sum(p), F.sum(p * F.log("share")) * power,
                         F.max(F.pow("share", F.lit(power - 1))), F.max("share")).first()
        total, logs, repeats, largest = row
        if not total:
            return 1.0, 0.0, 1.0
        return total, math.log(total) - logs / total, repeats * largest ** (1 - power)

    def flat(power: float) -> bool:
        """Whether the weights pass the repeats allowed, or reach the entropy asked for."""
        _, entropy, repeats = measure(power)
        return repeats > most_repeats if least_entropy is None else entropy >= least_entropy

    if flat(high):
        return high, measure(high)[0]
    if least_entropy is None and not flat(low):
        return low, measure(low)[0]
    for _ in range(rounds):
        middle = (low + high) / 2
        low, high = (middle, high) if flat(middle) else (low, middle)
        if high - low < 1e-6:
            break
    power = high if least_entropy is None else low
    return power, measure(power)[0]


def mix_sources(df: DataFrame, stages: Stages, most_repeats: float | None = None,
                least_entropy: float | None = None, budget: float | None = None,
                blocks: int = 1024, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """Repeat or cut each source so that the tokens per source meet the weights.

    Tokens are words plus one for the end. ``budget`` is the size of the mixture in tokens; by
    default it is the least at which every row occurs once. Returns the rows of ``df``, each as
    often as it is used, with ``mix_epoch`` (0 for the first use), ``mix_block`` (blocks in training
    order) and ``mix_weight`` (its source's weight).

    Every use of a source deals its rows to ``blocks`` blocks by a hash of id and use: a
    permutation of blocks. The last use takes whole blocks up to the budget, then single rows of the
    next block, so each source is off its budget by less than one row. Rows with the same id
    share a place and are kept or cut together. NULL sources form a source of their own;
    NULL texts count one token; an empty table gives an empty mixture.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+"))
    rows = df.withColumns({
        "__source": F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")),
        "__key": F.xxhash64(F.col(id_col))})
    sizes = stages.store(rows.groupBy("__source", "__key")
                         .agg(F.sum(words.cast("long") + 1).alias("tokens")))
    sources = stages.store(sizes.groupBy("__source").agg(F.sum("tokens").alias("own")))
    total = sources.agg(F.sum("own")).first()[0] or 1
    shares = sources.withColumn("share", F.col("own") / total)
    power, norm = mixture_weights(shares, most_repeats, least_entropy)
    shares = shares.withColumn("__weight", F.pow("share", F.lit(power)) / norm)
    if budget is None:
        budget = shares.agg(F.max(F.col("own") / F.col("__weight"))).first()[0] or 0.0
    # A source used n.f times: n whole uses, then rows worth f of its tokens.
    uses = F.round(F.col("__weight") * budget / F.col("own"), 9)
    plan = shares.select("__source", "__weight", F.floor(uses).cast("int").alias("__whole"),
                         ((uses - F.floor(uses)) * F.col("own")).cast("long").alias("__rest"))

    def block(epoch: Column) -> Column:
        return F.pmod(F.xxhash64("__key", epoch), F.lit(blocks)).cast("int")

    partly = (sizes.join(plan.filter("__rest > 0"), "__source")
              .withColumn("__block", block(F.col("__whole"))))
    stacked = Window.partitionBy("__source").orderBy("__block")
    edge = (partly.groupBy("__source", "__block", "__rest").agg(F.sum("tokens").alias("height"))
            .withColumn("room", F.col("__rest") - F.sum("height").over(stacked) + F.col("height"))
            .filter("room > 0"))
    whole = F.col("room") >= F.col("height")
    ends = edge.groupBy("__source").agg(
        F.max(F.when(whole, F.col("__block"))).alias("__full"),
        F.max(F.when(~whole, F.col("__block"))).alias("__cut"))
    in_block = Window.partitionBy("__source").orderBy("__key")
    last = (partly.join(edge.filter(~whole).select("__source", "__block", "room"),
                        ["__source", "__block"])
            .withColumn("filled", F.sum("tokens").over(in_block)).filter("filled <= room")
            .groupBy("__source").agg(F.max("__key").alias("__last")))
    plan = stages.store(plan.join(ends, "__source", "left").join(last, "__source", "left"))

    own = block(F.col("__whole"))
    again = (own <= F.col("__full")) | ((own == F.col("__cut")) & (F.col("__key") <= F.col("__last")))
    times = F.col("__whole") + F.when(again, 1).otherwise(0)
    epoch = F.col("mix_epoch")
    kept = [c for c in df.columns if c not in ("mix_epoch", "mix_block", "mix_weight")]
    return (rows.select(*kept, "__source", "__key").join(plan, "__source")
            .withColumn("__times", times).filter("__times > 0")
            .withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.col("__times") - 1)))
            .select(*kept, "mix_epoch", (epoch * blocks + block(epoch)).alias("mix_block"),
                    F.col("__weight").alias("mix_weight")))
