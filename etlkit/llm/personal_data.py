"""Find personal data: fixed patterns first, then wider candidates judged by boosted trees.

All of it is built from column expressions, so a text never leaves its row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlkit.llm.common import Stages

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"

# The lookbehinds only spare the engine starts within a run that it has already refused.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Wider patterns, several of which may claim the same characters.
WIDE = {
    "email": r"(?i)(?<![^\s])[^\s@()\[\]]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[a-z0-9-]++"
             r"(?: ?(?:\.|\(dot\)|\[dot\]) ?[a-z0-9-]++)*+",
    "ip": r"[0-9](?<![0-9]{2})[0-9]{0,2}(?:[.,:][0-9]{1,3}){3}(?![0-9])",
    "card": r"[0-9](?<![0-9]{2})(?:[ ./-]{0,2}[0-9]){11,19}(?![0-9])",
    "phone": r"\(?[0-9](?<![0-9]{2})(?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])",
}
CUES = {
    "email": r"(?i)mail|contact|write|reach|address",
    "ip": r"(?i)\bip\b|host|server|address|login|client",
    "card": r"(?i)card|visa|credit|debit|pay|iban|account",
    "phone": r"(?i)phone|tel|call|fax|mobile|cell|whatsapp",
}
OTHER_CUES = r"(?i)version|token|secret|key|order|isbn|doi|issue|page|id\b|date|hash|[=#\"']\s*$"


def pattern_matches(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as (start, end, value), in code points."""
    pieces = F.zip_with(F.split(text, pattern, -1),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        found = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.aggregate(F.filter(pieces, lambda p: p["value"].isNotNull()),
                       F.struct(F.lit(0).alias("at"), empty.alias("found")), step,
                       lambda done: done["found"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    number = F.reverse(digits(value))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, place, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def is_address(value: Column) -> Column:
    return F.forall(F.split(value, "[.,:]"), lambda part: F.coalesce(
        part.try_cast("int") <= 255, F.lit(False)))


def _valid(kind: str) -> Callable[[Column], Column]:
    return {"email": lambda m: F.lit(True),
            "ip": lambda m: is_address(m["value"]),
            "card": lambda m: passes_luhn(m["value"]),
            "phone": lambda m: F.length(digits(m["value"])).between(9, 15)}[kind]


def _may_hold(text: Column, kind: str, wide: bool = False) -> Column:
    """A cheap test that spares most texts the full pattern."""
    if kind == "email":
        return text.rlike(r"(?i)@|[(\[]at[)\]]") if wide else text.contains("@")
    return text.contains("+") if kind == "phone" and not wide else text.rlike("[0-9]")


def _none(kind: str = SPANS) -> Column:
    return F.array().cast(kind)


def base_spans(text: Column) -> Column:
    """Spans of the fixed patterns: by kind in the order of ``KINDS``, then by start."""
    text = F.coalesce(text, F.lit(""))

    def name(kind: str) -> Callable[[Column], Column]:
        return lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                                  m["end"].alias("end"))

    return F.concat(*(
        F.when(_may_hold(text, kind), F.transform(
            F.filter(pattern_matches(text, BASE[kind]), _valid(kind)), name(kind)).cast(SPANS))
        .otherwise(_none()) for kind in KINDS))


def without_overlap(spans: Column) -> Column:
    """Spans in order of their start, with those that overlap merged under the first one's kind."""
    def step(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["kind"].alias("kind"), last["start"].alias("start"),
                          F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when((F.size(done) > 0) & (span["start"] < F.get(done, F.size(done) - 1)["end"]),
                       F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))
    by_start = F.array_sort(spans, lambda a, b: F.when(a["start"] < b["start"], -1).when(
        a["start"] > b["start"], 1).otherwise(0))
    return F.aggregate(by_start, _none(), step)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; NULL stays NULL."""
    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(span["end"].alias("at"),
                        F.concat(done["out"], gap, F.lit("<"), span["kind"], F.lit(">")).alias("out"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        without_overlap(spans), start, step,
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))


def spans_text(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                        ",")


FEATURES = ("digits", "length", "marks", "luhn", "address", "glued", "dotted", "groups", "last",
            "cue", "other")
#: Other spellings of what the fixed patterns find, as (pattern, replacement) steps.
SPELLINGS = {
    "email": [[("@", " (at) ")], [("@", "[at]"), (r"\.(?=[^.]*$)", "[dot]")]],
    "ip": [[(r"\.", ",")], [(r"\.", ":")]],
    "card": [[("[ -]", ""), ("([0-9]{4})(?=[0-9])", "$1.")], [("[ -]", ""), ("([0-9]{4})(?=[0-9])", "$1/")]],
    "phone": [[(r"^\+", "")], [(r"^\+[0-9]{1,3}[ .-]+", ""), (r"^\+", "")], [(r"^\+", ""), ("[ -]", ".")]],
}


def candidates(text: Column) -> Column:
    """Overlapping candidates of all kinds with their format and context features.

    ``formal`` marks numbers that meet a fixed pattern's terms by themselves.
    """
    def describe(kind: str) -> Callable[[Column], Column]:
        def one(m: Column) -> Column:
            value, number = m["value"], digits(m["value"])
            first = F.greatest(m["start"] - 24, F.lit(0))
            before = F.substring(text, first + 1, m["start"] - first)
            after = F.substring(text, m["end"] + 1, F.lit(1))
            features = {
                "digits": F.length(number), "length": F.length(value),
                "marks": F.length(F.regexp_replace(value, r"[\w]", "")),
                "luhn": passes_luhn(value) if kind == "card" else F.lit(0),
                "address": is_address(value) if kind == "ip" else F.lit(0),
                "glued": before.rlike(r"\w$") | after.rlike(r"\w"),
                "groups": F.size(F.split(F.trim(value), "[^0-9]+")),
                "last": F.length(F.regexp_extract(value, "([0-9]+)$", 1)),
                "dotted": value.rlike(r"\w\.[a-zA-Z]{2,}$"), "cue": before.rlike(CUES[kind]),
                "other": before.rlike(OTHER_CUES)}
            formal = {"card": (F.length(number) >= 13) & passes_luhn(value),
                      "phone": before.endswith("+")}.get(kind, F.lit(False))
            return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                            formal.alias("formal"), *(features[f].cast("double").alias(f) for f in FEATURES))
        return one

    features = ",".join(f"{f}:double" for f in FEATURES)
    form = f"array<struct<kind:string,start:int,end:int,formal:boolean,{features}>>"
    return F.concat(*(F.when(_may_hold(text, kind, wide=True), F.transform(
        pattern_matches(text, WIDE[kind]), describe(kind)).cast(form)).otherwise(_none(form))
        for kind in KINDS))


@dataclass
class Detector:
    """Boosted trees as nested conditions, and the least score for each kind."""

    trees: dict[str, list[tuple[float, list]]]
    thresholds: dict[str, float]

    def score(self, kind: str, candidate: Column) -> Column:
        def value(node: list) -> Column:
            if len(node) == 1:
                return F.lit(node[0])
            feature, limit, low, high = node
            return F.when(candidate[FEATURES[feature]] <= limit, value(low)).otherwise(value(high))
        margin = sum((value(tree) * weight for weight, tree in self.trees[kind]), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    def accepts(self, candidate: Column) -> Column:
        chosen = F.lit(False)
        for kind in self.trees:
            chosen = F.when(candidate["kind"] == kind,
                            self.score(kind, candidate) >= self.thresholds[kind]).otherwise(chosen)
        return chosen


def _read_trees(description: str) -> list[tuple[float, list]]:
    """Weights and nodes from a fitted model's description of its trees."""
    lines = [line.strip() for line in description.splitlines()[1:] if line.strip()]

    def node() -> list:
        line = lines.pop(0)
        if line.startswith("Predict"):
            return [float(line.split(":")[1])]
        _, _, feature, _, limit = line.strip("()").replace("(", "").split()
        low = node()
        lines.pop(0)
        return [int(feature), float(limit), low, node()]

    trees = []
    while lines:
        trees.append((float(lines.pop(0).split("weight")[1].strip(" ):")), node()))
    return trees


def _in_context(text: Column, span: Column) -> Column:
    """A span's kind and value with the characters around it."""
    first = F.greatest(span["start"] - 24, F.lit(0))
    return F.struct(span["kind"].alias("kind"),
                    F.substring(text, first + 1, span["start"] - first).alias("before"),
                    F.substring(text, span["start"] + 1, span["end"] - span["start"]).alias("value"),
                    F.substring(text, span["end"] + 1, F.lit(8)).alias("after"))


def _respelled(values: DataFrame) -> DataFrame:
    """Candidates around each value of a base span once it is written in other ways.

    ``right`` tells those that are of the value's kind and cover just it.
    """
    def spellings(kind: str) -> Column:
        out = []
        for steps in SPELLINGS[kind]:
            changed = F.col("value")
            for pattern, new in steps:
                changed = F.regexp_replace(changed, pattern, new)
            out.append(changed)
        return F.array(*out)

    ways = F.coalesce(*(F.when(F.col("kind") == kind, spellings(kind)) for kind in KINDS))
    begin, one = F.length("before"), F.col("one")
    end = begin + F.length("value")
    return (values.withColumn("value", F.explode(ways))
            .withColumn("one", F.explode(candidates(F.concat("before", "value", "after"))))
            .filter((one["start"] < end) & (begin < one["end"]))
            .select("source", "one", ((one["kind"] == F.col("kind")) & (one["end"] == end)
                                      & one["start"].between(begin - 1, begin)).alias("right")))


def fit_detector(df: DataFrame, stages: Stages, text_col: str = "text", precision: float = 0.99,
                 trees: int = 8, depth: int = 3) -> Detector:
    """Fit one model per kind on what the fixed patterns find and on other spellings of it.

    A candidate counts as personal data if it ends where a validated base span ends. Each base span
    is also written in other ways, such as a phone number without "+" or an address with "(at)", so
    that the trees judge by format and context, not by what defines the fixed patterns. Formal
    numbers that the fixed patterns missed, mostly since they took in a neighbour, don't count. All
    candidates take part: those of one half of the texts fit the trees; those of the other half set
    the threshold, the lowest at which ``precision`` of the accepted are right. Candidates with the same
    features are one row that weighs as much as they do, so the fit stays small on any corpus. A kind
    with fewer than 20 candidates of either sort gets no model, so only its base spans are found.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = base_spans(text)
    found = stages.store(df.select(
        F.xxhash64(text).alias("source"), base.alias("base"), candidates(text).alias("wide"),
        F.transform(base, lambda span: _in_context(text, span)).alias("values")).filter("size(wide) > 0"))
    right = F.exists("base", lambda b: (b["kind"] == F.col("one.kind")) & (b["end"] == F.col("one.end"))
                     & (b["start"] <= F.col("one.start") + 1))
    as_written = found.select("source", "base", F.explode("wide").alias("one")).select(
        "source", "one", right.alias("right"))
    respelled = _respelled(found.select("source", F.inline("values")))
    each = as_written.union(respelled).filter("right or not one.formal").distinct().select(
        "one.*", F.col("right").cast("double").alias("label"),
        (F.xxhash64("source", F.lit(1)) % 2 == 0).alias("fits"))
    rows = stages.store(each.groupBy("kind", *FEATURES, "label", "fits").agg(
        F.count(F.lit(1)).cast("double").alias("weight")))
    detector = Detector({}, {})
    for kind in KINDS:
        own = rows.filter(F.col("kind") == kind)
        count = {r["label"]: r["n"] for r in own.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
        if min(count.get(0.0, 0), count.get(1.0, 0)) < 20:
            continue
        points = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(own)
        fit = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, weightCol="weight").fit(points.filter("fits"))
        detector.trees[kind] = _read_trees(fit.toDebugString)
        one = F.struct(*FEATURES)
        levels = (own.filter("not fits")
                  .groupBy(F.round(detector.score(kind, one), 3).alias("level"))
                  .agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n"))
                  .orderBy(F.desc("level")).collect())
        good = n = 0
        detector.thresholds[kind] = 2.0
        for level in levels:
            good, n = good + level["right"], n + level["n"]
            if good >= precision * n:
                detector.thresholds[kind] = level["level"] - 0.0005
    return detector


def find_spans(df: DataFrame, detector: Detector, text_col: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans`` (base spans and what the detector adds) to each row.

    Spans are (kind, start, end) in code points of the whole text, end exclusive, by kind and then
    start. An addition never overlaps a base span. NULL and empty texts have none; existing
    columns stay, but for those named like the new ones.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = df.withColumn("base_spans", base_spans(text))

    def is_new(one: Column) -> Column:
        return ~F.exists("base_spans", lambda b: (b["start"] < one["end"]) & (one["start"] < b["end"]))

    if not detector.trees:
        return base.withColumn("spans", F.col("base_spans"))
    more = F.transform(F.filter(candidates(text), lambda c: is_new(c) & detector.accepts(c)),
                       lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"),
                                          c["end"].alias("end"))).cast(SPANS)
    order = F.array(*map(F.lit, KINDS))

    def rank(s: Column) -> Column:
        return F.struct(F.array_position(order, s["kind"]), s["start"], s["end"])
    return base.withColumn("spans", F.when(F.size(more) == 0, F.col("base_spans")).otherwise(
        F.array_sort(F.concat("base_spans", more), lambda a, b: F.when(rank(a) < rank(b), -1).when(
            rank(a) > rank(b), 1).otherwise(0))))
