"""Operator cases on small hand-made rows, including odd ones (NULLs, ties, repeats)."""

import datetime as dt

from pyspark.sql import functions as F

from etlkit.functions import (compact_number, json_number, kelvin_to_celsius, lenient_float,
                              lenient_int, months_to_years, range_bucket, threshold_class)
from etlkit.operators.ordered import blocked_ordered, fill_down, ordered_concat
from etlkit.operators.profiling import infer_types, missing_profile
from etlkit.plans import players, tickets


def test_fill_down_within_sheets(spark):
    rows = [("a", 1, None), ("a", 2, "E1"), ("a", 3, None), ("a", 4, None), ("a", 5, "E2"),
            ("b", 1, None), ("b", 2, "E3"), ("b", 3, None)]
    df = spark.createDataFrame(rows, "sheet string, row_no long, id string")
    for block in (1, 2, 1000):
        out = {(r.sheet, r.row_no): r.id for r in
               fill_down(df, ["id"], ["sheet"], "row_no", block_rows=block).collect()}
        assert out == {("a", 1): None, ("a", 2): "E1", ("a", 3): "E1", ("a", 4): "E1",
                       ("a", 5): "E2", ("b", 1): None, ("b", 2): "E3", ("b", 3): "E3"}


def test_blocked_carry_matches_single_window(spark):
    import random
    rnd = random.Random(7)
    rows = [(rnd.choice([1, 2, 3]), t, rnd.choice([None, None, "x", "y"])) for t in range(300)]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    expected = {}
    for k in (1, 2, 3):
        last, seq = None, [r for r in rows if r[0] == k]
        for i, (_, t, v) in enumerate(seq):
            last = v if v is not None else last
            nxt = seq[i + 1][1] if i + 1 < len(seq) else None
            expected[(k, t)] = (last, nxt)
    for width in (1, 7, 1000):
        staged = df.withColumn("blk", F.floor(F.col("t") / width))
        got = blocked_ordered(staged, ["k"], "blk", [F.col("t")], carry=["v"], lead=["t"])
        assert {(r.k, r.t): (r.v__carried, r.t__next) for r in got.collect()} == expected


def test_blocks_are_summed_up_without_grouping_their_rows(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 9, None)], "k long, t long, v string").withColumn("blk", F.floor(F.col("t") / 5))
    out = blocked_ordered(df, ["k"], "blk", [F.col("t")], carry=["v"], lead=["t"], prev_carried=True)
    assert {(r.t, r.v__carried, r.t__next, r.v__prev, r["__has_prev"]) for r in out.collect()} == {
        (1, "a", 9, None, False), (9, "a", None, "a", True)}
    assert "Aggregate" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_run_starts_match_a_single_window(spark):
    import random
    rnd = random.Random(3)
    rows = [(k, t, rnd.choice([None, None, "", "x", "y"])) for k in range(6) for t in range(0, 200, rnd.choice([1, 3]))]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    expected = {}
    for k in range(6):
        state, since = None, None
        for _, t, v in sorted((r for r in rows if r[0] == k), key=lambda r: r[1]):
            now = v if v is not None else state or ""
            if now != state:
                state, since = now, t
            expected[k, t] = since
    for width in (1, 7, 1000):
        staged = df.withColumn("blk", F.floor(F.col("t") / width))
        got = blocked_ordered(staged, ["k"], "blk", [F.col("t")], carry=["v"], lead=["t"], prev_carried=True,
                              since=("v", "t", ""))
        assert {(r.k, r.t): r.v__since for r in got.collect()} == expected


def test_ordered_concat_two_levels_keeps_order(spark):
    rows = [(1, i, i // 3, f"e{i}") for i in range(10)] + [(1, 99, 33, None)]
    df = spark.createDataFrame(rows, "k long, o long, b long, v string")
    one = ordered_concat(df, ["k"], "v", ["o"], " || ").first()["joined"]
    two = ordered_concat(df, ["k"], "v", ["o"], " || ", block="b").first()["joined"]
    assert one == two == " || ".join(f"e{i}" for i in range(10))


def test_lenient_casts(spark):
    vals = ["159.5", " 23 ", "27.0", "150lbs", "n/a", "€12.3M", "3250000000", "2019-07-01",
            "-7.9", ".5", "5'9\"", None, ""]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [(r.i, r.f) for r in df.select(lenient_int("v").alias("i"),
                                         lenient_float("v").alias("f")).collect()]
    ints = [g[0] for g in got]
    assert ints == [159, 23, 27, None, None, None, None, None, -7, 0, None, None, None]
    assert got[0][1] == 159.5 and got[10][1] is None


def test_age_buckets_and_legacy(spark):
    df = spark.createDataFrame([(19,), (20,), (29,), (30,), (35,), (36,), (None,)], "age int")
    normal = [r[0] for r in df.select(range_bucket("age", players.AGE_EDGES,
                                                   players.AGE_LABELS)).collect()]
    legacy = [r[0] for r in df.select(range_bucket("age", players.AGE_EDGES, players.AGE_LABELS,
                                                   null_label="36+")).collect()]
    assert normal == ["0-19", "20-29", "20-29", "30-35", "30-35", "36+", None]
    assert legacy[-1] == "36+"


def test_weather_numbers(spark):
    # Made-up provider bodies, including broken and mistyped ones.
    bodies = ['{"fact":{"temp":-3}}', '{"main":{"temp":288.15}}', '{"main":{"temp":288.14}}',
              '{"cod":401}', '{"fact":{"temp":"15"}}', '{"fact":{"te', None]
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    out = df.select(json_number("b", ["fact", "temp"]).alias("y"),
                    kelvin_to_celsius(json_number("b", ["main", "temp"])).alias("o")).collect()
    assert [r.y for r in out] == [-3.0, None, None, None, None, None, None]
    assert [r.o for r in out][:3] == [None, 15.0, 14.99]
    t = spark.createDataFrame([(15.0,), (14.99,), (-0.5,), (None,)], "t double")
    assert [r[0] for r in t.select(threshold_class("t", 15, "warm", "cold")).collect()] == \
        ["warm", "cold", "cold", None]
    n = spark.createDataFrame([(-7.0,), (14.5,), (-6.37,), (None,), (0.0,)], "t double")
    assert [r[0] for r in n.select(compact_number("t")).collect()] == \
        ["-7", "14.5", "-6.37", "n/a", "0"]
    y = spark.createDataFrame([(3,), (6,), (9,)], "p int")
    assert [r[0] for r in y.select(months_to_years("p")).collect()] == [0.2, 0.5, 0.8]


def test_profiles(spark):
    df = spark.createDataFrame([("1", None), ("", "x"), (" NaN ", "  "), ("2.5", "03-01-2024 10:00:00")],
                               "a string, b string")
    prof = missing_profile(df).first()
    assert (prof.a, prof.b) == (2, 1)
    types = {r.col_name: r.data_type for r in infer_types(df.filter("a <> ''")).collect()}
    assert types["a"] == "string"
    only_ts = spark.createDataFrame([("03-01-2024 10:00:00",), (None,)], "c string")
    assert infer_types(only_ts).first().data_type == "timestamp"


def _log(spark, rows):
    return spark.createDataFrame(rows, "objectid long, restime long, fieldname string, "
                                       "fieldvalue string")


# Made-up ticket log rows.
GOLDEN_LOG = [(1, 1706706000, "status", "Зарегистрирован"), (1, 1706707800, "gname2", "L1"),
              (1, 1706707800, "status", "Назначен"), (1, 1706707800, "status", "Назначен"),
              (1, 1706709600, "priority", "high"), (1, 1706715000, "GNAME2", "L2"),
              (1, 1706778000, "status", "Закрыт"), (2, 1706706000, "gname2", "L1"),
              (2, 1706709600, "status", "Отложен")]


def test_timeline_golden_case(spark):
    tl = tickets.build_timeline(_log(spark, GOLDEN_LOG)).orderBy("ticket_id", "restime").collect()
    got = [(r.ticket_id, r.duration_h, r.status, r.group_name, r.assigned) for r in tl]
    assert got == [(1, 0.5, "Зарегистрирован", "", None), (1, 2.0, "Назначен", "L1", 1),
                   (1, 17.5, "Назначен", "L2", 1), (1, None, "Закрыт", "L2", None),
                   (2, 1.0, "", "L1", 1), (2, None, "Отложен", "L1", None)]
    hist = {r.ticket_id: r.history for r in
            tickets.history_from_labels(tickets.label_rows(tickets.build_timeline(
                _log(spark, GOLDEN_LOG)))).collect()}
    assert hist[1] == ("31.01.2024 13.00 | З |  || 31.01.2024 13.30 | Н | L1 || "
                       "31.01.2024 15.30 | Н | L2 || 01.02.2024 09.00 | ЗТ | L2")
    assert hist[2] == "31.01.2024 13.00 |  | L1 || 31.01.2024 14.00 | Отложен | L1"


def test_two_statuses_in_one_second(spark):
    rows = [(5, 100, "status", "B"), (5, 100, "Status", "A"), (5, 100, "gname2", None),
            (5, 200, "status", None)]
    tl = tickets.build_timeline(_log(spark, rows)).orderBy("restime", "raw_status").collect()
    assert [(r.restime, r.status, r.group_name, r.assigned, r.duration_h) for r in tl] == [
        (100, "A", "", 1, 0.0), (100, "B", "", 1, 100 / 3600), (200, "B", "", None, None)]


def test_timeline_independent_of_block_width(spark):
    log = _log(spark, GOLDEN_LOG + [(1, 1706800000 + i * 977, "status", s)
                                    for i, s in enumerate(["Решен", None, "В работе"] * 5)])
    base = {tuple(r) for r in tickets.build_timeline(log).select(*tickets.TIMELINE_COLUMNS).collect()}
    for width in (60, 3600, 10 ** 9):
        other = tickets.build_timeline(log, block_seconds=width).select(*tickets.TIMELINE_COLUMNS)
        assert {tuple(r) for r in other.collect()} == base


def test_job_dates_are_utc(spark):
    tl = tickets.build_timeline(_log(spark, GOLDEN_LOG[:1])).first()
    assert tl.status_time == dt.datetime(2024, 1, 31, 13, 0)
