"""Searches and summaries against brute force. Names, bodies and responses are made up for the tests."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from etlkit.functions.jsonfields import walk_json
from etlkit.operators import dependencies
from etlkit.operators.dependencies import exceptions_of
from etlkit.operators.matching import within_edits
from etlkit.operators.ordered import blocked_running_sum
from etlkit.plans import players, tickets, weather
from etlkit.plans.reference_sql import reference_sql
from tests.conftest import assert_same_rows, data_dir, duck_rows


def test_no_set_is_tried_for_a_column_that_nothing_determines(spark, monkeypatch):
    tried = []

    def counted(rows, tests, count_col):
        tried.extend(tests)
        return exceptions_of(rows, tests, count_col)
    monkeypatch.setattr(dependencies, "exceptions_of", counted)
    # Every combination of five bits and their number: the bits say nothing about each other.
    cols = [*"abcde", "all"]
    rows = spark.createDataFrame([(*map(int, f"{i:05b}"), i, 1) for i in range(32)], [*cols, "n"])
    found = set(dependencies.determinants(rows, cols, 0, "n"))
    assert found == {(("all",), c, 0) for c in "abcde"} | {(tuple("abcde"), "all", 0)}
    assert not [own for own, other in tried if other != "all" and len(own) in (2, 3)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_texts_meet_in_a_join_that_is_never_broadcast(spark):
    texts = ["".join(t) for size in range(6) for t in product("ab", repeat=size)]
    names = spark.createDataFrame([("k", t, i) for i, t in enumerate(texts)], "key string, text string, id int")
    for most in (1, 2, 3):
        near = within_edits(names, ["key"], "text", "id", most)
        expected = {(i, j) for i, j in combinations(range(len(texts)), 2) if edits(texts[i], texts[j]) <= most}
        assert {tuple(sorted(pair)) for pair in near.collect()} == expected
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()


def test_probable_duplicates_equal_comparing_all_pairs(spark, scratch_dir):
    rows = [("1", "Anna Berg", "X"), ("2", " anna berk ", "x"), ("3", "Ana Brk", "X"), ("4", "Anna Berg", "Y"),
            ("5", "Żółć", "X"), ("6", "żó", "X"), ("7", "", "X"), ("8", "ab", "X"), ("9", None, "X"), ("10", "Anna Berg", None),
            ("11", "Anna Berg", "Y"), ("12", "nothing alike", "X"), ("12", "nothing alik", "X"), ("13", "ba Anna Berg", "X")]
    _, sample = duck_rows("SELECT id, name, nationality FROM players_raw", data_dir("sf0.001"))
    rows += [(f"p{i}", n, c) for i, n, c in sample]
    spark.createDataFrame(rows, "id string, name string, nationality string").write.parquet(
        f"{scratch_dir}/players_raw.parquet")
    spelled = [(i, n.lower().strip(" "), c.lower()) for i, n, c in rows if n is not None and c is not None]
    group = {i: i for i, _, _ in spelled}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    matched = set()
    for (i, a, c), (j, b, d) in combinations(sorted(set(spelled)), 2):
        if i != j and c == d and abs(len(a) - len(b)) < 3 and edits(a, b) <= 2:
            matched |= {i, j}
            group[max(top(i), top(j))] = min(top(i), top(j))
    found = players.player_probable_duplicates(spark, scratch_dir).collect()
    assert found and sorted(tuple(r) for r in found) == sorted((i, top(i)) for i in matched)


def test_paths_of_a_body():
    body = '{"a": [1, "x", {"b": null}], "a.b": true, "c": 1, "c": {"é\\u0020": [[]]}}'
    assert walk_json(body) == {
        ("$", "object"), ("$.a", "array"), ("$.a[*]", "number"), ("$.a[*]", "string"), ("$.a[*]", "object"),
        ("$.a[*].b", "null"), ("$.a.b", "boolean"), ("$.c", "object"), ("$.c.é ", "array"), ("$.c.é [*]", "array")}
    assert walk_json(" 5 ") == {("$", "number")}
    for broken in (None, "", "{", '{"a":1} x', "NaN", "[" * 100_000, "{'a':1}"):
        assert walk_json(broken) == set()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_field_inventory_counts_each_response_once(spark, scale):
    folder = data_dir(scale)
    _, rows = duck_rows("SELECT DISTINCT response_id, service, body, CAST(fetched_at AS DATE) FROM weather_responses",
                        folder)
    total, seen = Counter(r[1] for r in rows), defaultdict(list)
    for _, service, body, day in rows:
        for path, kind in walk_json(body):
            seen[service, path, kind].append(day)
    expected = [(*key, len(days), len(days) / total[key[0]], min(days), max(days)) for key, days in seen.items()]
    found = weather.provider_field_inventory(spark, folder).collect()
    assert {tuple(r) for r in found} == set(expected) and len(found) == len(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reach_is_close_to_the_distinct_count(spark, scale, scratch_dir):
    folder = data_dir(scale)
    days = "CAST(date_trunc('{0}', status_time) AS DATE)"
    parts = [f"SELECT group_name, '{p}' AS period, {days.format(p)} AS starts_on, count(DISTINCT ticket_id) AS n "
             f"FROM t GROUP BY ALL" for p in ("month", "quarter", "year")]
    _, rows = duck_rows(f"WITH t AS (SELECT * FROM ({reference_sql('shared_ticket_timeline')}) x WHERE assigned = 1) "
                        + " UNION ALL ".join(parts), folder)
    exact = {tuple(r[:3]): r[3] for r in rows}
    found = {tuple(r[:3]): r[3] for r in tickets.group_reach_by_period(spark, folder, scratch_dir).collect()}
    assert set(found) == set(exact)
    for key, n in exact.items():
        assert found[key] == n if n < 100 else abs(found[key] - n) <= 0.05 * n


def test_running_sum_over_blocks(spark):
    rows = [("a" if i % 3 else "b", i, i // 7, i % 5 - 2) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, at int, block int, n int")
    totals, expected = Counter(), set()
    for key, at, _, n in rows:
        totals[key] += n
        expected.add((key, at, totals[key]))
    assert {(r.k, r.at, r.total) for r in blocked_running_sum(df, ["k"], "block", ["at"], "n").collect()} == expected


SCHEMA = ("response_id long, run_id long, city string, service string, fetched_at timestamp, "
          "landed_at timestamp, body string")
