"""Streams after a restart, with and without new files. Responses are made up for the tests."""

import datetime as dt
import time

import pytest

from etlkit.plans import weather
from etlkit.sources.http import paced
from etlkit.streaming import overdue

SCHEMA = ("response_id long, run_id long, city string, service string, fetched_at timestamp, "
          "landed_at timestamp, body string")
START = dt.datetime(2024, 5, 1, 10)


def response(number, minute, landed_after=1.0, temp=20, city="A"):
    fetched = START + dt.timedelta(minutes=minute, microseconds=900_000)
    return (number, number, city, "Yandex", fetched, fetched + dt.timedelta(seconds=landed_after),
            f'{{"fact":{{"temp":{temp}}}}}')


@pytest.fixture()
def landing(spark, scratch_dir):
    """A function that lands files one by one, and the folder they land in."""
    def land(name, rows, schema=SCHEMA):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/in/{name}")
    return land, f"{scratch_dir}/in/*/*.parquet", scratch_dir


def run(job, spark, landing):
    _, files, folder = landing
    schema = spark.createDataFrame([], SCHEMA).schema
    out = job(spark, files, schema, f"{folder}/sink", f"{folder}/checkpoint", files_per_batch=1)
    return sorted(tuple(r) for r in out.collect())


def test_late_responses_repair_their_hours_once(spark, scratch_dir):
    table = f"{scratch_dir}/hours"
    hours = "city string, hour timestamp, readings long, avg_temp double"
    old = START - dt.timedelta(days=3)
    weather.write_hours(spark.createDataFrame([("A", START, 1, 10.0), ("B", START, 1, 5.0), ("A", old, 9, 1.0)], hours), table)
    rows = [response(1, 0, temp=10), response(2, 5, landed_after=3601, temp=20),
            response(2, 5, landed_after=3601, temp=20), response(3, 0, temp=5, city="B"),
            response(4, 60, landed_after=9999, temp=7)]
    responses = spark.createDataFrame(rows, SCHEMA)
    later = START + dt.timedelta(hours=1)

    def repair():
        return {tuple(r) for r in weather.repair_late_hours(spark, responses, table).select(
            "city", "hour", "readings", "avg_temp", "old_readings", "old_avg_temp").collect()}
    assert repair() == {("A", START, 2, 15.0, 1, 10.0), ("A", later, 1, 7.0, 0, None)}
    stored = {tuple(r) for r in weather.stored_hours(spark, table).collect()}
    assert stored == {("A", START, 2, 15.0), ("A", later, 1, 7.0), ("B", START, 1, 5.0), ("A", old, 9, 1.0)}
    assert spark.read.parquet(table).count() == len(stored)
    assert repair() == {("A", START, 2, 15.0, 2, 15.0), ("A", later, 1, 7.0, 1, 7.0)}
    assert {tuple(r) for r in weather.stored_hours(spark, table).collect()} == stored


def test_merging_in_two_steps_gives_the_latest_readings(spark, scratch_dir):
    rows = [response(1, 0, temp=1), response(2, 10, temp=2), response(3, 5, landed_after=2000, temp=3),
            response(4, 20, temp=4, city="B")]
    tables = f"{scratch_dir}/tables"
    for known in (2, 4):
        spark.createDataFrame(rows[:known], SCHEMA).write.mode("overwrite").parquet(
            f"{tables}/weather_responses.parquet")
        out = weather.weather_latest_merge(spark, tables, f"{scratch_dir}/latest")
    assert {(r.city, r.response_id, r.temperature) for r in out.collect()} == {("A", 2, 2.0), ("B", 4, 4.0)}


def test_a_poll_keeps_errors_and_writes_one_message(spark, scratch_dir):
    spark.createDataFrame([("A", 1.5, -2.0)], "city string, lat double, lon double").write.parquet(
        f"{scratch_dir}/weather_cities.parquet")
    fetchers = {"Yandex": lambda row: (200, '{"fact":{"temp":7}}'), "OpenWeather": lambda row: (401, '{"cod":401}')}
    out = weather.weather_poll_job(spark, scratch_dir, fetchers, f"{scratch_dir}/out")
    assert {(r.service, r.body, r.temperature, r.url.split("?")[1]) for r in out.collect()} == {
        ("Yandex", '{"fact":{"temp":7}}', 7.0, "lat=1.500000&lon=-2.000000"),
        ("OpenWeather", '{"cod":401}', None, "lat=1.500000&lon=-2.000000")}
    messages = spark.read.parquet(f"{scratch_dir}/out/*/messages").collect()
    assert len(messages) == 1 and messages[0].message.count("\n") == 2


LOG = "objectid long, restime long, fieldname string, fieldvalue string"
MINUTE = 60


def test_overdue_stays_are_reported_once_and_withdrawn(spark, landing):
    land, files, folder = landing
    schema = spark.createDataFrame([], LOG).schema
    limits = spark.createDataFrame([("new", 10), ("work", 100), ("done", None)], "status string, limit_minutes int")

    def reports():
        out = overdue.watch_overdue(spark, files, schema, limits, f"{folder}/store", f"{folder}/checkpoint")
        return sorted((r.ticket_id, int(r.since.timestamp()) // MINUTE, int(r.overdue_at.timestamp()) // MINUTE,
                       r.status, r.group_name) for r in out.collect())

    def steps():
        return sorted((r.ticket_id, r.step) for r in spark.read.parquet(f"{folder}/store/reports").collect())
    land("1", [(1, 0, "status", "new"), (1, 5 * MINUTE, "gname2", "L1"), (2, 0, "status", "new"),
               (2, 10 * MINUTE, "status", "done")], LOG)
    assert reports() == []
    # Only the clock moves, by a change of another ticket's comment: ticket 1 still waits.
    land("2", [(3, 11 * MINUTE, "comment", "hello")], LOG)
    late = [(1, 0, 10, "new", "L1")]
    assert reports() == late and reports() == late and steps() == [(1, 1)]
    # Ticket 1 moves on, which changes nothing about the report; ticket 2 comes up through a late row.
    land("3", [(1, 20 * MINUTE, "status", "done"), (2, -5 * MINUTE, "status", "new")], LOG)
    assert reports() == [*late, (2, -5, 5, "new", "")] and steps() == [(1, 1), (2, 1)]
    # A late row shows that ticket 1 was in work all along.
    land("4", [(1, 8 * MINUTE, "status", "work")], LOG)
    assert reports() == [(2, -5, 5, "new", "")] and steps() == [(1, -1), (1, 1), (2, 1)]


def test_overdue_log_of_a_batch_is_stored_in_few_files(spark, landing):
    land, files, folder = landing
    schema = spark.createDataFrame([], LOG).schema
    limits = spark.createDataFrame([("new", 10)], "status string, limit_minutes int")
    land("1", [(i, i * MINUTE, "status", "new") for i in range(200)], LOG)
    out = overdue.watch_overdue(spark, files, schema, limits, f"{folder}/store", f"{folder}/checkpoint")
    assert out.count() == 189
    assert len(spark.read.parquet(f"{folder}/store/log").inputFiles()) == 1


def test_requests_keep_their_distance():
    times = []
    fetch = paced(lambda row: times.append((row["service"], time.monotonic())), 20, "service")
    for i in range(8):
        fetch({"service": "ab"[i % 2]})
    for service in "ab":
        own = [t for s, t in times if s == service]
        assert min(b - a for a, b in zip(own[:-1], own[1:])) > 0.045
    assert times[-1][1] - times[0][1] < 0.3
