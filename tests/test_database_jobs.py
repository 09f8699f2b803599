"""Database loads and reads, and approximate quantiles. Responses are made up for the tests."""

import datetime as dt

import pytest

from etlkit.plans import tickets, weather
from etlkit.plans.reference_sql import reference_sql
from tests.conftest import data_dir, duck_rows


def test_keys_are_checked_before_a_database_is_needed(spark, scratch_dir, monkeypatch):
    at = dt.datetime(2024, 5, 1, 10)
    for name, cities in (("repeated", "AAB"), ("clean", "ABC")):
        rows = [(i, i, city, "Yandex", at, at, '{"fact":{"temp":5}}') for i, city in enumerate(cities)]
        spark.createDataFrame(rows, "response_id long, run_id long, city string, service string, fetched_at timestamp, "
                                    "landed_at timestamp, body string"
                              ).write.parquet(f"{scratch_dir}/{name}/weather_responses.parquet")
    # A cluster can't load the database inside the session's own process.
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    offending = weather.readings_keyed_reload(spark, f"{scratch_dir}/repeated")
    assert [tuple(r) for r in offending.collect()] == [(at, "Yandex", "A", 2)]
    with pytest.raises(ValueError, match="JDBC url"):
        weather.readings_keyed_reload(spark, f"{scratch_dir}/clean")


@pytest.mark.parametrize("job,key,value,rows", [
    (tickets.status_duration_quantiles_approx, "status", "duration_h", "shared_ticket_timeline"),
    (weather.city_temperature_quantiles_approx, "city", "temperature", "shared_weather_readings")],
    ids=["durations", "temperatures"])
def test_quantiles_lie_within_a_hundredth(spark, job, key, value, rows):
    folder = data_dir("sf0.001")
    _, found = duck_rows(f"SELECT {key}, list_sort(list({value})) FROM ({reference_sql(rows)}) r "
                         f"WHERE {value} IS NOT NULL GROUP BY {key}", folder)
    groups = dict(found)
    out = job(spark, folder).collect()
    assert {r[0] for r in out} == set(groups)
    for name, n, *quantiles in out:
        values = groups[name]
        assert n == len(values)
        for share, got in zip((0.5, 0.9), quantiles):
            at = [i for i, v in enumerate(values, 1) if abs(v - got) < 1e-9]
            slack = 0.01 * n + 1
            assert at and at[0] - slack <= share * n <= at[-1] + slack
