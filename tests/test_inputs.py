"""Edges of the parsers and readers. All bodies, workbooks and numbers are made up for the tests."""

import datetime as dt
import io
import urllib.error
import urllib.request
import zipfile

import pytest
from pyspark.sql import functions as F

from etlkit.functions import format_utc, json_number, utc_date
from etlkit.functions.casting import lenient_int
from etlkit.operators.ordered import fill_down
from etlkit.plans import tickets, weather
from etlkit.sources import csv
from etlkit.sources.http import url_get


@pytest.mark.parametrize("text,number", [
    ("26.9999999", 26), ("2147483647.9999999", 2147483647), ("-2147483648.5", -2147483648), ("27\n", None),
    ("2147483648", None), (" 27.0 ", 27), ("-.5", 0), ("+3", 3), ("5.", 5), ("", None), ("1e3", None),
    ("99999999999999999999999999999999999999999999.1", None), (None, None)])
def test_integers_are_cut_not_rounded(spark, text, number):
    assert spark.createDataFrame([(text,)], "t string").select(lenient_int("t")).first()[0] == number


@pytest.mark.parametrize("body,number", [
    ('{"fact":{"temp":12}}', 12.0), ("{'fact':{'temp':12}}", None), ('{"fact":{"temp":12}} trailing', None),
    ('{"fact":{"temp":12}}, {}', None), ('{"fact":{"temp":"12"}}', None), ('{"fact":{"temp":12', None),
    ('{"fact":{"temp":-1.5}, "x":[1]}', -1.5), ("", None), (None, None), ('{"cod":401}', None)])
def test_json_has_to_be_valid(spark, body, number):
    row = spark.createDataFrame([(body,)], "b string").select(json_number("b", ["fact", "temp"])).first()
    assert row[0] == number


def test_times_print_in_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(F.timestamp_seconds(F.lit(1710037800)).alias("t")).select(
            format_utc("t", "dd.MM.yyyy HH.mm"), utc_date("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("10.03.2024 02.30", dt.date(2024, 3, 10))


def test_fill_keeps_rows_without_key_or_ordinal(spark):
    rows = [(None, 1, "a"), (None, 2, None), ("k", None, None), ("k", 1, "b"), ("k", 2, None)]
    out = fill_down(spark.createDataFrame(rows, "k string, n int, v string"), ["v"], ["k"], "n").collect()
    assert {tuple(r) for r in out} == {(None, 1, "a"), (None, 2, "a"), ("k", None, None), ("k", 1, "b"),
                                       ("k", 2, "b")}


def workbook(path, sheet, settings=""):
    """A minimal workbook written by hand, without optional references."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}">{settings}<sheets>'
                                      '<sheet name="S" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" '
                                                 'Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {main}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
                                    "</cellXfs></styleSheet>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {main}><sheetData>{sheet}</sheetData></worksheet>")


SHEET = ('<row><c t="str"><v>a</v></c><c t="str"><v>day</v></c></row>'
         '<row><c><v>1</v></c><c s="1"><v>10</v></c></row>'
         '<row r="5"><c r="B5" s="1"><v>11</v></c></row>')


def test_requests_encode_values_and_keep_error_bodies(monkeypatch):
    asked = []

    def answer(request, timeout):
        asked.append(request.full_url)
        if "Minsk" in request.full_url:
            raise urllib.error.URLError("no network in tests")
        raise urllib.error.HTTPError(request.full_url, 429, "busy", {}, io.BytesIO(b'{"cod":"429"}'))
    monkeypatch.setattr(urllib.request, "urlopen", answer)
    fetch = url_get("https://example.invalid/?q={city}")
    assert fetch({"city": "New York"}) == (429, '{"cod":"429"}')
    assert fetch({"city": "Minsk"}) == (None, None)
    assert asked[0].endswith("q=New%20York")
    assert set(weather.provider_fetchers("k", "k")) == {"Yandex", "OpenWeather"}


def test_a_limit_runs_out_on_one_row_of_a_stay(spark):
    hour = 3600
    log = spark.createDataFrame([
        (1, 0, "status", "new"), (1, 0, "gname2", "L1"), (1, 2 * hour, "gname2", "L2"), (1, 9 * hour, "status", "done"),
        (2, 0, "status", "new"), (2, 3 * hour, "status", "done"), (2, 4 * hour, "status", "new"),
        (3, 0, "status", "new")], "objectid long, restime long, fieldname string, fieldvalue string")
    limits = spark.createDataFrame([("new", 180), ("done", None)], "status string, limit_minutes int")
    out = tickets.breaches_of(tickets.build_timeline(log, neighbours=True), limits).collect()
    assert [(r.ticket_id, r.group_name, r.over_at) for r in out] == [(1, "L2", 3 * hour)]


def test_breaches_build_the_timeline_once_for_rows_and_once_for_days(spark):
    log = spark.createDataFrame([(1, 0, "status", "new"), (1, 9000, "status", "done"), (None, 5, "status", "new"),
                                 (2, 0, "gname2", None), (2, 60, "status", None), (2, 60, "status", "new"),
                                 (2, 60, "status", "new"), (2, 200_000, "gname2", "L1")],
                                "objectid long, restime long, fieldname string, fieldvalue string")
    limits = spark.createDataFrame([("new", 1), ("", 0)], "status string, limit_minutes int")
    out = tickets.breaches_of(tickets.build_timeline(log, neighbours=True), limits)
    assert {(r.ticket_id, r.status, r.status_since, r.over_at, r.group_name) for r in out.collect()} == {
        (1, "new", 0, 60, ""), (2, "", 0, 0, ""), (2, "new", 60, 120, "")}
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_set(") == 4


def test_only_files_with_fields_over_lines_are_read_whole(spark, scratch_dir):
    rows = [("1", 'say ""hi""', ""), ("2", None, "a,b")]
    plain, broken = (spark.createDataFrame(own, "id string, a string, b string")
                     for own in (rows, [*rows, ("3", "two\nlines", " x ")]))
    for name, df in (("plain", plain), ("broken", broken)):
        csv.csv_write(df.coalesce(1), f"{scratch_dir}/{name}")
        assert csv.has_fields_over_lines(spark, f"{scratch_dir}/{name}") == (name == "broken")
        assert set(csv.csv_scan(spark, f"{scratch_dir}/{name}").collect()) == set(df.collect())
