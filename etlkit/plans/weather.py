"""Weather jobs: unify two providers' raw responses into Celsius readings and report on them.

``weather_responses`` stores every provider response as raw JSON. 'Yandex'
sends Celsius in ``fact.temp``; 'OpenWeather' sends Kelvin in ``main.temp``.
A redelivered response repeats its whole row (same ``response_id``) and
counts once. Bodies are parsed before any shuffle, so only the few reading
columns move across the network.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etlkit.functions import (compact_number, format_utc, json_fields, json_number,
                              kelvin_to_celsius, threshold_class, truncate_seconds, utc_date)
from etlkit.operators.ordered import blocked_ordered
from etlkit.session import job_dir, read_table

CELSIUS_PROVIDER = "Yandex"
KELVIN_PROVIDER = "OpenWeather"
# Order of providers inside a notification message.
MESSAGE_PROVIDER_ORDER = [CELSIUS_PROVIDER, KELVIN_PROVIDER]
READING_KEY = ["date_time", "service", "city"]
WARM_THRESHOLD_C = 15
READING_COLUMNS = ["response_id", "service", "date_time", "city", "temperature"]


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_responses")


def temperature_c(service: Column, body: Column) -> Column:
    """Celsius temperature of one response; NULL when it carries no JSON number."""
    return (F.when(service == F.lit(CELSIUS_PROVIDER), json_number(body, ["fact", "temp"]))
            .when(service == F.lit(KELVIN_PROVIDER),
                  kelvin_to_celsius(json_number(body, ["main", "temp"]))))


def parse_responses(responses: DataFrame) -> DataFrame:
    """One reading per stored row (copies not yet removed), keeping run and times."""
    return responses.select(
        "response_id", "run_id", "service", "city", "fetched_at", "landed_at",
        truncate_seconds(F.col("fetched_at")).alias("date_time"),
        temperature_c(F.col("service"), F.col("body")).alias("temperature"))


def readings_of(responses: DataFrame) -> DataFrame:
    """One reading per distinct ``response_id`` (copies are identical rows)."""
    return parse_responses(responses).dropDuplicates(["response_id"])


def weather_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both providers' responses as (service, time to the second, city, Celsius)."""
    return readings_of(_responses(spark, tables_dir)).select(*READING_COLUMNS)


def with_temp_class(readings: DataFrame) -> DataFrame:
    return readings.withColumn("temp_class", threshold_class(F.col("temperature"),
                                                             WARM_THRESHOLD_C, "warm", "cold"))


def weather_class_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Classify readings as warm or cold and write each class to its own folder."""
    path = os.path.join(job_dir(spark, "weather_class_job", out_dir), "classified")
    classified = with_temp_class(readings_of(_responses(spark, tables_dir))).select(
        "response_id", "service", "city", "date_time", "temperature", "temp_class")
    classified.write.mode("overwrite").partitionBy("temp_class").parquet(path)
    return spark.read.parquet(path).select("response_id", "service", "city", "date_time",
                                           "temperature", "temp_class")


def messages_of(readings: DataFrame) -> DataFrame:
    """One notification text per (city, run_id), providers in a fixed order."""
    rank = F.coalesce(F.array_position(F.array(*[F.lit(p) for p in MESSAGE_PROVIDER_ORDER]),
                                       F.col("service")), F.lit(len(MESSAGE_PROVIDER_ORDER) + 1))
    line = F.concat(F.lit("\n"), F.col("service"), F.lit(": "),
                    compact_number(F.col("temperature")), F.lit(" degrees at "),
                    format_utc(F.col("date_time"), "yyyy-MM-dd HH:mm:ss"))
    entries = readings.select("city", "run_id", F.struct(
        rank.alias("r"), F.col("service").alias("s"), F.col("fetched_at").alias("f"),
        F.col("response_id").alias("i"), line.alias("line")).alias("e"))
    grouped = entries.groupBy("city", "run_id").agg(
        F.array_join(F.sort_array(F.collect_list("e")).getField("line"), "").alias("lines"))
    return grouped.select("city", "run_id",
                          F.concat(F.lit("Weather in "), F.col("city"), F.col("lines"))
                          .alias("message"))


def weather_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notification text per city and poll run with each provider's reading."""
    return messages_of(readings_of(_responses(spark, tables_dir)))


def provider_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: runs answered by both providers, mean signed and absolute difference."""
    r = readings_of(_responses(spark, tables_dir)).filter(F.col("temperature").isNotNull())
    per_run = r.groupBy("city", "run_id").agg(
        F.avg(F.when(F.col("service") == CELSIUS_PROVIDER, F.col("temperature"))).alias("a"),
        F.avg(F.when(F.col("service") == KELVIN_PROVIDER, F.col("temperature"))).alias("b"))
    diff = per_run.filter(F.col("a").isNotNull() & F.col("b").isNotNull()).withColumn(
        "d", F.col("a") - F.col("b"))
    return diff.groupBy("city").agg(F.count(F.lit(1)).alias("runs"),
                                    F.avg("d").alias("mean_diff"),
                                    F.avg(F.abs("d")).alias("mean_abs_diff"))


def weather_daily_city_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and UTC day: readings and min, max and mean temperature."""
    r = readings_of(_responses(spark, tables_dir)).filter(F.col("temperature").isNotNull())
    return r.groupBy("city", utc_date(F.col("date_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"), F.avg("temperature").alias("avg_temp"))


def provider_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider and UTC day: responses and the share without a temperature."""
    r = readings_of(_responses(spark, tables_dir))
    agg = r.groupBy("service", utc_date(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("temperature").isNull()).cast("bigint").alias("failed"))
    return agg.withColumn("fail_share", F.col("failed").cast("double") / F.col("responses"))


def city_temperature_quantiles_approx(spark: SparkSession, tables_dir: str,
                                      accuracy: int = 10000) -> DataFrame:
    """Per city: readings and approximate median and 90th percentile temperature."""
    r = readings_of(_responses(spark, tables_dir)).filter(F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", [0.5, 0.9], accuracy)
    return r.groupBy("city").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "city", "readings", F.col("q")[0].alias("p50_temp"), F.col("q")[1].alias("p90_temp"))


def weather_provider_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider and UTC day of the request: how long responses took to land, in seconds.

    Quantiles are lags that occur: the smallest that the given share of responses doesn't exceed.
    ``late`` counts what the streams drop.
    """
    r = _responses(spark, tables_dir).groupBy("response_id").agg(
        F.min(F.struct("landed_at", "fetched_at", "service")).alias("r")).select("r.*")
    lag = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")).alias("lag")

    def quantile(share: float) -> Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY lag)") / 1e6

    return r.select("service", utc_date(F.col("fetched_at")).alias("day"), lag).groupBy(
        "service", "day").agg(
        F.count(F.lit(1)).alias("responses"), quantile(0.5).alias("p50_s"),
        quantile(0.9).alias("p90_s"), quantile(0.99).alias("p99_s"),
        (F.max("lag") / 1e6).alias("max_s"),
        F.count_if(F.col("lag") > 3_600_000_000).cast("bigint").alias("late"))


def provider_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of neighbouring failed responses per provider, with its start, end and length.

    Failed responses between two good ones carry the same last good response. It is carried from day
    to day, so that two providers use many tasks.
    """
    order = F.struct("fetched_at", "response_id")
    readings = readings_of(_responses(spark, tables_dir)).select(
        "service", "fetched_at", "response_id", F.col("temperature").isNull().alias("failed"),
        F.when(F.col("temperature").isNotNull(), order).alias("good"), utc_date("fetched_at").alias("day"))
    runs = blocked_ordered(readings.repartition("service", "day"), ["service"], "day",
                           [F.col("fetched_at"), F.col("response_id")], carry=["good"], lead=["fetched_at"])
    return runs.filter("failed").groupBy("service", "good__carried").agg(
        F.min(order).alias("first"), F.max_by("fetched_at__next", order).alias("recovered_at"),
        F.count(F.lit(1)).alias("failed")).select(
        "service", F.col("first.response_id").alias("first_response_id"),
        F.col("first.fetched_at").alias("started_at"), "recovered_at", "failed")


def provider_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path and type of value in the providers' bodies: how common it is and when it was seen."""
    responses = _responses(spark, tables_dir).dropDuplicates(["response_id"]).select(
        "service", utc_date("fetched_at").alias("day"), json_fields("body").alias("fields"))
    totals = responses.groupBy("service").agg(F.count(F.lit(1)).alias("total"))
    found = responses.select("service", "day", F.inline("fields")).groupBy("service", "path", "type").agg(
        F.count(F.lit(1)).alias("responses"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return found.join(totals, "service").select(
        "service", "path", "type", "responses", (F.col("responses") / F.col("total")).alias("share"),
        "first_day", "last_day")


def split_conflicts(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable readings, quarantined readings) by key uniqueness."""
    w_counts = readings.groupBy(*READING_KEY).agg(F.count(F.lit(1)).alias("__n"))
    tagged = readings.join(w_counts, READING_KEY, "inner")
    return (tagged.filter(F.col("__n") == 1).drop("__n"),
            tagged.filter(F.col("__n") > 1).drop("__n"))


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert readings into the (city, service) current-conditions table.

    A reading replaces the stored one when its time is later, or equal with a
    larger response_id; the merge is order-independent and idempotent. ``landed_at`` is when the
    newest merged response of each key landed.
    """
    cols = ["city", "service", "date_time", "temperature", "response_id", "landed_at"]
    both = updates.select(*cols) if current is None else current.select(*cols).unionByName(
        updates.select(*cols))
    best = F.max_by(F.struct("date_time", "temperature", "response_id"),
                    F.struct("date_time", "response_id"))
    return both.groupBy("city", "service").agg(
        best.alias("b"), F.max("landed_at").alias("landed_at")).select(
        "city", "service", "b.date_time", "b.temperature", "b.response_id", "landed_at")


def weather_latest_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Merge newly landed readings into a current-conditions table; return it.

    ``out_dir`` names the table to update; without it a new, empty table is started for this run.
    Only responses that landed since the newest one merged are read, then merged with the table and
    written as a new version, so readers never see a key twice.
    """
    from etlkit.session import run_dir
    base = out_dir or run_dir(spark, "weather_latest_merge")
    responses = _responses(spark, tables_dir)
    versions = os.path.join(base, "versions")
    current = _latest_version(spark, versions)
    merged_until = None if current is None else current.agg(F.max("landed_at")).first()[0]
    if merged_until is not None:
        # Merging a response again changes nothing, so those of the same instant may come twice.
        responses = responses.filter(F.col("landed_at") >= F.lit(merged_until))
    updates = readings_of(responses).filter(F.col("temperature").isNotNull())
    merged = merge_latest(current, updates)
    target = os.path.join(versions, f"v{_next_version(spark, versions):06d}")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).drop("landed_at")


# --- hourly means ---------------------------------------------------------------------

LATE_AFTER_SECONDS = 3600


def is_late() -> Column:
    """Whether a response landed too long after it was fetched for the streams to take it."""
    lag = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("fetched_at"))
    return lag > F.lit(LATE_AFTER_SECONDS * 1_000_000)


HOURS = "city string, hour timestamp, readings bigint, avg_temp double, day date"


def write_hours(hours: DataFrame, table: str) -> None:
    """Write hourly means (city, hour, readings, avg_temp), replacing the days that they hold."""
    (hours.withColumn("day", utc_date("hour")).repartition("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))


def stored_hours(spark: SparkSession, table: str) -> DataFrame:
    """The hourly means of a table that :func:`write_hours` keeps."""
    return spark.read.schema(HOURS).parquet(table).drop("day")


def repair_late_hours(spark: SparkSession, responses: DataFrame, table: str,
                      landed_since: dt.datetime | None = None) -> DataFrame:
    """Take late responses into a table of hourly means; return the repaired hours.

    Only hours with a late response (of those landed since ``landed_since``, if given) are computed
    anew, from the responses of their days. Then these days are replaced as a whole, other hours in
    them unchanged, so the table has one row per city and hour however often this runs. Returns each
    repaired hour with what was stored before (0 and NULL if it was missing).
    """
    from etlkit.session import run_dir
    base = run_dir(spark, "repair_late_hours")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(base, name))
        return spark.read.schema(df.schema).parquet(os.path.join(base, name))

    def hourly(rows: DataFrame) -> DataFrame:
        hour = truncate_seconds(F.col("date_time"), 3600).alias("hour")
        return rows.filter(F.col("temperature").isNotNull()).select("*", hour)

    landed = responses if landed_since is None else responses.filter(F.col("landed_at") >= F.lit(landed_since))
    late = store(hourly(parse_responses(landed.filter(is_late()))).select("city", "hour").distinct(), "late")
    # One value per day.
    days = [row[0] for row in late.select(utc_date("hour")).distinct().collect()]
    means = (hourly(readings_of(responses.filter(utc_date("fetched_at").isin(days))))
             .join(late, ["city", "hour"], "left_semi").groupBy("city", "hour")
             .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temp")))
    before = spark.read.schema(HOURS).parquet(table).filter(F.col("day").isin(days)).drop("day")
    old = before.withColumnsRenamed({"readings": "old_readings", "avg_temp": "old_avg_temp"})
    repaired = store(means.join(old, ["city", "hour"], "left").withColumn(
        "old_readings", F.coalesce("old_readings", F.lit(0).cast("bigint"))), "repaired")
    kept = before.join(repaired, ["city", "hour"], "left_anti")
    write_hours(store(kept.unionByName(repaired.select(*kept.columns)), "days"), table)
    return repaired


def _version_names(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    done = [n for n in names if n.startswith("v")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}/_SUCCESS"))]
    return sorted(done)


def _latest_version(spark: SparkSession, folder: str) -> DataFrame | None:
    names = _version_names(spark, folder)
    return spark.read.parquet(f"{folder}/{names[-1]}") if names else None


def _next_version(spark: SparkSession, folder: str) -> int:
    names = _version_names(spark, folder)
    return int(names[-1][1:]) + 1 if names else 1


# --- database loads -------------------------------------------------------------------

# Declared SQL types of the stored readings.
READING_SQL_TYPES = {"service": "VARCHAR(255)", "date_time": "TIMESTAMP", "city": "VARCHAR(255)",
                     "temperature": "DOUBLE"}
READING_SPARK_TYPES = {"service": "string", "date_time": "timestamp", "city": "string",
                       "temperature": "double"}
READINGS_TABLE = "WEATHER_READINGS"
DAILY_TABLE = "WEATHER_READINGS_DAILY"


def readings_keyed_reload(spark: SparkSession, tables_dir: str, url: str | None = None,
                          table: str = READINGS_TABLE) -> DataFrame:
    """Reload the keyed readings table unless a key is NULL or repeated; return offenders."""
    from etlkit.sources.jdbc import keyed_reload
    readings = readings_of(_responses(spark, tables_dir))
    return keyed_reload(spark, readings, url, table, READING_SQL_TYPES, READING_KEY,
                        READING_SPARK_TYPES, count_col="readings")


def weather_load_job(spark: SparkSession, tables_dir: str, url: str | None = None,
                     out_dir: str | None = None, table: str = READINGS_TABLE) -> DataFrame:
    """Parse responses, quarantine conflicting keys, load the rest, compose messages.

    Readings are parsed once and stored; conflicting keys go to ``rejects``,
    the messages to ``messages`` and the clean readings replace the keyed
    database table. Returns the loaded readings read back.
    """
    from etlkit.sources.jdbc import embedded_url, jdbc_table_scan, typed_reload
    url = url or embedded_url("etlkit")
    base = job_dir(spark, "weather_load_job", out_dir)
    readings_of(_responses(spark, tables_dir)).write.mode("overwrite").parquet(
        os.path.join(base, "readings"))
    readings = spark.read.parquet(os.path.join(base, "readings"))
    loadable, rejects = split_conflicts(readings)
    rejects.select(*READING_KEY, "response_id", "temperature").write.mode("overwrite").parquet(
        os.path.join(base, "rejects"))
    messages_of(readings).write.mode("overwrite").parquet(os.path.join(base, "messages"))
    typed_reload(spark, loadable, url, table, READING_SQL_TYPES, READING_SPARK_TYPES,
                 key=READING_KEY)
    return jdbc_table_scan(spark, url, table, "date_time").select("service", "date_time", "city",
                                                                 "temperature")


def readings_db_append(spark: SparkSession, tables_dir: str, url: str | None = None,
                       out_dir: str | None = None, table: str = DAILY_TABLE,
                       day: dt.date | None = None) -> DataFrame:
    """Append each landed day's readings to a database table as its own batch.

    Readings are staged by UTC landing day and loaded one day after another, each day by parallel
    tasks, so a stop leaves whole days. With ``day`` only that day is added to the existing table;
    otherwise the table starts empty.
    """
    from etlkit.sources.jdbc import embedded_url, jdbc_append, jdbc_table_scan, typed_reload
    url = url or embedded_url("etlkit")
    staged_path = os.path.join(job_dir(spark, "readings_db_append", out_dir), "staged")
    parsed = parse_responses(_responses(spark, tables_dir))
    first = parsed.groupBy("response_id").agg(
        F.min_by(F.struct(*READING_COLUMNS), F.col("landed_at")).alias("r"),
        F.min("landed_at").alias("landed_at"))
    staged = first.select("r.*", utc_date(F.col("landed_at")).alias("landed_day"))
    spread = F.pmod(F.xxhash64("response_id"), F.lit(4))
    (staged.repartition("landed_day", spread).write.mode("overwrite").partitionBy("landed_day")
     .parquet(staged_path))
    stored = spark.read.parquet(staged_path)
    if day is None:
        sql_types = {"response_id": "BIGINT", **READING_SQL_TYPES}
        typed_reload(spark, stored.limit(0), url, table, sql_types)
        days = [r[0] for r in stored.select("landed_day").distinct().orderBy("landed_day").collect()]
    else:
        days = [day]
    for each in days:
        jdbc_append(stored.filter(F.col("landed_day") == each).select(*READING_COLUMNS), url, table)
    return jdbc_table_scan(spark, url, table, "response_id").select(*READING_COLUMNS)


LOADED_TABLE, LEDGER_TABLE = "WEATHER_READINGS_LOADED", "WEATHER_LOADS"


def load_landed_days(spark: SparkSession, responses: DataFrame, url: str, table: str = LOADED_TABLE,
                     ledger: str = LEDGER_TABLE) -> DataFrame:
    """Load the readings of every landed day into a database table exactly once; report each day.

    A load that broke off is simply repeated: days in the ledger are skipped, others start afresh.
    Returns per UTC day the responses ``received`` (copies included), the rows ``stored`` in the table
    and the finished ``loads`` in the ledger.
    """
    from etlkit.sources.jdbc import jdbc_query_scan, load_parts_once, quote
    day = utc_date(F.col("landed_at")).alias("landed_day")
    readings = readings_of(responses).select(*READING_COLUMNS, day)
    load_parts_once(spark, readings, url, table, ledger, "landed_day",
                    {"response_id": "BIGINT", **READING_SQL_TYPES, "landed_day": "DATE"})
    held = quote(spark, url, "landed_day")
    stored, loads = (jdbc_query_scan(spark, url, f"SELECT {held} AS {name}_day, COUNT(*) AS {name} "
                                                 f"FROM {source} GROUP BY {held}").toDF("day", name)
                     for name, source in (("stored", table), ("loads", ledger)))
    received = responses.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("received"))
    zero = F.lit(0).cast("bigint")
    return received.join(stored, "day", "left").join(loads, "day", "left").select(
        "day", "received", *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("stored", "loads")])


# --- fetching -------------------------------------------------------------------------

# Where each provider answers for a latitude and longitude; keys are added on request.
ADDRESSES = {
    CELSIUS_PROVIDER: "https://api.weather.yandex.ru/v2/informers/?lat=%s&lon=%s",
    KELVIN_PROVIDER: "https://api.openweathermap.org/data/2.5/weather?lat=%s&lon=%s",
}


def provider_fetchers(celsius_key: str, kelvin_key: str) -> dict:
    """Requests of current weather by coordinates; one provider takes its key in a header."""
    from etlkit.sources.http import url_get
    asked = {service: address % ("{lat}", "{lon}") for service, address in ADDRESSES.items()}
    return {
        CELSIUS_PROVIDER: url_get(asked[CELSIUS_PROVIDER], {"X-Yandex-API-Key": celsius_key}),
        KELVIN_PROVIDER: url_get(f"{asked[KELVIN_PROVIDER]}&appid={kelvin_key}"),
    }


def fetch_responses(locations: DataFrame, fetchers: dict, partitions: int | None = None
                    ) -> DataFrame:
    """Request current weather for every location from every provider in ``fetchers``.

    ``fetchers`` maps a provider name to a function of the request row (city,
    lat, lon, service; coordinates as text with six decimals) returning
    (status, body). Returns one row per request
    with city, service, status, raw body and the time it was received.
    """
    from etlkit.sources.http import http_fetch
    services = F.explode(F.array(*[F.lit(s) for s in fetchers]))
    reqs = locations.select("city", *[F.format_string("%.6f", c).alias(c) for c in ("lat", "lon")],
                            services.alias("service"))

    def dispatch(row: dict):
        return fetchers[row["service"]](row)

    url = F.lit(None).cast("string")
    for service, address in ADDRESSES.items():
        url = F.when(F.col("service") == service, F.format_string(address, "lat", "lon")).otherwise(url)
    return http_fetch(reqs, dispatch, partitions).select(
        "city", "service", url.alias("url"), "status", "body", "fetched_at")


def weather_fetch_job(spark: SparkSession, tables_dir: str, fetchers: dict,
                      out_dir: str | None = None, partitions: int | None = None) -> DataFrame:
    """Fetch both providers for every city of ``weather_cities`` and store the raw responses.

    Each run writes its own folder, so responses are stored before any
    parsing and earlier runs are kept. Returns this run's stored responses.
    """
    from etlkit.session import run_dir
    target = run_dir(spark, "weather_fetch_job", out_dir)
    cities = read_table(spark, tables_dir, "weather_cities")
    fetch_responses(cities, fetchers, partitions).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def weather_poll_job(spark: SparkSession, tables_dir: str, fetchers: dict,
                     out_dir: str | None = None, partitions: int | None = None) -> DataFrame:
    """One whole poll: ask every provider about every city, keep the answers, read and report them.

    Each run stores, in a folder of its own, the raw ``answers`` (errors included), the ``readings``
    taken from them and one of the ``messages`` per city. Returns the answers with their
    temperatures; the addresses hold no keys.
    """
    from etlkit.session import run_dir
    base = run_dir(spark, "weather_poll_job", out_dir)

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(base, name))
        return spark.read.parquet(os.path.join(base, name))

    answers = store(fetch_responses(read_table(spark, tables_dir, "weather_cities"), fetchers,
                                    partitions), "answers")
    read = answers.withColumns({"date_time": truncate_seconds(F.col("fetched_at")),
                                "temperature": temperature_c(F.col("service"), F.col("body"))})
    readings = store(read.select("service", "date_time", "city", "temperature", "fetched_at"), "readings")
    one_poll = readings.withColumns({"run_id": F.lit(0), "response_id": F.lit(0)})
    store(messages_of(one_poll).drop("run_id"), "messages")
    return read.select("city", "service", "url", "fetched_at", "body", "temperature")


CITY_ADDRESS = "https://api.openweathermap.org/data/2.5/weather?q="


def weather_city_check_job(spark: SparkSession, tables_dir: str, fetch, out_dir: str | None = None,
                           partitions: int | None = None) -> DataFrame:
    """Ask one provider about every city by its name and write warm and cold cities apart.

    ``fetch`` takes the request row, with the address in ``url``, and returns (status, body);
    :func:`city_fetcher` adds the key. Cities without a usable answer have no temperature and no class.
    """
    from etlkit.session import run_dir
    from etlkit.sources.http import http_fetch
    name = F.url_encode("city")
    for java, plain in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        name = F.replace(name, F.lit(java), F.lit(plain))
    cities = read_table(spark, tables_dir, "weather_cities").select(
        "city", F.concat(F.lit(CITY_ADDRESS), name).alias("url"))
    answers = http_fetch(cities, fetch, partitions)
    target = run_dir(spark, "weather_city_check_job", out_dir)
    with_temp_class(answers.select("city", "url", temperature_c(F.lit(KELVIN_PROVIDER), F.col("body"))
                                   .alias("temperature"))).write.partitionBy("temp_class").parquet(target)
    return spark.read.schema("city string, url string, temperature double, temp_class string").parquet(target)


def city_fetcher(key: str):
    """Request the address of a row with the provider's key as parameter ``appid``."""
    from etlkit.sources.http import get_address
    return lambda row: get_address(f"{row['url']}&appid={key}")
