"""Ticket jobs: from a field-change log to status timelines, labels, histories and reports.

The log (``ticket_changes``: objectid, restime, fieldname, fieldvalue) holds one
row per changed field. Only status and support-group (``gname2``) changes
matter; field names are matched without letter case, values exactly.

Every report below starts from :func:`build_timeline`, which shuffles the log
once on (ticket, day of change) so that one long-running ticket is spread over
many tasks, and then carries status and group across days on a small table of
per-day summaries.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlkit.functions import (STATUS_CODES, concat_label, epoch_to_timestamp, format_utc,
                              recode, utc_date)
from etlkit.operators.changelog import BLOCK, filter_fields, pivot_changes, state_timeline, \
    time_block
from etlkit.operators.ordered import blocked_running_sum, number_rows, ordered_concat
from etlkit.session import job_dir, read_table

# Field names of the log that the timeline tracks, and their output columns.
TRACKED_FIELDS = {"status": "status", "gname2": "group_name"}
# Statuses that count as resolved or closed.
RESOLVED_STATUSES = ["Решен", "Закрыт"]
# Day-first display formats of history labels: 24-hour, and the legacy 12-hour one.
LABEL_TIME_FORMAT = "dd.MM.yyyy HH.mm"
LABEL_SEP = " | "
HISTORY_SEP = " || "
PATH_SEP = " > "
# Values of the field 'priority', most urgent first.
PRIORITIES = ["critical", "high", "medium", "low"]
DEFAULT_BLOCK_SECONDS = 86400

TIMELINE_COLUMNS = ["ticket_id", "status_time", "duration_h", "status", "group_name",
                    "assigned"]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_changes")


def build_pivot(log: DataFrame, block_seconds: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """One row per ticket, change instant and status/group combination.

    Columns: ticket_id, restime, status, group_name, assigned, plus the
    internal ``__block`` partitioning column.
    """
    pivot = pivot_changes(log, "objectid", "restime", "fieldname", "fieldvalue",
                          TRACKED_FIELDS, flag_field="gname2", flag_col="assigned",
                          block_seconds=block_seconds)
    return pivot.withColumnRenamed("objectid", "ticket_id")


def build_timeline(log: DataFrame, neighbours: bool = False,
                   block_seconds: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """Timeline rows with carried status and group and the time to the next change.

    Columns: ticket_id, restime, raw_status, raw_group_name, status, group_name,
    assigned, next_time, status_time, duration_h (and prev_status,
    prev_group_name, status_since with ``neighbours``), plus ``__block``.
    """
    tl = state_timeline(build_pivot(log, block_seconds), "ticket_id", "restime",
                        ["status", "group_name"], initial="", neighbours=neighbours)
    return tl.withColumns({
        "status_time": epoch_to_timestamp(F.col("restime")),
        "duration_h": (F.col("next_time") - F.col("restime")).cast("double") / F.lit(3600.0),
    })


def timeline_order() -> list[str]:
    """Columns that order a ticket's timeline rows (ascending, NULLs first)."""
    return ["restime", "raw_status", "raw_group_name"]


def label_rows(tl: DataFrame, time_format: str = LABEL_TIME_FORMAT) -> DataFrame:
    """Add the printed time, the status code and the display label to timeline rows."""
    return tl.withColumns({
        "time_text": format_utc(F.col("status_time"), time_format),
        "status_code": recode(F.col("status"), STATUS_CODES),
    }).withColumn("label", concat_label(["time_text", "status_code", "group_name"], LABEL_SEP))


# --- queries over the log -------------------------------------------------------------


def ticket_change_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and group changes pivoted to one row per instant and value combination."""
    return build_pivot(_log(spark, tables_dir)).select(
        "ticket_id", "restime", "status", "group_name", "assigned")


def ticket_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, group, hours to the next change and assignment flag at every change."""
    return build_timeline(_log(spark, tables_dir)).select(*TIMELINE_COLUMNS)


def ticket_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timeline row labelled 'dd.MM.yyyy HH.mm | code | group'."""
    lab = label_rows(build_timeline(_log(spark, tables_dir)))
    return lab.select("ticket_id", F.col("time_text").alias("status_time"), "group_name",
                      F.col("status_code").alias("status"), "label")


def history_from_labels(lab: DataFrame) -> DataFrame:
    """One string per ticket: labels in timeline order joined by ' || '."""
    order = timeline_order()
    if BLOCK not in lab.columns:
        lab = lab.withColumn(BLOCK, time_block(F.col("restime"), DEFAULT_BLOCK_SECONDS))
    return ordered_concat(lab, ["ticket_id"], "label", order, HISTORY_SEP, block=BLOCK,
                          out="history")


def ticket_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history string per ticket, entries once each, in time order, never cut."""
    return history_from_labels(label_rows(build_timeline(_log(spark, tables_dir))))


def ticket_status_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours each ticket spent in each (status, group), with the number of spells."""
    tl = build_timeline(_log(spark, tables_dir))
    return tl.groupBy("ticket_id", "status", "group_name").agg(
        F.coalesce(F.sum("duration_h"), F.lit(0.0)).alias("hours"),
        F.count(F.lit(1)).alias("changes"))


def status_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status: number of spells and mean, longest and total hours."""
    tl = build_timeline(_log(spark, tables_dir)).filter(F.col("duration_h").isNotNull())
    return tl.groupBy("status").agg(
        F.count(F.lit(1)).alias("spells"), F.avg("duration_h").alias("avg_hours"),
        F.max("duration_h").alias("max_hours"), F.sum("duration_h").alias("total_hours"))


def status_duration_quantiles_approx(spark: SparkSession, tables_dir: str,
                                     accuracy: int = 10000) -> DataFrame:
    """Per status: spells and approximate median and 90th percentile of hours.

    ``percentile_approx`` keeps a bounded sketch per status and merges
    partial sketches, so a status held by millions of rows costs little.
    """
    tl = build_timeline(_log(spark, tables_dir)).filter(F.col("duration_h").isNotNull())
    q = F.percentile_approx("duration_h", [0.5, 0.9], accuracy)
    return tl.groupBy("status").agg(F.count(F.lit(1)).alias("spells"), q.alias("__q")).select(
        "status", "spells", F.col("__q")[0].alias("p50_hours"), F.col("__q")[1].alias("p90_hours"))


def ticket_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticket: its last timeline row and the number of timeline rows."""
    tl = build_timeline(_log(spark, tables_dir))
    last = F.first(F.when(F.col("next_time").isNull(),
                          F.struct("status_time", "status", "group_name")), ignorenulls=True)
    return tl.groupBy("ticket_id").agg(last.alias("__last"),
                                       F.count(F.lit(1)).alias("changes")).select(
        "ticket_id", "__last.status_time", "__last.status", "__last.group_name", "changes")


def group_assignments_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per support group and UTC day: assignments and distinct tickets assigned."""
    tl = build_timeline(_log(spark, tables_dir)).filter(F.col("assigned") == 1)
    return tl.groupBy("group_name", utc_date(F.col("status_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("assignments"), F.count_distinct("ticket_id").alias("tickets"))


def _month_index(ts: Column) -> Column:
    d = utc_date(ts)
    return F.year(d) * 12 + F.month(d) - 1


def _month_start_of_index(idx: Column) -> Column:
    return F.make_timestamp(F.floor(idx / 12).cast("int"), (F.pmod(idx, F.lit(12)) + 1).cast("int"),
                            F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def status_snapshot_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per status at the start of every month (backlog snapshots).

    A timeline row adds its ticket to its status at the first month start that it reaches, and the
    ticket's next row takes it away again. These steps are summed per status and month before they
    move; running totals over that small table give every month's count.
    """
    def month_at_or_after(ts: Column) -> Column:
        idx = _month_index(ts)
        return F.when(_month_start_of_index(idx) == ts, idx).otherwise(idx + 1)

    own, after = F.col("status_time"), epoch_to_timestamp(F.col("next_time"))
    steps = F.array(F.struct(month_at_or_after(own).alias("m"), F.lit(1).alias("step")),
                    F.struct(month_at_or_after(after).alias("m"), F.lit(-1).alias("step")))
    moves = (build_timeline(_log(spark, tables_dir))
             .select("status", (_month_index(own) + 1).alias("seen"), F.inline(steps))
             .filter(F.col("m").isNotNull()).groupBy("status", "m")
             .agg(F.sum("step").alias("step"), F.min("seen").alias("lo"), F.max("seen").alias("hi")))
    everything, by_month = Window.partitionBy(), Window.partitionBy("status").orderBy("m")
    spans = moves.withColumns({"lo": F.min("lo").over(everything), "hi": F.max("hi").over(everything)}
                              ).withColumns({"tickets": F.sum("step").over(by_month),
                                             "until": F.lead("m").over(by_month) - 1})
    first = F.greatest("m", "lo")
    last = F.coalesce("until", "hi")
    months = spans.filter((F.col("tickets") > 0) & (first <= last)).select(
        "status", "tickets", F.explode(F.sequence(first, last)).alias("m"))
    return months.select(_month_start_of_index(F.col("m")).alias("snapshot_at"), "status", "tickets")


def ticket_status_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes of tickets through the statuses: how many took each, and their median hours."""
    tl = build_timeline(_log(spark, tables_dir), neighbours=True)
    code, before = (recode(F.col(c), STATUS_CODES) for c in ("status", "prev_status"))
    steps = tl.withColumn("code", F.when(~before.eqNullSafe(code), code))
    paths = ordered_concat(steps, ["ticket_id"], "code", timeline_order(), PATH_SEP, block=BLOCK,
                           out="path")
    spent = tl.groupBy("ticket_id").agg((F.max("restime") - F.min("restime")).alias("seconds"))
    return paths.join(spent, "ticket_id").groupBy("path").agg(
        F.count(F.lit(1)).alias("tickets"), (F.median("seconds") / 3600.0).alias("median_hours"))


def latest_priorities(log: DataFrame) -> DataFrame:
    """Per ticket the urgency (0 is highest) that its latest priority change gives it.

    Of several values in the same second the most urgent counts; a value that isn't in
    ``PRIORITIES`` is less urgent than all of these.
    """
    place = F.array_position(F.array(*map(F.lit, PRIORITIES)), F.col("fieldvalue"))
    urgency = F.when(place > 0, place - 1).otherwise(len(PRIORITIES)).cast("int")
    latest = F.max(F.struct("restime", (-urgency).alias("u")))
    return filter_fields(log, "fieldname", ["priority"]).groupBy(
        F.col("objectid").alias("ticket_id")).agg((-latest["u"]).alias("urgency"))


def ticket_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open tickets in working order: most urgent first, then longest untouched."""
    log = _log(spark, tables_dir)
    open_tickets = ticket_current_state(spark, tables_dir).filter(
        ~F.col("status").isin(RESOLVED_STATUSES))
    ranked = open_tickets.join(latest_priorities(log), "ticket_id", "left").withColumns({
        "urgency": F.coalesce("urgency", F.lit(len(PRIORITIES))), "day": utc_date("status_time")})
    numbered = number_rows(ranked, ["urgency", "day"], ["status_time", "ticket_id"])
    priority = F.get(F.array(*map(F.lit, PRIORITIES)), F.col("urgency"))
    return numbered.select("position", "ticket_id", priority.alias("priority"), "status_time",
                           "status", "group_name").orderBy("position")


def group_backlog_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open tickets of every support group after each second in which their number changes.

    A timeline row adds its ticket to its group, the ticket's next row takes it away again. What
    cancels out within a second is gone before the running totals, which span days block by block.
    """
    lasts = F.col("next_time").isNull() | (F.col("next_time") > F.col("restime"))
    steps = F.array(F.struct(F.col("restime").alias("second"), F.lit(1).alias("step")),
                    F.struct(F.col("next_time").alias("second"), F.lit(-1).alias("step")))
    moves = (build_timeline(_log(spark, tables_dir))
             .filter(lasts & ~F.col("status").isin(RESOLVED_STATUSES))
             .select("group_name", F.inline(steps)).filter(F.col("second").isNotNull())
             .groupBy("group_name", "second").agg(F.sum("step").alias("step")).filter("step != 0")
             .withColumn("day", time_block(F.col("second"), DEFAULT_BLOCK_SECONDS)))
    return blocked_running_sum(moves, ["group_name"], "day", ["second"], "step", "open_tickets").select(
        "group_name", epoch_to_timestamp("second").alias("changed_at"), "open_tickets")


def group_reach_by_period(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          log_rows: int = 14) -> DataFrame:
    """Distinct tickets assigned to each group per month, quarter and year, from stored summaries.

    One sketch of ticket ids per group and day is stored; every period merges the sketches of its
    days, so the log is read once whatever is asked later. With 2^14 rows a sketch is off by about
    0.8 % at most counts, and exact for small ones.
    """
    path = os.path.join(job_dir(spark, "group_reach_by_period", out_dir), "daily")
    assigned = build_timeline(_log(spark, tables_dir)).filter(F.col("assigned") == 1)
    (assigned.groupBy("group_name", utc_date(F.col("status_time")).alias("day"))
     .agg(F.hll_sketch_agg("ticket_id", F.lit(log_rows)).alias("tickets"))
     .write.mode("overwrite").parquet(path))
    return reach_of_periods(spark.read.parquet(path))


def reach_of_periods(daily: DataFrame) -> DataFrame:
    """Merge daily sketches (group_name, day, tickets) into months, quarters and years."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("starts_on"))
                        for p in ("month", "quarter", "year")])
    return (daily.select("group_name", "tickets", F.inline(periods))
            .groupBy("group_name", "period", "starts_on")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("tickets")).alias("tickets_approx")))


def ticket_group_handoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between support groups on consecutive timeline rows, per (from, to) pair."""
    tl = build_timeline(_log(spark, tables_dir), neighbours=True)
    moves = tl.filter(F.col("prev_group_name").isNotNull() & (F.col("prev_group_name") != "")
                      & (F.col("prev_group_name") != F.col("group_name")))
    return moves.groupBy(F.col("prev_group_name").alias("from_group"),
                         F.col("group_name").alias("to_group")).agg(
        F.count(F.lit(1)).alias("handoffs"), F.count_distinct("ticket_id").alias("tickets"))


def ticket_resolution_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from a ticket's first change to its first resolved or closed status."""
    tl = build_timeline(_log(spark, tables_dir))
    resolved = F.col("status").isin(RESOLVED_STATUSES)
    agg = tl.groupBy("ticket_id").agg(
        F.min("restime").alias("__open"), F.min(F.when(resolved, F.col("restime"))).alias("__res"))
    return agg.filter(F.col("__res").isNotNull()).select(
        "ticket_id", epoch_to_timestamp(F.col("__open")).alias("opened_at"),
        epoch_to_timestamp(F.col("__res")).alias("resolved_at"),
        ((F.col("__res") - F.col("__open")).cast("double") / 3600.0).alias("hours"))


def ticket_reopen_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose status left 'resolved' or 'closed' again, with the number of times."""
    tl = build_timeline(_log(spark, tables_dir), neighbours=True)
    reopen = (F.col("prev_status").isin(RESOLVED_STATUSES)
              & ~F.col("status").isin(RESOLVED_STATUSES))
    return tl.filter(reopen).groupBy("ticket_id").agg(F.count(F.lit(1)).alias("reopens"))


def distinct_tickets_per_group_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tickets ever assigned per group.

    Pairs of group and ticket are de-duplicated before they move, so the exact count of all groups
    costs one shuffle of those pairs.
    """
    assigned = build_timeline(_log(spark, tables_dir)).filter(F.col("assigned") == 1)
    return assigned.select("group_name", "ticket_id").distinct().groupBy("group_name").agg(
        F.count(F.lit(1)).alias("tickets_approx"))


def breaches_of(tl: DataFrame, limits: DataFrame, waiting: bool = False) -> DataFrame:
    """The timeline row on which each stay in a status passes that status's limit.

    A stay begins where the status changes. Its limit runs out on the row that covers the stay's
    start plus the limit; a stay that ends earlier has no such row. A ticket's last row covers
    all later times if ``waiting``, else only its own second. ``tl`` comes with neighbours.
    """
    own = limits.filter("limit_minutes >= 0").select("status", "limit_minutes")
    over = F.col("status_since") + F.col("limit_minutes").cast("bigint") * 60
    before_next = F.coalesce(F.col("over_at") < F.col("next_time"), F.lit(waiting))
    return (tl.join(own, "status").withColumn("over_at", over)
            .filter((F.col("restime") <= F.col("over_at")) & before_next))


def ticket_sla_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays longer than their status allows, per group in charge and month the limit ran out."""
    tl = build_timeline(_log(spark, tables_dir), neighbours=True)
    month = F.trunc(utc_date(epoch_to_timestamp(F.col("over_at"))), "MM")
    return breaches_of(tl, read_table(spark, tables_dir, "status_limits")).groupBy(
        "group_name", month.alias("month")).agg(
        F.count(F.lit(1)).alias("breaches"), F.count_distinct("ticket_id").alias("tickets"))


def ticket_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       url: str | None = None) -> DataFrame:
    """Store the raw log, the timeline, the labels and the histories; return the histories.

    Each stage is written as a Parquet table under ``out_dir`` (by default a
    folder below the session's shared checkpoint folder), replacing what was
    there. The timeline is computed once and kept with its sort keys in a stage
    table of its own, which the other stages read. With ``url`` the stages also
    replace tables of that database.
    """
    base = job_dir(spark, "ticket_history_job", out_dir)
    log = _log(spark, tables_dir)
    log.write.mode("overwrite").parquet(os.path.join(base, "raw_log"))
    tl = build_timeline(log).select(*TIMELINE_COLUMNS, *timeline_order())
    tl.write.mode("overwrite").parquet(os.path.join(base, "ordered"))
    stored = spark.read.parquet(os.path.join(base, "ordered"))
    stored.select(*TIMELINE_COLUMNS).write.mode("overwrite").parquet(os.path.join(base, "timeline"))
    labels = label_rows(stored)
    labels.select("ticket_id", F.col("time_text").alias("status_time"), "group_name",
                  F.col("status_code").alias("status"), "label"
                  ).write.mode("overwrite").parquet(os.path.join(base, "labels"))
    history_from_labels(labels).write.mode("overwrite").parquet(os.path.join(base, "history"))
    if url:
        from etlkit.sources.jdbc import copy_tables
        copy_tables(spark, base, ["raw_log", "timeline", "labels", "history"], url)
    return spark.read.parquet(os.path.join(base, "history"))


__all__ = [
    "build_pivot", "build_timeline", "label_rows", "history_from_labels",
    "ticket_change_pivot", "ticket_timeline", "ticket_labels", "ticket_history",
    "ticket_sla_breaches", "ticket_status_paths", "ticket_worklist", "ticket_status_hours", "status_duration_stats",
    "status_duration_quantiles_approx", "ticket_current_state", "group_assignments_daily",
    "group_backlog_curve", "group_reach_by_period", "status_snapshot_monthly", "ticket_group_handoffs", "ticket_resolution_hours",
    "ticket_reopen_counts", "distinct_tickets_per_group_approx", "ticket_history_job",
]


# --- database round trips -------------------------------------------------------------

# Declared column types of the stored change log; comments can be long, so CLOB.
TICKET_LOG_SQL_TYPES = {"objectid": "BIGINT", "restime": "BIGINT", "fieldname": "VARCHAR(255)",
                        "fieldvalue": "CLOB"}
TICKET_LOG_TABLE = "TICKET_CHANGES"


def store_log(spark: SparkSession, log: DataFrame, url: str, table: str = TICKET_LOG_TABLE
              ) -> None:
    """Replace the database table ``table`` with every row of the change log."""
    from etlkit.sources.jdbc import typed_reload
    typed_reload(spark, log, url, table, TICKET_LOG_SQL_TYPES)


def ticket_log_db_roundtrip(spark: SparkSession, tables_dir: str, url: str | None = None,
                            table: str = TICKET_LOG_TABLE) -> DataFrame:
    """Store the raw log in a database table and read it back in parallel ranges of tickets.

    The ranges hold about as many rows each. A ticket with a large share of the log has one to itself.
    """
    from etlkit.sources.jdbc import embedded_url, jdbc_even_scan
    url = url or embedded_url("etlkit")
    log = _log(spark, tables_dir)
    store_log(spark, log, url, table)
    back = jdbc_even_scan(spark, url, table, "objectid", log)
    return back.select("objectid", "restime", "fieldname", "fieldvalue")


def ticket_changes_per_field_db(spark: SparkSession, tables_dir: str, url: str | None = None,
                                table: str = TICKET_LOG_TABLE) -> DataFrame:
    """Change and ticket counts per stored field name, aggregated by the database itself."""
    from etlkit.sources.jdbc import embedded_url, jdbc_query_scan
    url = url or embedded_url("etlkit")
    store_log(spark, _log(spark, tables_dir), url, table)
    sql = ('SELECT "fieldname", COUNT(*) AS "changes", COUNT(DISTINCT "objectid") AS "tickets" '
           f'FROM {table} GROUP BY "fieldname"')
    res = jdbc_query_scan(spark, url, sql)
    return res.select("fieldname", F.col("changes").cast("bigint"), F.col("tickets").cast("bigint"))
