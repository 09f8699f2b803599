"""Report tickets that wait in a status longer than its limit allows, as their change log streams in.

Every stay in a status has the moment when its limit runs out. These moments are stored by period, so
that each micro-batch finds those that have just passed without looking at any other ticket. Late
rows can change the past: tickets with new rows are judged anew, and what no longer holds is withdrawn.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from etlkit.functions import epoch_to_timestamp
from etlkit.plans.tickets import breaches_of, build_timeline
from etlkit.session import path_exists
from etlkit.streaming.jobs import add_to_log, run_available, stream_files

REPORT = ["ticket_id", "since", "over_at", "status", "group_name"]
REPORT_TYPES = "ticket_id long, since long, over_at long, status string, group_name string"
# Moments are stored in folders of thirty days.
PERIOD = 30 * 86400


def watch_overdue(spark: SparkSession, landing: str, schema, limits: DataFrame, store: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Keep a table of overdue stays current as change-log files land; return what it holds.

    The clock is the latest change of any ticket and field seen so far. A stay is reported in the first
    batch after its limit ran out, whether or not its ticket changes again. ``store`` keeps, per batch:
    ``log`` (status and group changes), ``clock``, ``tickets`` (judged anew), ``due`` (when their stays
    run out) and ``reports``, where ``step`` is 1 for a report and -1 for one withdrawn. A batch that is
    repeated after a stop replaces its own rows, so nothing is lost or reported twice.
    """
    def part(name: str, batch_id: int) -> str:
        return os.path.join(store, name, f"batch_id={batch_id}")

    def read(name: str, types: str) -> DataFrame:
        path = os.path.join(store, name)
        full = f"{types}, batch_id long"
        return (spark.read.schema(full).parquet(path) if path_exists(spark, path)
                else spark.createDataFrame([], full))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Storing the batch's changes also tells its latest time, so that it is read only once.
        seen = Observation()
        new, earlier = add_to_log(batch.observe(seen, F.max("restime").alias("now")), batch_id,
                                  os.path.join(store, "log"), part("tickets", batch_id))
        spark.createDataFrame([(seen.get["now"],)], "now long").coalesce(1).write.mode("overwrite").parquet(
            part("clock", batch_id))
        clock = read("clock", "now long")
        before, now = clock.filter(F.col("batch_id") <= batch_id).agg(
            F.max(F.when(F.col("batch_id") < batch_id, F.col("now"))), F.max("now")).first()
        tickets = read("tickets", "ticket_id long")
        touched = spark.read.schema("ticket_id long").parquet(part("tickets", batch_id))

        stays = breaches_of(build_timeline(new.union(earlier), neighbours=True), limits, waiting=True)
        (stays.select("ticket_id", F.col("status_since").alias("since"), "over_at", "status", "group_name",
                      F.floor(F.col("over_at") / PERIOD).alias("period"))
         .repartition("period").write.mode("overwrite").partitionBy("period").parquet(part("due", batch_id)))

        due = read("due", f"{REPORT_TYPES}, period long").filter(F.col("over_at") < now)
        renewed = due.filter(F.col("batch_id") == batch_id).select(*REPORT, F.lit(1).alias("step"))
        old = (read("reports", f"{REPORT_TYPES}, step int").filter(F.col("batch_id") < batch_id)
               .join(touched, "ticket_id", "left_semi").select(*REPORT, (-F.col("step")).alias("step")))
        changes = renewed.union(old)
        if before is not None:
            newest = tickets.filter(F.col("batch_id") <= batch_id).groupBy("ticket_id").agg(
                F.max("batch_id").alias("batch_id"))
            passed = due.filter((F.col("period") >= before // PERIOD) & (F.col("over_at") >= before)
                                & (F.col("batch_id") < batch_id))
            changes = changes.union(passed.join(newest, ["ticket_id", "batch_id"], "left_semi").select(
                *REPORT, F.lit(1).alias("step")))
        (changes.groupBy(*REPORT).agg(F.sum("step").cast("int").alias("step")).filter("step != 0")
         .write.mode("overwrite").parquet(part("reports", batch_id)))

    run_available(stream_files(spark, landing, schema, files_per_batch).writeStream.foreachBatch(write_batch),
                  checkpoint)
    return read("reports", f"{REPORT_TYPES}, step int").groupBy(*REPORT).agg(
        F.sum("step").alias("step")).filter("step > 0").select(
        "ticket_id", epoch_to_timestamp("since").alias("since"),
        epoch_to_timestamp("over_at").alias("overdue_at"), "status", "group_name")
