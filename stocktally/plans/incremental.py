"""Batch import that takes only landings not imported yet, with a ledger of landings.

A landing is (file_name, received_ts).  Each run imports the new landings as one
strict run (sheet ids continuing after the last committed run), writes audit and
facts into ``run_id=<id>`` folders, and commits by appending one ledger row per
landing.  Readers join to the ledger, so a run stopped before its commit leaves
nothing visible and its landings are imported by the next run.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally import schemas as S
from stocktally.operators import strict
from stocktally.plans.imports import strict_facts
from stocktally.session import scratch_path
from stocktally.sources.tables import Masters, read_count_lines
from stocktally.sources.versioned import path_exists

LANDING = ["file_name", "received_ts"]


class LandingLedger:
    def __init__(self, state_dir: str):
        self.state_dir = state_dir.rstrip("/")
        self.path = f"{self.state_dir}/ledger"

    def read(self, spark: SparkSession) -> DataFrame | None:
        return spark.read.parquet(self.path) if path_exists(spark, self.path) else None

    def committed(self, spark: SparkSession, table: str) -> DataFrame:
        """Rows of ``audit`` or ``stock_counts`` from committed runs only."""
        data = spark.read.parquet(f"{self.state_dir}/{table}")
        ledger = self.read(spark)
        return data.join(ledger.select("run_id").distinct(), "run_id", "left_semi")


def run_incremental_import(spark: SparkSession, lines: DataFrame, masters: Masters, state_dir: str,
                           received_until: datetime | None = None) -> int:
    """Import landings not yet in the ledger (optionally only those received up to
    ``received_until``); returns the number of landings committed."""
    ledger = LandingLedger(state_dir)
    done = ledger.read(spark)
    todo = lines
    if received_until is not None:
        todo = todo.where(F.col("received_ts") <= F.lit(received_until))
    first_sheet = 1
    if done is not None:
        todo = todo.join(done.select(*LANDING), LANDING, "left_anti")
        first_sheet = (done.agg(F.max("last_sheet_id")).collect()[0][0] or 0) + 1
    run_id = uuid.uuid4().hex
    result = strict.import_strict(todo, masters, first_sheet)
    audit_dir = f"{ledger.state_dir}/audit/run_id={run_id}"
    result.select(*S.LINE_ID, *strict.OUTCOME_COLUMNS).write.parquet(audit_dir)
    stored = spark.read.parquet(audit_dir)
    strict_facts(stored).write.parquet(f"{ledger.state_dir}/stock_counts/run_id={run_id}")
    last_sheet = stored.agg(F.max("sheet_id")).collect()[0][0] or (first_sheet - 1)
    entries = (stored.groupBy(*LANDING)
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.count_if(F.col("status") == "Success").alias("success"),
                    F.count_if(F.col("status") == "Error").alias("errors"))
               .withColumn("run_id", F.lit(run_id))
               .withColumn("last_sheet_id", F.lit(last_sheet).cast("bigint"))
               .cache())
    n = entries.count()
    if n:
        # one file, so that a run's landings enter the ledger together or not at all
        entries.coalesce(1).write.mode("append").parquet(ledger.path)
    entries.unpersist()
    return n


def incremental_import_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Catch up with every landing in two runs (those received up to the middle of the
    landing period, then the rest); the ledger after the last run is returned."""
    lines = read_count_lines(spark, folder)
    masters = Masters.load(spark, folder)
    state = scratch_path(spark, "incremental-import")
    bounds = lines.agg(F.min("received_ts"), F.max("received_ts")).collect()[0]
    if bounds[0] is not None:
        middle = bounds[0] + (bounds[1] - bounds[0]) / 2
        run_incremental_import(spark, lines, masters, state, received_until=middle)
        run_incremental_import(spark, lines, masters, state)
    ledger = LandingLedger(state).read(spark)
    if ledger is None:
        return spark.createDataFrame([], "file_name string, received_ts timestamp, lines bigint, "
                                         "success bigint, errors bigint")
    return ledger.select(*LANDING, F.col("lines").cast("bigint"), F.col("success").cast("bigint"),
                         F.col("errors").cast("bigint"))
