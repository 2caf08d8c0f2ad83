"""The strict import and its outcome counts as Structured Streaming jobs.

Count lines are read as a file stream from the landing folder; master data is
static (stream-static joins).  Exactly-once output comes from versioned batch writes
keyed by the micro-batch id plus a batch ledger: a batch replayed after a failure
commits a new version of its own key, and readers only see batches in the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally import schemas as S
from stocktally.functions import utc_day
from stocktally.operators import strict
from stocktally.operators.joins import checked_broadcast
from stocktally.operators.position import in_latest_landing
from stocktally.plans.imports import strict_facts
from stocktally.session import scratch_path
from stocktally.sources.tables import Masters, with_line_uid
from stocktally.sources.versioned import VersionedTable, path_exists


def count_lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed count lines as a stream (``source`` is a folder or a glob of Parquet files)."""
    reader = spark.readStream.schema(S.COUNT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_line_uid(reader.parquet(source))


class StrictStreamImport:
    """foreachBatch handler: imports one micro-batch under the strict rules.

    Sheet ids continue from the previous committed batch, so (sheet_id, seq_no) never
    repeats; facts and audit rows are versioned under the batch id, and the batch is
    committed by appending its ledger row last.
    """

    def __init__(self, masters: Masters, out_dir: str):
        self.lookups = strict.StrictLookups.stored(masters)  # made once, not in every batch
        self.out_dir = out_dir.rstrip("/")
        self.audit_table = VersionedTable(f"{self.out_dir}/audit", key_column="batch_id")
        self.facts_table = VersionedTable(f"{self.out_dir}/stock_counts", key_column="batch_id")

    @property
    def ledger_path(self) -> str:
        return f"{self.out_dir}/ledger"

    def committed(self, spark: SparkSession) -> DataFrame | None:
        if not path_exists(spark, self.ledger_path):
            return None
        return spark.read.parquet(self.ledger_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = self.committed(spark)
        first_sheet = 1
        if ledger is not None:
            done = ledger.where(F.col("batch_id") == batch_id).limit(1).count()
            if done:
                return
            row = ledger.agg(F.max("last_sheet_id")).collect()[0][0]
            first_sheet = (row or 0) + 1
        result = strict.import_strict(batch, self.lookups, first_sheet)
        path = self.audit_table.commit(result.select(*S.LINE_ID, *strict.OUTCOME_COLUMNS), key=str(batch_id))
        stored = spark.read.parquet(path)
        self.facts_table.commit(strict_facts(stored), key=str(batch_id))
        summary = stored.agg(F.count(F.lit(1)).alias("lines"), F.max("sheet_id").alias("_max_sheet"))
        (summary.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "lines",
                        F.coalesce(F.col("_max_sheet"), F.lit(first_sheet - 1)).cast("bigint")
                        .alias("last_sheet_id"))
         .write.mode("append").parquet(self.ledger_path))

    def _committed_rows(self, spark: SparkSession, table: VersionedTable) -> DataFrame:
        done = self.committed(spark).select(F.col("batch_id").cast("string")).distinct()
        return table.current(spark).join(checked_broadcast(done), "batch_id", "left_semi")

    def audit(self, spark: SparkSession) -> DataFrame:
        """Audit rows of committed batches only."""
        return self._committed_rows(spark, self.audit_table)

    def facts(self, spark: SparkSession) -> DataFrame:
        """Fact rows appended by committed batches."""
        return self._committed_rows(spark, self.facts_table).drop("batch_id")

    def current_counts(self, spark: SparkSession) -> DataFrame:
        """What the latest landing of each file loaded: a landing replaces all that older landings of its
        file loaded, whichever batch brought them.  Copies of one landed line give one row."""
        lines = self.audit(spark)
        kept = in_latest_landing(lines).where(F.col("_latest") & (F.col("status") == "Success"))
        return (kept.dropDuplicates(list(S.LINE_ID))
                .select(*S.LINE_ID, "product_id", "variant_id", "company_id", "location_id", "count_date", "quantity",
                        "unit_cost", "cost_note"))


def run_stream_import(spark: SparkSession, source: str, masters: Masters, out_dir: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start (or resume from ``checkpoint``) the streaming strict import.  With
    ``available_now`` it processes what has landed and stops."""
    handler = StrictStreamImport(masters, out_dir)
    writer = (count_lines_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(handler).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), handler


def _landing_glob(folder: str) -> str:
    # a glob (not the file itself) so that the file source sees the folder as its base
    return f"{folder.rstrip('/')}/count_lines.parque[t]"


def stream_import_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Import the landed count lines as a stream and return every line's recorded outcome."""
    out_dir = scratch_path(spark, "stream-import")
    query, handler = run_stream_import(spark, _landing_glob(folder), Masters.load(spark, folder), out_dir,
                                       f"{out_dir}/_checkpoint")
    query.awaitTermination()
    return handler.audit(spark).select(*S.LINE_ID, *strict.OUTCOME_COLUMNS)


def stream_current_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Import the landed count lines as a stream and return the counts that are current at its end."""
    out_dir = scratch_path(spark, "stream-current")
    query, handler = run_stream_import(spark, _landing_glob(folder), Masters.load(spark, folder), out_dir,
                                       f"{out_dir}/_checkpoint")
    query.awaitTermination()
    return handler.current_counts(spark)


def outcome_counts_stream(lines: DataFrame, masters: Masters) -> DataFrame:
    """Running strict outcome counts per landing day, status and step (a stateful
    streaming aggregate; its state is one counter per key)."""
    outcome = strict.unnumbered_outcomes(lines, masters)
    return (outcome.groupBy(utc_day("received_ts").alias("landing_day"), "status", "step_name")
            .agg(F.count(F.lit(1)).alias("lines")))


def run_outcome_counts(spark: SparkSession, source: str, masters: Masters, out_path: str, checkpoint: str,
                       available_now: bool = True):
    """Keep the versioned table at ``out_path`` equal to the current counts: each
    micro-batch receives the full aggregate (complete mode) and commits it as the new
    version, so a restart from the checkpoint never double counts."""
    counts = outcome_counts_stream(count_lines_stream(spark, source), masters)
    table = VersionedTable(out_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    out_dir = scratch_path(spark, "stream-outcomes")
    query = run_outcome_counts(spark, _landing_glob(folder), Masters.load(spark, folder), f"{out_dir}/counts",
                               f"{out_dir}/_checkpoint")
    query.awaitTermination()
    return VersionedTable(f"{out_dir}/counts").current(spark).select(
        "landing_day", "status", "step_name", F.col("lines").cast("bigint"))
