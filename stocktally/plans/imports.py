"""The two imports as jobs over a folder of tables, and everything derived from one run:
loaded facts, the audit trail, outcome summaries and the exception reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally import schemas as S
from stocktally.functions import clip, norm
from stocktally.operators import lenient, strict
from stocktally.sources.tables import Masters, read_count_lines, read_table

AUDIT_RUN_ID = "r1"
AUDIT_RUN_TS = datetime(2026, 1, 1, 0, 0, 0)


# ---------------------------------------------------------------- strict

def strict_run(spark: SparkSession, folder: str, text: bool = False, accepted_only: bool = False) -> DataFrame:
    """The numbered strict import of every landed line (evaluated rows stored once)."""
    return strict.import_strict(read_count_lines(spark, folder), Masters.load(spark, folder), text=text,
                                accepted_only=accepted_only)


def strict_outcomes(spark: SparkSession, folder: str, text: bool | Sequence[str] = False, decimal_mark: str = ".",
                    keep_lots: bool = False, only_without_cost: bool = False) -> DataFrame:
    """The strict outcome of every landed line, for jobs that don't show sheets and line numbers; or of those
    without a positive cost, for jobs that show no others.

    Lines are only sorted and numbered if there are so many that a number might not fit the fact table."""
    lines, masters = read_count_lines(spark, folder), Masters.load(spark, folder)
    choices = {"text": text, "decimal_mark": decimal_mark, "lots": masters.lots if keep_lots else None}
    if read_table(spark, folder, "count_lines").count() > S.INT32_MAX:
        return strict.import_strict(lines, masters, **choices)
    if only_without_cost:
        lines = strict.without_cost(lines, decimal_mark)
    return strict.unnumbered_outcomes(lines, masters, **choices)


def import_counts_strict(spark: SparkSession, folder: str) -> DataFrame:
    return strict_run(spark, folder).select(*S.LINE_ID, *strict.OUTCOME_COLUMNS)


def import_counts_with_lots(spark: SparkSession, folder: str) -> DataFrame:
    """The strict import for stock that is kept by lot: no line is refused for its lot, and each loaded line says
    under which lot it is loaded and whether that lot must be created or was dropped."""
    columns = [c for c in strict.OUTCOME_COLUMNS if c not in ("sheet_id", "seq_no")]
    return strict_outcomes(spark, folder, keep_lots=True).select(*S.LINE_ID, *columns, "lot_id", "lot_action")


def load_counts_strict(spark: SparkSession, folder: str) -> DataFrame:
    return strict_facts(strict_run(spark, folder, accepted_only=True))


def strict_facts(result: DataFrame) -> DataFrame:
    """Fact rows of a strict run: one per Success line, with a lot only if the import kept lots."""
    lot = F.col("lot_id") if "lot_id" in result.columns else F.lit(None).cast("string").alias("lot_id")
    return (result.where(F.col("status") == "Success")
            .select(F.col("location_id").cast("bigint"), F.col("company_id").cast("bigint"), "sheet_id",
                    F.col("seq_no").alias("line_no"), "product_id", "variant_id", lot, "count_date",
                    F.col("quantity").cast(S.QTY), F.col("unit_cost").cast(S.COST)))


def strict_audit(result: DataFrame, run_id: str, run_ts: datetime) -> DataFrame:
    """The audit trail of a strict run, clipped for storage: the normalised fields cut to
    100 characters and the error to 500.  Values of stages a line never reached are
    null because the outcome columns are already masked by stage."""
    return result.select(
        F.lit(run_id).alias("run_id"), F.lit(run_ts).cast("timestamp").alias("run_ts"), *S.LINE_ID,
        *[clip(norm(F.col(f"raw_{c}")), S.AUDIT_FIELD_CHARS).alias(c) for c in S.CONTENT_FIELDS],
        "status", "step_name", clip(F.col("error_description"), S.AUDIT_ERROR_CHARS).alias("error_description"),
        "product_id", "variant_id", "sheet_id", "seq_no", "cost_note")


def import_audit_strict(spark: SparkSession, folder: str) -> DataFrame:
    return strict_audit(strict_run(spark, folder, text=True), AUDIT_RUN_ID, AUDIT_RUN_TS)


def unloadable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that pass stages 1-5 but would not fit the fact table."""
    result = strict_run(spark, folder, accepted_only=True)
    refused = result.where(F.col("_fail6").isNotNull())
    return refused.select(*S.LINE_ID, F.col("_fail6").alias("failed_column"),
                          F.lit(S.STEP_OUTPUT).alias("step_name"))


def outcome_counts_by_step(spark: SparkSession, folder: str) -> DataFrame:
    return (strict_outcomes(spark, folder).groupBy("status", "step_name")
            .agg(F.count(F.lit(1)).alias("lines")))


def status_summary_of(result: DataFrame) -> DataFrame:
    return result.groupBy(F.trim(F.col("status")).alias("status")).agg(F.count(F.lit(1)).alias("lines"))


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return status_summary_of(strict_outcomes(spark, folder))


def status_line_of(summary: DataFrame) -> DataFrame:
    """One line 'STATUS COUNT   /   STATUS COUNT' in ascending status order, plus the total."""
    pair = F.struct(F.col("status").alias("s"),
                    F.concat_ws(" ", F.col("status"), F.col("lines").cast("string")).alias("t"))
    return summary.agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(pair)), lambda p: p.getField("t")),
                     "   /   ").alias("line"),
        F.sum("lines").cast("bigint").alias("total"))


def import_status_line(spark: SparkSession, folder: str) -> DataFrame:
    return status_line_of(status_summary(spark, folder))


def rejected_report_of(result: DataFrame) -> DataFrame:
    return (result.where(F.col("status") == "Error")
            .select(*S.LINE_ID, *strict.normalized_fields(), "error_description"))


def _cost_changed() -> Column:
    return (F.col("status") == "Success") & F.col("cost_note").isNotNull()


def cost_change_report_of(result: DataFrame) -> DataFrame:
    return result.where(_cost_changed()).select(*S.LINE_ID, *strict.normalized_fields(),
                                                F.col("unit_cost").alias("new_cost"), "cost_note")


def lot_report_of(result: DataFrame) -> DataFrame:
    """Loaded lines whose lot was created for them, or dropped because their item isn't kept by lot."""
    return result.where(F.col("lot_action").isNotNull()).select(*S.LINE_ID, *strict.normalized_fields(), "lot_id", "lot_action")


def rejected_report_strict(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_report_of(strict_outcomes(spark, folder, text=True))


def cost_change_report_strict(spark: SparkSession, folder: str) -> DataFrame:
    return cost_change_report_of(strict_outcomes(spark, folder, text=True, only_without_cost=True))


def export_import_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Both strict exception reports in one pass, tagged by report; a line is in one of them at most."""
    rejected = F.col("status") == "Error"
    return (strict_outcomes(spark, folder, text=True).where(rejected | _cost_changed())
            .select(F.when(rejected, F.lit("rejected")).otherwise(F.lit("cost_change")).alias("report"), *S.LINE_ID,
                    *strict.normalized_fields(), F.when(~rejected, F.col("unit_cost")).alias("new_cost"),
                    F.when(~rejected, F.col("cost_note")).alias("cost_note"), "error_description"))


def quarantined(result: DataFrame) -> DataFrame:
    """Raw, untouched text of every rejected line with the step and error that rejected it."""
    return (result.where(F.col("status") == "Error")
            .select(*S.LINE_ID, *[F.col(f"raw_{c}").alias(c) for c in S.CONTENT_FIELDS],
                    "step_name", "error_description"))


def quarantine_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quarantined(strict_outcomes(spark, folder, text=True))


# ---------------------------------------------------------------- lenient

def lenient_run(spark: SparkSession, folder: str, text: bool = False, **choices) -> DataFrame:
    return lenient.import_lenient(read_count_lines(spark, folder), Masters.load(spark, folder), text=text, **choices)


def lenient_status(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient outcomes without line numbers (which no outcome depends on)."""
    return lenient.evaluate(read_count_lines(spark, folder), Masters.load(spark, folder))


def import_counts_lenient(spark: SparkSession, folder: str) -> DataFrame:
    result = lenient_run(spark, folder)
    return result.select(*S.LINE_ID, "status", "step_name", "error_description", "product_id", "variant_id",
                         "company_id", "location_id", "count_date",
                         F.col("quantity").cast(S.LENIENT_QTY), F.col("unit_cost").cast(S.LENIENT_COST),
                         "mapping_note", "cost_note", "sheet_id", "seq_no")


def lenient_facts(result: DataFrame) -> DataFrame:
    """Fact rows of a lenient run: every line not marked Error, lot dropped, user 2."""
    return (result.where(F.coalesce(F.col("status"), F.lit("")) != "Error")
            .select("location_id", "company_id", "sheet_id", F.col("seq_no").alias("line_no"),
                    "product_id", "variant_id", F.lit(None).cast("string").alias("lot_id"), "count_date",
                    F.col("quantity").try_cast(S.QTY).alias("quantity"),
                    F.col("unit_cost").try_cast(S.COST).alias("unit_cost"),
                    F.lit(S.LENIENT_USER_ID).cast("bigint").alias("user_id"),
                    F.lit(S.LENIENT_FACT_DESCRIPTION).alias("description")))


def unfit_lenient_values(result: DataFrame) -> DataFrame:
    """(line, column_name, value) for each value of a loaded lenient line that the fact table is
    too narrow for, and which is therefore null in the facts."""
    wide = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                              (F.col(c).isNotNull() & F.col(c).try_cast(kind).isNull()).alias("unfit"))
                     for c, kind in (("quantity", S.QTY), ("unit_cost", S.COST))])
    loaded = result.where(F.coalesce(F.col("status"), F.lit("")) != "Error")
    return (loaded.select(*S.LINE_ID, F.explode(wide).alias("v")).where("v.unfit")
            .select(*S.LINE_ID, "v.column_name", "v.value"))


def load_counts_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return lenient_facts(lenient_run(spark, folder, columns=("status", *COMPARED)))


def _lenient_report(result: DataFrame, note: str) -> DataFrame:
    return result.select(
        *S.LINE_ID, *[F.col(f"c_{c}").alias(c) for c in
                      ("product_code", "variant_code", "external_code", "description", "company", "location",
                       "lot")],
        F.col("quantity").cast(S.LENIENT_QTY), "count_date", F.col("unit_cost").cast(S.LENIENT_COST),
        F.col(note).alias("note"))


def rejected_report_lenient(spark: SparkSession, folder: str) -> DataFrame:
    result = lenient_status(spark, folder)
    return _lenient_report(result.where(F.col("status") == "Error"), "error_description")


def cost_change_report_lenient(spark: SparkSession, folder: str) -> DataFrame:
    result = lenient_status(spark, folder)
    keep = (F.coalesce(F.col("status"), F.lit("")) != "Error") & F.col("cost_note").isNotNull()
    return _lenient_report(result.where(keep), "cost_note")


def invalid_date_count(spark: SparkSession, folder: str) -> DataFrame:
    from stocktally.functions import lenient_date
    lines = lenient.clean_fields(read_count_lines(spark, folder).select(*S.LINE_ID, *S.CONTENT_FIELDS))
    return lines.agg(F.count_if(lenient_date("count_date").isNull()).cast("bigint").alias("invalid"))


# ---------------------------------------------------------------- comparison

COMPARED = ("product_id", "variant_id", "company_id", "location_id", "count_date", "quantity", "unit_cost")


def profile_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Lines where the two rule sets disagree on acceptance or, when both accept, on a
    loaded value.  The lenient rules run on the strict outcome rows, so no join pairs them up."""
    masters = Masters.load(spark, folder)
    kept = {"strict_status": "status", "strict_error": "error_description", **{f"s_{c}": c for c in COMPARED}}
    judged = strict_outcomes(spark, folder, text=lenient.READ_FIELDS).select(
        *S.LINE_ID, "line_uid", *[F.col(f"raw_{c}").alias(c) for c in lenient.READ_FIELDS],
        *[F.col(c).alias(name) for name, c in kept.items()])
    both = lenient.evaluate(judged, masters, carry=list(kept))
    s_ok = F.col("strict_status") == "Success"
    l_ok = F.coalesce(F.col("status"), F.lit("")) != "Error"
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"s_{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in COMPARED]))
    both = both.withColumn("differs", F.when(s_ok & l_ok, differs).otherwise(F.array().cast("array<string>")))
    return both.where((s_ok != l_ok) | (F.size("differs") > 0)).select(
        *S.LINE_ID, "strict_status", F.col("status").alias("lenient_status"), "strict_error",
        F.col("error_description").alias("lenient_error"), "differs")


def _sql_file(name: str) -> str:
    from pathlib import Path
    return (Path(__file__).with_name(name)).read_text(encoding="utf-8")


# The strict and lenient imports in DuckDB SQL (files beside this module), and
# summaries built on the strict one.
IMPORT_COUNTS_STRICT_SQL = _sql_file("import_counts_strict.sql")
IMPORT_COUNTS_LENIENT_SQL = _sql_file("import_counts_lenient.sql")
OUTCOME_COUNTS_BY_STEP_SQL = (
    "SELECT status, step_name, count(*) AS lines FROM (" + IMPORT_COUNTS_STRICT_SQL + ") GROUP BY status, step_name")
STATUS_SUMMARY_SQL = (
    "SELECT trim(status) AS status, count(*) AS lines FROM (" + IMPORT_COUNTS_STRICT_SQL + ") GROUP BY trim(status)")
LOAD_COUNTS_STRICT_SQL = (
    "SELECT location_id, company_id, sheet_id, seq_no AS line_no, product_id, variant_id, "
    "CAST(NULL AS VARCHAR) AS lot_id, count_date, quantity, unit_cost FROM (" + IMPORT_COUNTS_STRICT_SQL
    + ") WHERE status = 'Success'")
LOAD_COUNTS_LENIENT_SQL = (
    "SELECT location_id, company_id, sheet_id, seq_no AS line_no, product_id, variant_id, "
    "CAST(NULL AS VARCHAR) AS lot_id, count_date, try_cast(quantity AS DECIMAL(12, 3)) AS quantity, "
    "try_cast(unit_cost AS DECIMAL(15, 6)) AS unit_cost, 2 AS user_id, 'ORIGINÁRIO DE CONVERSAO PY' AS description "
    "FROM (" + IMPORT_COUNTS_LENIENT_SQL + ") WHERE coalesce(status, '') <> 'Error'")
INVALID_DATE_COUNT_SQL = (
    "SELECT count(*) FILTER (WHERE count_date IS NULL) AS invalid FROM (" + IMPORT_COUNTS_LENIENT_SQL + ")")
NUMBER_LINES_LENIENT_SQL = (
    "SELECT file_name, line_no, received_ts, 1 AS sheet_id, "
    "row_number() OVER (ORDER BY received_ts, file_name, line_no) AS seq_no FROM count_lines")
