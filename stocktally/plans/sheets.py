"""Count sheets and line numbers: grouping, sheet ids and gap-free renumbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally import schemas as S
from stocktally.operators import numbering as N
from stocktally.operators import strict
from stocktally.operators.joins import guarded_left_join
from stocktally.sources.tables import Masters, read_count_lines, read_stock_counts, read_table

GROUP = ("company_id", "location_id", "count_date")


# Sheet groups in DuckDB SQL over a view stock_counts.
SHEET_GROUPS_SQL = """
SELECT company_id, location_id, count_date, count(*) AS lines
FROM stock_counts GROUP BY company_id, location_id, count_date
"""

# Sheet ids from 1 in DuckDB SQL.
ASSIGN_SHEET_IDS_SQL = """
SELECT company_id, location_id, count_date,
       row_number() OVER (ORDER BY company_id, location_id, count_date) AS sheet_id
FROM (SELECT DISTINCT company_id, location_id, count_date FROM stock_counts)
"""

# Totals per sheet in DuckDB SQL.
SHEET_TOTALS_SQL = """
SELECT sheet_id, count(*) AS lines, CAST(sum(quantity) AS DECIMAL(38, 3)) AS total_quantity,
       CAST(coalesce(sum(CASE WHEN quantity IS NOT NULL AND unit_cost IS NOT NULL
                              THEN quantity * unit_cost END), 0) AS DECIMAL(38, 9)) AS total_value
FROM stock_counts GROUP BY sheet_id
"""


def sheet_groups(spark: SparkSession, folder: str) -> DataFrame:
    return N.sheet_groups(read_table(spark, folder, "stock_counts"), GROUP, out="lines")


def assign_sheet_ids(spark: SparkSession, folder: str, first_id: int = 1) -> DataFrame:
    groups = read_table(spark, folder, "stock_counts").select(*GROUP).distinct()
    return N.rank_groups(groups, first_id, "sheet_id", GROUP).select(*GROUP, "sheet_id")


def number_lines_strict(spark: SparkSession, folder: str, first_id: int = 1) -> DataFrame:
    """Renumber count facts: a sheet per group and line numbers over the whole load."""
    facts = read_stock_counts(spark, folder)
    numbered = N.number_sheets_and_lines(
        facts, eligible=F.lit(True), first_sheet_id=first_id, group_keys=GROUP,
        line_order=("sheet_id", "line_no", "line_uid"), sheet_out="new_sheet_id",
        line_out="new_line_no", label="renumber-facts")
    return numbered.select("sheet_id", "line_no", "new_sheet_id", "new_line_no")


def number_lines_lenient(spark: SparkSession, folder: str, sheet_id: int = 1) -> DataFrame:
    """One sheet for the run and line numbers over every landed line."""
    lines = read_count_lines(spark, folder).select(*S.LINE_ID, "line_uid")
    numbered = N.sequence(lines, ["received_ts", "file_name", "line_no", "line_uid"], out="seq_no",
                          label="lenient-lines")
    return numbered.select(*S.LINE_ID, F.lit(sheet_id).cast("bigint").alias("sheet_id"), "seq_no")


def sheet_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, counted quantity and counted value per sheet (exact decimals)."""
    facts = read_table(spark, folder, "stock_counts")
    value = F.when(F.col("quantity").isNotNull() & F.col("unit_cost").isNotNull(),
                   F.col("quantity") * F.col("unit_cost"))
    return (facts.groupBy("sheet_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("decimal(38,3)").alias("total_quantity"),
                 F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,9)").alias("total_value")))


def sheet_ids_across_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing is its own strict run, taken in (received_ts, file_name) order; sheet
    ids continue from run to run and line numbers restart in every run.

    Ranking the (landing, company, location, day) groups of accepted lines in landing
    order gives exactly "1 + the largest id of earlier runs" for each run's first
    sheet; line numbers are one global sequence shifted back to each run's start.
    """
    ev = strict.evaluate(read_count_lines(spark, folder), Masters.load(spark, folder))
    ok = (ev.where(F.col("_passed5"))
          .select(*S.LINE_ID, "line_uid", "company_id", "location_id", F.col("_date").alias("count_date")))
    landing = ["received_ts", "file_name"]
    seq = N.sequence(ok, [*landing, *GROUP, "line_no", "line_uid"], out="_global", label="run-lines")
    # groups come from the stored sequence, so the evaluation above runs once
    groups = seq.select(*landing, *GROUP).distinct().withColumn("_g_uid", F.xxhash64(*landing, *GROUP))
    sheets = N.sequence(groups, [*landing, *GROUP, "_g_uid"], out="sheet_id", label="run-sheets")
    starts = seq.groupBy(*landing).agg(F.min("_global").alias("_start"))
    seq = seq.join(starts, landing).withColumn("seq_no", F.col("_global") - F.col("_start") + 1)
    sheets = sheets.select(*[F.col(c).alias(f"_s_{c}") for c in (*landing, *GROUP)], "sheet_id")
    out = guarded_left_join(seq, sheets, [F.col(c) for c in (*landing, *GROUP)],
                            [f"_s_{c}" for c in (*landing, *GROUP)], salt=F.col("line_uid"))
    return out.select(*S.LINE_ID, "sheet_id", "seq_no", *GROUP)
