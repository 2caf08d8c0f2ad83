"""Jobs that tell what stock a load leaves, and what stands between the landed lines and that stock."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.operators import position as P
from stocktally.operators import strict
from stocktally.plans.imports import load_counts_strict, strict_outcomes
from stocktally.sources.tables import Masters, read_count_lines, read_table

# The latest stock positions in DuckDB SQL over views stock_counts and price_policy.
LATEST_STOCK_POSITION_SQL = """
WITH pol AS (
  SELECT DISTINCT ON (product_id, variant_id, company_id) product_id, variant_id, company_id,
         CASE WHEN managerial_cost > 0 THEN managerial_cost WHEN last_purchase_cost > 0 THEN last_purchase_cost
              WHEN invoice_cost > 0 THEN invoice_cost WHEN replacement_cost > 0 THEN replacement_cost END AS c
  FROM price_policy
  ORDER BY product_id, variant_id, company_id, managerial_cost NULLS FIRST, last_purchase_cost NULLS FIRST,
           invoice_cost NULLS FIRST, replacement_cost NULLS FIRST),
last AS (
  SELECT *, max(count_date) OVER (PARTITION BY company_id, location_id, product_id, variant_id) AS last_date
  FROM stock_counts),
costed AS (
  SELECT s.*, CASE WHEN s.unit_cost > 0 THEN s.unit_cost
                   ELSE coalesce(CAST(regexp_extract(CAST(p.c AS VARCHAR), '^[0-9]+(\\.[0-9]{0,6})?')
                                      AS DECIMAL(25, 6)), 1) END AS cost
  FROM last s LEFT JOIN pol p USING (product_id, variant_id, company_id)
  WHERE s.count_date = s.last_date)
SELECT company_id, location_id, product_id, variant_id, count_date, count(*) AS lines,
       CAST(sum(coalesce(quantity, 0)) AS DECIMAL(38, 3)) AS quantity,
       CAST(sum(coalesce(quantity, 0) * cost) AS DECIMAL(38, 9)) AS value
FROM costed GROUP BY ALL
"""

# Stock values at month ends, from the statement above over the counts up to each day.
MONTH_END_STOCK_VALUE_SQL = " UNION ALL ".join(
    f"SELECT DATE '{end}' AS month_end, company_id, location_id, count(*) AS items, "
    "CAST(sum(quantity) AS DECIMAL(38, 3)) AS quantity, CAST(sum(value) AS DECIMAL(38, 9)) AS value FROM ("
    + LATEST_STOCK_POSITION_SQL.replace("FROM stock_counts)", f"FROM stock_counts WHERE count_date <= DATE '{end}')")
    + ") GROUP BY ALL"
    for end in (date(year + month // 12, month % 12 + 1, 1) - timedelta(days=1)
                for year in (2023, 2024, 2025) for month in range(1, 13)))


def latest_stock_position(spark: SparkSession, folder: str) -> DataFrame:
    return P.latest_position(read_table(spark, folder, "stock_counts"), read_table(spark, folder, "price_policy"))


def month_end_stock_value(spark: SparkSession, folder: str) -> DataFrame:
    """The stock value of every place at the month ends of 2023 to 2025."""
    return P.month_end_values(read_table(spark, folder, "stock_counts"), read_table(spark, folder, "price_policy"),
                              date(2023, 1, 31), date(2025, 12, 31))


def compare_reload(spark: SparkSession, folder: str) -> DataFrame:
    """How the positions would change if the strict import replaced the loaded facts, which stay as they are."""
    new = P.latest_position(load_counts_strict(spark, folder), read_table(spark, folder, "price_policy"))
    return P.position_changes(latest_stock_position(spark, folder), new)


def double_counted_stock(spark: SparkSession, folder: str) -> DataFrame:
    return P.double_counted(strict_outcomes(spark, folder))


def unresolved_codes(spark: SparkSession, folder: str) -> DataFrame:
    return P.unresolved_codes(strict.evaluate(read_count_lines(spark, folder), Masters.load(spark, folder)))


def compare_decimal_marks(spark: SparkSession, folder: str) -> DataFrame:
    """What each landing loads if its numbers are read with a decimal point and with a decimal comma."""
    landing = ["file_name", "received_ts"]
    with_comma = F.contains(F.concat_ws(" ", "quantity", "unit_cost"), F.lit(","))
    parts = [read_table(spark, folder, "count_lines").groupBy(*landing)
             .agg(F.count(F.lit(1)).alias("lines"), F.count_if(with_comma).alias("comma_lines"))]
    for name, mark in (("point", "."), ("comma", ",")):
        loaded = strict_outcomes(spark, folder, decimal_mark=mark).where("status = 'Success'")
        parts.append(loaded.groupBy(*landing).agg(
            F.count(F.lit(1)).alias(f"loaded_{name}"), F.sum("quantity").cast(P.QUANTITY_SUM).alias(f"quantity_{name}"),
            F.sum(F.col("quantity") * F.col("unit_cost")).cast(P.VALUE_SUM).alias(f"value_{name}")))
    marks = parts[0].join(parts[1], landing, "left").join(parts[2], landing, "left")
    figures = [f"{figure}_{name}" for figure in ("loaded", "quantity", "value") for name in ("point", "comma")]
    return marks.fillna(0, figures).select(*landing, "lines", "comma_lines", *figures)
