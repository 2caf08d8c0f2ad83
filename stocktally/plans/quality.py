"""Data-quality, profiling and assistance jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally import schemas as S
from stocktally.operators import approx, gaps, quality, rule_tables, strict, suggest
from stocktally.sources.tables import Masters, read_count_lines, read_stock_counts, read_table

ITEMS_TO_RECOUNT_SQL = """
WITH moved AS (SELECT company_id, location_id, product_id, variant_id, max(movement_date) AS movement_date
               FROM balances GROUP BY ALL),
counted AS (SELECT company_id, location_id, product_id, variant_id, max(count_date) AS count_date
            FROM stock_counts GROUP BY ALL)
SELECT company_id, location_id, product_id, variant_id,
       CASE WHEN count_date IS NULL THEN 'never counted' ELSE 'moved since' END AS reason, count_date, movement_date
FROM moved LEFT JOIN counted USING (company_id, location_id, product_id, variant_id)
WHERE count_date IS NULL OR movement_date > count_date
"""

# One reference after the other: (table, master table, columns, key of the master table).
BROKEN_MASTER_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS from_table, '{master}' AS to_table, concat_ws('/', {', '.join(columns)}) AS key_value, "
    f"count(*) AS row_count FROM {name} AS t WHERE {' AND '.join(f'{c} IS NOT NULL' for c in columns)}"
    + (" AND convert_flag = 'T'" if name == "legacy_products" else "")
    + f" AND NOT EXISTS (SELECT 1 FROM {master} AS m WHERE "
    + " AND ".join(f"m.{k} = t.{c}" for c, k in zip(columns, keys)) + ") GROUP BY ALL"
    for name, master, columns, keys in gaps.REFERENCES)


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.redelivered_files(read_table(spark, folder, "count_lines"))


def late_count_lines(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    return quality.late_count_lines(read_table(spark, folder, "count_lines"), days)


def duplicate_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_count_lines(read_table(spark, folder, "count_lines"))


def master_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.master_key_conflicts(read_table(spark, folder, "variants"),
                                        read_table(spark, folder, "case_barcodes"),
                                        read_table(spark, folder, "legacy_products"),
                                        read_table(spark, folder, "price_policy"))


def approx_distinct_variants_per_location(spark: SparkSession, folder: str) -> DataFrame:
    return approx.distinct_variants_per_location(read_table(spark, folder, "stock_counts"))


def approx_quantity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.quantity_quantiles(read_table(spark, folder, "stock_counts"))


def approx_busiest_items(spark: SparkSession, folder: str) -> DataFrame:
    return approx.busiest_items(read_table(spark, folder, "count_lines"))


def suggest_variant_for_unresolved(spark: SparkSession, folder: str) -> DataFrame:
    """Lines rejected because their codes are malformed or do not resolve (strict stages
    3 and 4), each with the variant its description most likely names."""
    masters = Masters.load(spark, folder)
    ev = strict.evaluate(read_count_lines(spark, folder), masters)
    unresolved = ev.where((F.size("_e1") == 0) & (F.size("_e2") == 0) & ~F.col("_found")).select(
        *S.LINE_ID, "line_uid", F.col("n_match_mode").alias("match_mode"),
        F.col("raw_description").alias("description"))
    out = suggest.suggest_variants(unresolved, masters.variants, masters.products)
    return out.select(*S.LINE_ID, "match_mode", "description", "suggested_product_id", "suggested_variant_id",
                      "matched_on", F.col("candidates").cast("bigint"))


def flag_unusual_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Strict-accepted count lines whose quantity is far outside the loaded history of
    the same item at the same company and location."""
    ev = strict.evaluate(read_count_lines(spark, folder), Masters.load(spark, folder))
    accepted = ev.where(F.col("_passed5")).select(
        *S.LINE_ID, "line_uid", F.col("_product_id").alias("product_id"), F.col("_variant_id").alias("variant_id"),
        "company_id", "location_id", F.col("_date").alias("count_date"),
        F.col("_qty").try_cast(S.QTY).alias("quantity"))
    return suggest.unusual_counts(accepted, read_stock_counts(spark, folder))


def rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """How many count lines break each rule of the strict import's first three stages."""
    values = strict.read_values(read_count_lines(spark, folder), read_table(spark, folder, "companies"),
                                read_table(spark, folder, "locations"))
    return rule_tables.count_failures(values, rule_tables.strict_rule_table(spark))


def items_to_recount(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.items_to_recount(read_table(spark, folder, "balances"), read_table(spark, folder, "stock_counts"))


def broken_master_references(spark: SparkSession, folder: str) -> DataFrame:
    """Ids in any table that name a product, variant, company or location that isn't in its master table."""
    names = {name for reference in gaps.REFERENCES for name in reference[:2]}
    return gaps.broken_references({name: read_table(spark, folder, name) for name in names})
