"""Company, location and product resolution jobs over the landed count lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally import schemas as S
from stocktally.functions import as_long, is_digits, key_digits, norm
from stocktally.operators import lenient, strict
from stocktally.operators import resolve as R
from stocktally.operators.joins import guarded_left_join
from stocktally.sources.tables import Masters, read_count_lines, read_table


# Valid company-location pairs in DuckDB SQL over views companies and locations.
COMPANY_LOCATION_PAIRS_SQL = """
SELECT DISTINCT l.owner_company_id AS company_id, l.location_id
FROM locations l JOIN companies c ON c.company_id = l.owner_company_id
WHERE l.location_id IS NOT NULL
UNION
SELECT DISTINCT c.company_id, l.location_id
FROM locations l CROSS JOIN companies c
WHERE l.owner_company_id IS NULL AND c.company_id IS NOT NULL AND l.location_id IS NOT NULL
"""

# One lookup row per barcode in DuckDB SQL: unit before case, then the lowest ids.
BARCODE_INDEX_SQL = """
SELECT barcode, product_id, variant_id, source FROM (
  SELECT barcode, product_id, variant_id, source,
         row_number() OVER (PARTITION BY barcode ORDER BY prio, product_id NULLS LAST, variant_id NULLS LAST) AS rn
  FROM (SELECT barcode, product_id, variant_id, 0 AS prio, 'unit' AS source FROM variants WHERE barcode IS NOT NULL
        UNION ALL
        SELECT barcode, product_id, variant_id, 1 AS prio, 'case' AS source FROM case_barcodes
        WHERE barcode IS NOT NULL))
WHERE rn = 1
"""


def company_location_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return R.company_location_pairs(read_table(spark, folder, "companies"),
                                    read_table(spark, folder, "locations"))


def resolve_company_location_strict(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_count_lines(spark, folder)
    df = lines.select(*S.LINE_ID, norm("company").alias("n_company"), norm("location").alias("n_location"))
    df = df.where(is_digits("n_company") & is_digits("n_location"))
    df = R.resolve_company_location_strict(df, read_table(spark, folder, "companies"),
                                           read_table(spark, folder, "locations"),
                                           as_long(F.col("n_company")), as_long(F.col("n_location")))
    return df.select(*S.LINE_ID, "company_id", "location_id")


def resolve_company_location_lenient(spark: SparkSession, folder: str) -> DataFrame:
    lines = lenient.clean_fields(read_table(spark, folder, "count_lines").select(*S.LINE_ID, *S.CONTENT_FIELDS))
    df = R.resolve_company_location_lenient(lines, read_table(spark, folder, "companies"),
                                            read_table(spark, folder, "locations"),
                                            key_digits("company"), key_digits("location"))
    return df.select(*S.LINE_ID, "company_id", "location_id")


def _mode_lines(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    lines = read_count_lines(spark, folder)
    return (lines.select(*S.LINE_ID, "line_uid", *[norm(c).alias(f"n_{c}") for c in S.CONTENT_FIELDS])
            .where(F.col("n_match_mode") == mode))


def resolve_direct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """CPD lines: the two codes are the ids and must exist as a pair in the variant master."""
    df = _mode_lines(spark, folder, "CPD").where(is_digits("n_product_code") & is_digits("n_variant_code"))
    keys = R.variant_keys(read_table(spark, folder, "variants")).select(
        F.col("product_id").alias("_p"), F.col("variant_id").alias("_v"),
        F.col("product_id").alias("product_id"), F.col("variant_id").alias("variant_id"))
    out = guarded_left_join(df, keys, [as_long(F.col("n_product_code")), as_long(F.col("n_variant_code"))],
                            ["_p", "_v"], salt=F.col("line_uid"))
    return out.select(*S.LINE_ID, "product_id", "variant_id")


def resolve_external_ids(spark: SparkSession, folder: str) -> DataFrame:
    df = _mode_lines(spark, folder, "CPE").where(is_digits("n_external_code"))
    index = R.external_index(read_table(spark, folder, "variants"))
    out = guarded_left_join(df, index, [as_long(F.col("n_external_code"))], ["external_id"],
                            salt=F.col("line_uid"))
    return out.select(*S.LINE_ID, "product_id", "variant_id")


def barcode_index(spark: SparkSession, folder: str) -> DataFrame:
    return R.barcode_index(read_table(spark, folder, "variants"), read_table(spark, folder, "case_barcodes"))


def resolve_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    df = _mode_lines(spark, folder, "CBA").where(is_digits("n_barcode"))
    index = barcode_index(spark, folder)
    out = guarded_left_join(df, index, [as_long(F.col("n_barcode"))], ["barcode"], salt=F.col("line_uid"))
    return out.select(*S.LINE_ID, "product_id", "variant_id", "source")


def resolve_legacy_codes(spark: SparkSession, folder: str) -> DataFrame:
    """CCO lines through the crosswalk, keeping only targets that exist (strict)."""
    def short(c):
        return F.col(c).isNotNull() & (F.length(c) <= S.MAX_LEGACY_CODE_CHARS)
    df = _mode_lines(spark, folder, "CCO").where(short("n_product_code") & short("n_variant_code"))
    index = R.legacy_index(read_table(spark, folder, "legacy_products"), read_table(spark, folder, "variants"))
    code = F.when(F.col("n_product_code") == F.col("n_variant_code"), F.col("n_product_code"))
    out = guarded_left_join(df, index, [code], ["legacy_code"], salt=F.col("line_uid"))
    return out.select(*S.LINE_ID, "product_id", "variant_id")


def resolve_products_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 4 over the lines that pass stages 1-3."""
    ev = strict.evaluate(read_count_lines(spark, folder), Masters.load(spark, folder))
    ev = ev.where(F.col("_reached4"))
    found = F.col("_found")
    return ev.select(*S.LINE_ID, F.col("n_match_mode").alias("match_mode"),
                     F.col("_product_id").alias("product_id"), F.col("_variant_id").alias("variant_id"),
                     found.alias("found"),
                     F.when(~found, F.lit(S.STEP_PRODUCT)).alias("step_name"),
                     F.when(~found, F.lit(S.MSG_NOT_FOUND)).alias("error_description"))


def _lenient_resolution(spark: SparkSession, folder: str) -> DataFrame:
    ev = lenient.evaluate(read_count_lines(spark, folder), Masters.load(spark, folder))
    return ev


def resolve_products_lenient(spark: SparkSession, folder: str) -> DataFrame:
    ev = _lenient_resolution(spark, folder)
    found = F.col("_variant_id").isNotNull()
    return ev.select(*S.LINE_ID, F.col("_product_id").alias("product_id"),
                     F.col("_variant_id").alias("variant_id"), "mapping_note",
                     F.when(~found, F.lit(S.LENIENT_NOT_FOUND[0])).alias("step_name"),
                     F.when(~found, F.lit(S.LENIENT_NOT_FOUND[1])).alias("error_description"))


def mapping_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines mapped to a product per match mode (exact cleaned mode), all four modes listed."""
    ev = _lenient_resolution(spark, folder)
    counts = (ev.where(F.col("c_match_mode").isin(*S.MATCH_MODES))
              .groupBy(F.col("c_match_mode").alias("match_mode"))
              .agg(F.count("_variant_id").alias("mapped")))
    modes = spark.createDataFrame([(m,) for m in S.MATCH_MODES], "match_mode string")
    return (modes.join(counts, "match_mode", "left")
            .select("match_mode", F.coalesce("mapped", F.lit(0)).cast("bigint").alias("mapped")))
