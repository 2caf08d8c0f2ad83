"""Data-quality checks on landed files and master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally import schemas as S
from stocktally.functions import norm, strict_date, utc_day


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files that landed more than once, and whether every landing holds the same bag
    of lines (line number and the twelve fields, nulls equal, exact text).

    Exact bag equality without collecting any file: count each distinct line content
    per landing, then a file is identical when every content occurs in every landing
    the same number of times."""
    landing = lines.groupBy("file_name", "received_ts").agg(F.count(F.lit(1)).alias("_n"))
    per_file = (landing.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("landings"), F.min("received_ts").alias("first_received"),
                     F.max("received_ts").alias("last_received"), F.max("_n").alias("max_lines"))
                .where(F.col("landings") > 1))
    content = ["line_no", *S.CONTENT_FIELDS]
    multi = lines.join(per_file.select("file_name"), "file_name", "left_semi")
    per_landing = multi.groupBy("file_name", "received_ts", *content).agg(F.count(F.lit(1)).alias("_c"))
    per_content = (per_landing.groupBy("file_name", *content)
                   .agg(F.count(F.lit(1)).alias("_in"), F.min("_c").alias("_lo"), F.max("_c").alias("_hi")))
    uneven = (per_content.join(per_file.select("file_name", "landings"), "file_name")
              .where((F.col("_in") != F.col("landings")) | (F.col("_lo") != F.col("_hi")))
              .select("file_name").distinct().withColumn("_uneven", F.lit(True)))
    return (per_file.join(uneven, "file_name", "left")
            .select("file_name", F.col("landings").cast("bigint"), "first_received", "last_received",
                    F.col("max_lines").cast("bigint"), F.col("_uneven").isNull().alias("identical")))


def late_count_lines(lines: DataFrame, days: int = 30) -> DataFrame:
    """Lines that landed more than ``days`` days after their (strictly parsed) count day."""
    d = strict_date(norm("count_date"))
    late = F.datediff(utc_day("received_ts"), d)
    return (lines.select(*S.LINE_ID, d.alias("count_date"), late.cast("bigint").alias("days_late"))
            .where(F.col("days_late") > days))


def duplicate_count_lines(lines: DataFrame) -> DataFrame:
    """Groups of two or more lines of one file with identical content (exact, nulls equal)."""
    return (lines.groupBy("file_name", *S.CONTENT_FIELDS)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line"),
                 F.sort_array(F.collect_set("line_no")).alias("line_nos"),
                 F.count_distinct("received_ts").alias("landings"))
            .where(F.col("copies") >= 2)
            .select("file_name", "first_line", "line_nos", F.col("copies").cast("bigint"),
                    F.col("landings").cast("bigint")))


def _ids(*cols) -> F.Column:
    return F.concat_ws("/", *[F.col(c).cast("string") for c in cols])


def master_key_conflicts(variants: DataFrame, case_barcodes: DataFrame, legacy_products: DataFrame,
                         price_policy: DataFrame) -> DataFrame:
    """Lookup keys that point at more than one target, per kind of key."""
    def conflicts(df, kind, key_value, key_cols, target_cols):
        present = F.lit(True)
        for k in key_cols:
            present = present & F.col(k).isNotNull()
        return (df.where(present)
                .groupBy(*key_cols)
                .agg(F.count_distinct(F.struct(*[F.col(t) for t in target_cols])).alias("targets"),
                     F.first(key_value).alias("key_value"))
                .where(F.col("targets") > 1)
                .select(F.lit(kind).alias("kind"), "key_value", F.col("targets").cast("bigint")))

    barcodes = (variants.select("barcode", "product_id", "variant_id")
                .unionByName(case_barcodes.select("barcode", "product_id", "variant_id")))
    legacy = legacy_products.where(F.col("convert_flag") == "T")
    from stocktally.operators.costing import COST_FIELDS
    parts = [
        conflicts(variants, "external_id", _ids("external_id"), ["external_id"], ["product_id", "variant_id"]),
        conflicts(barcodes, "barcode", _ids("barcode"), ["barcode"], ["product_id", "variant_id"]),
        conflicts(legacy, "legacy_code", F.col("legacy_code"), ["legacy_code"],
                  ["new_product_id", "new_variant_id"]),
        conflicts(variants, "variant_id", _ids("variant_id"), ["variant_id"], ["product_id"]),
        conflicts(price_policy, "policy", _ids("product_id", "variant_id", "company_id"),
                  ["product_id", "variant_id", "company_id"], COST_FIELDS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
