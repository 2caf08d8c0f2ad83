"""Approximate profiles of the count data, with bounded memory per group.

HyperLogLog++ for distinct counts, the Greenwald-Khanna based ``percentile_approx``
for quantiles and a frequent-items sketch for heavy hitters: each group keeps a
fixed-size sketch, merged map-side, so a hot item or location costs no more than a
cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.functions import norm
from stocktally.operators.joins import checked_broadcast


def distinct_variants_per_location(facts: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct (product, variant) per (company, location), exact line count."""
    return (facts.groupBy("company_id", "location_id")
            .agg(F.approx_count_distinct(F.xxhash64("product_id", "variant_id"), rsd).cast("double")
                 .alias("est_variants"),
                 F.count(F.lit(1)).alias("lines")))


def quantity_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of quantity per variant (rank error at most
    n / accuracy), with the exact number of non-null quantities."""
    q = facts.where(F.col("quantity").isNotNull())
    return (q.groupBy("product_id", "variant_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.percentile_approx("quantity", [0.5, 0.9], accuracy).alias("_p"))
            .select("product_id", "variant_id", "lines",
                    F.col("_p")[0].cast("decimal(12,3)").alias("p50"),
                    F.col("_p")[1].cast("decimal(12,3)").alias("p90")))


def item_of_line() -> tuple[F.Column, F.Column]:
    """(mode, code) naming the item a count line counts, or nulls when it names none."""
    mode = norm("match_mode")
    pc, vc = norm("product_code"), norm("variant_code")
    code = (F.when(mode.isin("CPD", "CCO") & pc.isNotNull() & vc.isNotNull(), F.concat_ws("|", pc, vc))
            .when(mode == "CPE", norm("external_code"))
            .when(mode == "CBA", norm("barcode")))
    return mode, code


def busiest_items(lines: DataFrame, share: float = 0.01, floor: float = 0.005) -> DataFrame:
    """Items holding at least ``share`` of all lines (never below ``floor``).

    A frequent-items sketch (bounded by 1/floor entries per partition, merged on the
    driver) proposes candidates; only those candidates, at most a few hundred, are
    then counted by a broadcast semi join and a partial aggregate.
    """
    mode, code = item_of_line()
    items = lines.select(F.concat_ws("\u0001", mode, code).alias("_item"), mode.alias("match_mode"),
                         code.alias("item_code"))
    total = lines.count()
    sketch = items.where(F.col("item_code").isNotNull()).stat.freqItems(["_item"], support=floor)
    candidates = sketch.collect()[0][0] if total else []
    spark = lines.sparkSession
    cand = spark.createDataFrame([(c,) for c in candidates], "_item string")
    counted = (items.join(checked_broadcast(cand), "_item", "left_semi")
               .groupBy("match_mode", "item_code").agg(F.count(F.lit(1)).alias("_n")))
    return (counted.where(F.col("_n") >= F.lit(floor * total))
            .select("match_mode", "item_code", F.col("_n").cast("double").alias("est_lines")))
