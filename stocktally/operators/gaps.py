"""What is missing: counts that are due, and master rows that ids point at."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.operators.position import ITEM_AND_PLACE

ITEM = ("product_id", "variant_id")
# From which table and columns which master table is referred to, by the columns of its key.
REFERENCES = (
    *((name, "variants", ITEM, ITEM) for name in ("case_barcodes", "lots", "price_policy", "balances", "stock_counts")),
    ("legacy_products", "variants", ("new_product_id", "new_variant_id"), ITEM),
    ("variants", "products", ("product_id",), ("product_id",)),
    *((name, "companies", ("company_id",), ("company_id",)) for name in ("price_policy", "balances", "stock_counts")),
    ("locations", "companies", ("owner_company_id",), ("company_id",)),
    *((name, "locations", ("location_id",), ("location_id",)) for name in ("balances", "stock_counts")),
)


def items_to_recount(balances: DataFrame, counts: DataFrame) -> DataFrame:
    """Items with a balance at a place where they were never counted, or moved after their last count.

    Both tables are reduced to one row per item and place before they meet, so an item that fills either of them
    costs no more than others."""
    moved = balances.groupBy(*ITEM_AND_PLACE).agg(F.max("movement_date").alias("movement_date"))
    counted = counts.groupBy(*ITEM_AND_PLACE).agg(F.max("count_date").alias("count_date"), F.lit(True).alias("_counted"))
    reason = (F.when(F.col("_counted").isNull(), "never counted")
              .when(F.col("movement_date") > F.col("count_date"), "moved since"))
    return (moved.join(counted, ITEM_AND_PLACE, "left").withColumn("reason", reason).where("reason is not null")
            .select(*ITEM_AND_PLACE, "reason", "count_date", "movement_date"))


def broken_references(tables: dict[str, DataFrame]) -> DataFrame:
    """(from_table, to_table, key_value, row_count) for each key that its master table lacks.

    References with a null part aren't checked, and of the legacy products only those to be converted."""
    def broken(name: str, master: str, columns: tuple, keys: tuple) -> DataFrame:
        rows = tables[name].where("convert_flag = 'T'") if name == "legacy_products" else tables[name]
        held = (rows.select(*[F.col(c).alias(k) for c, k in zip(columns, keys)]).dropna()
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")))
        return held.join(tables[master].select(*keys).distinct(), list(keys), "left_anti").select(
            F.lit(name).alias("from_table"), F.lit(master).alias("to_table"),
            F.concat_ws("/", *[F.col(k).cast("string") for k in keys]).alias("key_value"), "row_count")

    return reduce(DataFrame.unionByName, (broken(*reference) for reference in REFERENCES))
