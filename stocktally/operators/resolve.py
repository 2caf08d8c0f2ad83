"""Resolution of companies, locations and products against the master data.

Lookups never multiply rows: every dimension is first reduced to one row per key
(``first_match``), with a fixed tie rule, by a partial aggregate on the dimension
side only.  The four product match modes share one unioned key index so the count
lines go through a single join for product resolution and lot control.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.operators.joins import checked_broadcast, with_each

# Key layout of the product index: mode, two numeric parts and a text part.
# Unused parts hold 0 / '' so that equality joins never meet nulls.
INDEX_KEYS = ("kind", "n1", "n2", "code")


def first_match(dim: DataFrame, keys: list[str], order: list[str], value_cols: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple (nulls last).

    ``min(struct(...))`` is a mergeable aggregate, so a key repeated a million times
    is reduced map-side before any shuffle."""
    rank = [F.struct(F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(f"_v_{c}")) for c in order]
    packed = F.struct(*[r.alias(f"_o{i}") for i, r in enumerate(rank)],
                      *[F.col(c).alias(c) for c in value_cols])
    best = dim.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols])


# ---------------------------------------------------------------- companies and locations

def company_location_pairs(companies: DataFrame, locations: DataFrame) -> DataFrame:
    """Valid (company, location) pairs: an owned location with its owner (when that owner
    is a company), a location without owner with every company."""
    company_ids = companies.select("company_id").where(F.col("company_id").isNotNull()).distinct()
    owned = (locations.where(F.col("owner_company_id").isNotNull())
             .select(F.col("owner_company_id").alias("company_id"), "location_id")
             .join(company_ids, "company_id", "left_semi"))
    shared = with_each(locations.where(F.col("owner_company_id").isNull()).select("location_id"),
                       company_ids).select("company_id", "location_id")
    return owned.unionByName(shared).where(F.col("location_id").isNotNull()).distinct()


def _with_company_and_owners(df: DataFrame, companies: DataFrame, locations: DataFrame,
                             company_num: Column, location_num: Column) -> DataFrame:
    """Adds ``company_id`` (the number when that company exists), ``_l`` (the number when that location
    exists), ``_owners`` (that location's owners) and ``_shared`` (whether it has a row without owner)."""
    company_ids = checked_broadcast(
        companies.select(F.col("company_id").alias("_c")).where("_c is not null").distinct(), source=companies)
    owners = checked_broadcast(
        locations.where("location_id is not null").groupBy(F.col("location_id").alias("_l"))
        .agg(F.collect_set("owner_company_id").alias("_owners"),
             F.bool_or(F.col("owner_company_id").isNull()).alias("_shared")), source=locations)
    return (df.withColumns({"_cnum": company_num, "_lnum": location_num})
            .join(company_ids, F.col("_cnum") == F.col("_c"), "left")
            .join(owners, F.col("_lnum") == F.col("_l"), "left").withColumnRenamed("_c", "company_id"))


def _open_to(owner: Column) -> Column:
    return F.col("_shared") | F.array_contains("_owners", owner)


def resolve_company_location_strict(df: DataFrame, companies: DataFrame, locations: DataFrame,
                                    company_num: Column, location_num: Column) -> DataFrame:
    """Adds ``company_id`` (the number when that company exists) and ``location_id`` (the number when
    that location belongs to the company or to nobody)."""
    out = _with_company_and_owners(df, companies, locations, company_num, location_num)
    valid = F.col("company_id").isNotNull() & _open_to(F.col("company_id"))
    return out.withColumn("location_id", F.when(valid, F.col("_l"))).drop("_cnum", "_lnum", "_l", "_owners", "_shared")


def resolve_company_location_lenient(df: DataFrame, companies: DataFrame, locations: DataFrame,
                                     company_num: Column, location_num: Column) -> DataFrame:
    """Lenient: the company must exist; the location qualifies when it is owned by that
    number, by nobody, or by 0 -- the shared cases even when the company is unknown."""
    out = _with_company_and_owners(df, companies, locations, company_num, location_num)
    valid = _open_to(F.col("_cnum")) | _open_to(F.lit(0).cast("bigint"))
    return out.withColumn("location_id", F.when(valid, F.col("_l"))).drop("_cnum", "_lnum", "_l", "_owners", "_shared")


# ---------------------------------------------------------------- product key indexes

def variant_keys(variants: DataFrame) -> DataFrame:
    """Distinct (product_id, variant_id) of the variant master."""
    return variants.select("product_id", "variant_id").where(
        F.col("product_id").isNotNull() & F.col("variant_id").isNotNull()).distinct()


def lot_control(variants: DataFrame) -> DataFrame:
    """(product_id, variant_id, lot_controlled): true when any master row of the pair has
    lot flag 'T'."""
    return (variants.groupBy("product_id", "variant_id")
            .agg(F.max(F.coalesce(F.col("lot_flag") == "T", F.lit(False))).alias("lot_controlled")))


def barcode_index(variants: DataFrame, case_barcodes: DataFrame) -> DataFrame:
    """One row per barcode from unit and case barcodes: unit wins over case, then the
    lowest (product_id, variant_id).  Targets are not checked against the master."""
    unit = variants.where(F.col("barcode").isNotNull()).select(
        "barcode", "product_id", "variant_id", F.lit(0).alias("_prio"), F.lit("unit").alias("source"))
    case = case_barcodes.where(F.col("barcode").isNotNull()).select(
        "barcode", "product_id", "variant_id", F.lit(1).alias("_prio"), F.lit("case").alias("source"))
    return first_match(unit.unionByName(case), ["barcode"], ["_prio", "product_id", "variant_id"],
                       ["product_id", "variant_id", "source"])


def external_index(variants: DataFrame) -> DataFrame:
    """One row per external id: the lowest (product_id, variant_id)."""
    return first_match(variants.where(F.col("external_id").isNotNull()), ["external_id"],
                       ["product_id", "variant_id"], ["product_id", "variant_id"])


def crosswalk(legacy_products: DataFrame) -> DataFrame:
    """Legacy product extract -> code crosswalk: rows with flag exactly 'T', the legacy
    code reused as both product and variant code, codes kept as they are."""
    return (legacy_products.where(F.col("convert_flag") == "T")
            .select(F.col("legacy_code").alias("product_code"),
                    F.col("legacy_code").alias("variant_code"),
                    F.col("new_product_id").alias("product_id"),
                    F.col("new_variant_id").alias("variant_id")))


def legacy_index(legacy_products: DataFrame, variants: DataFrame | None) -> DataFrame:
    """One row per legacy code with flag 'T'; with ``variants`` given only targets that
    exist are kept (strict).  Ties: lowest (product_id, variant_id), nulls last."""
    xw = crosswalk(legacy_products).select(F.col("product_code").alias("legacy_code"),
                                           "product_id", "variant_id")
    if variants is not None:
        xw = xw.join(variant_keys(variants), ["product_id", "variant_id"], "left_semi")
    return first_match(xw.where(F.col("legacy_code").isNotNull()), ["legacy_code"],
                       ["product_id", "variant_id"], ["product_id", "variant_id"])


def product_key_index(variants: DataFrame, case_barcodes: DataFrame, legacy_products: DataFrame,
                      check_legacy_targets: bool) -> DataFrame:
    """Union of the four lookups, keyed by (kind, n1, n2, code), with the target's lot
    control flag attached on the dimension side."""
    cpd = variant_keys(variants).select(
        F.lit("CPD").alias("kind"), F.col("product_id").alias("n1"), F.col("variant_id").alias("n2"),
        F.lit("").alias("code"), "product_id", "variant_id", F.lit(None).cast("string").alias("source"))
    cpe = external_index(variants).select(
        F.lit("CPE").alias("kind"), F.col("external_id").alias("n1"), F.lit(0).cast("bigint").alias("n2"),
        F.lit("").alias("code"), "product_id", "variant_id", F.lit(None).cast("string").alias("source"))
    cba = barcode_index(variants, case_barcodes).select(
        F.lit("CBA").alias("kind"), F.col("barcode").alias("n1"), F.lit(0).cast("bigint").alias("n2"),
        F.lit("").alias("code"), "product_id", "variant_id", "source")
    cco = legacy_index(legacy_products, variants if check_legacy_targets else None).select(
        F.lit("CCO").alias("kind"), F.lit(0).cast("bigint").alias("n1"), F.lit(0).cast("bigint").alias("n2"),
        F.col("legacy_code").alias("code"), "product_id", "variant_id",
        F.lit(None).cast("string").alias("source"))
    index = cpd.unionByName(cpe).unionByName(cba).unionByName(cco)
    return index.join(lot_control(variants), ["product_id", "variant_id"], "left")


def key_sources(variants: DataFrame, case_barcodes: DataFrame, legacy_products: DataFrame) -> DataFrame:
    """One row for each key that ``product_key_index`` can have at most, to judge its size without making it."""
    key = F.lit(1).alias("_key")
    return (variants.select(F.explode(F.array(key, key, key)).alias("_key"))
            .unionAll(case_barcodes.select(key)).unionAll(legacy_products.select(key)))


def probe_keys(mode: Column, number: Callable[[Column], Column], product_code: Column, variant_code: Column,
               external: Column, barcode: Column) -> list[Column]:
    """The index key of a count line for its mode, with numeric codes read as BIGINT by ``number``;
    null parts mean the line cannot match."""
    zero = F.lit(0).cast("bigint")
    first = F.when(mode == "CPD", product_code).when(mode == "CPE", external).when(mode == "CBA", barcode)
    n1 = F.when(mode == "CCO", zero).otherwise(number(first))
    n2 = F.when(mode == "CPD", number(variant_code)).when(mode.isin("CPE", "CBA", "CCO"), zero)
    code = (F.when(mode == "CCO", F.when(product_code == variant_code, product_code))
            .when(mode.isin("CPD", "CPE", "CBA"), F.lit("")))
    return [mode, n1, n2, code]
