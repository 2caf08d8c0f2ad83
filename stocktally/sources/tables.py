"""Readers for the count lines, master data and count facts stored as Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


ROW_INDEX_BITS = 34  # of a line_uid; the others tell the file


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder laid out as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def with_line_uid(df: DataFrame) -> DataFrame:
    """Add ``line_uid``: a stable, practically unique number per stored row.

    It is derived from the file a row was read from and its position there, so it
    is the same every time the row is recomputed (unlike monotonically_increasing_id),
    and it breaks ties between identical copies when rows are range-partitioned.
    Numbers of neighbouring rows are alike, so they take little room when rows are shuffled.
    """
    file = F.shiftleft(F.xxhash64(F.col("_metadata.file_path")), ROW_INDEX_BITS)
    return df.withColumn("line_uid", file.bitwiseOR(F.col("_metadata.row_index")))


def spread(df: DataFrame, key: str = "line_uid") -> DataFrame:
    """Hash-spread a frame that arrives in fewer splits than the cluster has cores.

    A large table is read in many splits and is returned unchanged (no shuffle); a
    file stored as a single row group would otherwise run every narrow step of a job
    in one task.  Spreading on a stable key keeps recomputation deterministic."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def read_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed count lines, with ``line_uid`` appended."""
    return spread(with_line_uid(read_table(spark, folder, "count_lines")))


def read_stock_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded count facts, with ``line_uid`` appended."""
    return spread(with_line_uid(read_table(spark, folder, "stock_counts")))


@dataclass(frozen=True)
class Masters:
    """ERP master data needed by the imports and audits."""

    companies: DataFrame
    locations: DataFrame
    variants: DataFrame
    case_barcodes: DataFrame
    legacy_products: DataFrame
    price_policy: DataFrame
    lots: DataFrame
    products: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Masters":
        return cls(**{name: read_table(spark, folder, name) for name in (
            "companies", "locations", "variants", "case_barcodes", "legacy_products",
            "price_policy", "lots", "products")})
