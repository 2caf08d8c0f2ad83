"""Lots of counted lines: which lot a line is loaded under, and which lots must be registered for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally import schemas as S
from stocktally.operators.joins import guarded_left_join, lookup_side

LOT_KEYS = ["product_id", "variant_id", "lot_id"]


def loaded_lot() -> Column:
    """The line's own lot, or the default one, if its item is kept by lot; else null."""
    return F.when(F.col("_lot_controlled"), F.coalesce("_lot", F.lit(S.DEFAULT_LOT)))


def with_lot_actions(df: DataFrame, lots: DataFrame, loaded: Column) -> DataFrame:
    """Add ``lot_id`` and ``lot_action`` to lines for which ``loaded`` holds; others have nulls.

    The action is 'create' where no registered lot has the line's item and lot, and 'drop' where the line
    names a lot but its item isn't kept by lot."""
    known = lookup_side(lots.select(*LOT_KEYS).distinct().withColumn("_known", F.lit(True)), source=lots)
    df = guarded_left_join(df.withColumn("lot_id", F.when(loaded, loaded_lot())), known,
                           [F.col(c) for c in LOT_KEYS], LOT_KEYS, salt=F.col("line_uid"))
    missing = F.col("lot_id").isNotNull() & F.col("_known").isNull()
    dropped = loaded & F.col("lot_id").isNull() & F.col("_lot").isNotNull()
    return df.withColumn("lot_action", F.when(missing, "create").when(dropped, "drop")).drop("_known")


def lots_to_create(result: DataFrame) -> DataFrame:
    """The lots that loaded lines need and that aren't registered yet, each once."""
    return result.where(F.col("lot_action") == "create").select(*LOT_KEYS).distinct()
