"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents are cut into parts of half a block.  A source's weight says when each part may come
and when it must: half a block before the source's share of the slots reaches it, and half a block after.  Sources
are the leaves of a tree, and at each fork the branch whose next part is due earlier goes first.  So after any
number of slots, every source that still has documents is less than one block away from its share, by its
given weight and at any size, and each part's slot follows from its number alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktally.llm.common import stored
from stocktally.operators.joins import checked_broadcast
from stocktally.sources.tables import read_table

BLOCK_CHARS = 50_000
# Weights are counted in these shares of their sum, and each source has at least LEAST_SHARE of them.
SHARES = 10 ** 12
LEAST_SHARE = 1000
# Parts that each source is cut into, so that running sums never need a whole source in one task.
PARTS = 1024


def damped_weights(docs: DataFrame, source: str = "source", text: str = "text", power: float = 0.7) -> DataFrame:
    """(source, weight): each source's characters to a power below 1, which lifts small sources."""
    chars = F.sum(F.coalesce(F.length(text), F.lit(0)) + 1)
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(chars, F.lit(power)).alias("weight"))


def source_paths(weights: DataFrame) -> DataFrame:
    """(source, share, path): each source's share of the slots and its way from leaf to root of the tree of forks.

    ``weights`` has one row per source; of repeated ones the largest weight counts.  A source whose weight is null,
    negative, not finite or tiny gets a billionth.  A step of a path holds the weight of its ``own`` branch, that ``of``
    the whole fork, and whether the branch goes ``first`` where both are equally urgent.

    Sources whose weights lie within a factor of two form a balanced tree, and these trees join from the lightest
    to the heaviest.  So forks soon outweigh a source, and their rounding hardly moves it."""
    sound = F.when((F.col("weight") > 0) & (F.col("weight") < float("inf")), F.col("weight")).otherwise(0.0)
    given = stored(weights.groupBy("source").agg(F.max(sound).alias("weight")), "source-weights")
    total = given.agg(F.sum("weight")).first()[0] or 1.0
    parts = F.greatest(F.round(F.col("weight") / total * SHARES).cast("bigint"), F.lit(LEAST_SHARE))
    size = F.floor(F.log2("own")).cast("int")
    ranked = given.select("source", parts.alias("own")).withColumn("size", size).withColumn(
        "rank", F.row_number().over(Window.partitionBy("size").orderBy("source")) - 1)
    sizes = ranked.groupBy("size").agg(F.sum("own").alias("all"), F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("height"))
    # At most 40 rows: the tree of each size, and the forks at which lighter trees join it and it joins heavier ones.
    lighter, heavier = Window.orderBy("size"), Window.orderBy(F.desc("size"))
    sizes = sizes.withColumn("of", F.sum("all").over(lighter)).withColumn("before", F.col("of") - F.col("all"))
    join_heavier = F.collect_list(_step(F.col("before"), F.col("of"), 1)).over(heavier.rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("size", "height", F.max("of").over(Window.partitionBy()).alias("total"), F.concat(
        F.array(_step(F.col("all"), F.col("of"), 0)), F.reverse(join_heavier)).alias("outer"))

    node = F.expr("shiftright(rank, level)")
    nodes = (ranked.join(F.broadcast(sizes.select("size", "height")), "size")
             .withColumn("level", F.explode(F.sequence(F.lit(0), "height"))).withColumn("node", node)
             .withColumn("sum", F.sum("own").over(Window.partitionBy("size", "level", "node"))))
    inner = nodes.groupBy("source", "size").agg(
        F.max(F.when(F.col("level") == 0, F.col("own"))).alias("own"),
        F.sort_array(F.collect_list(F.struct("level", "node", "sum"))).alias("up"))
    steps = F.transform(F.slice("up", 1, F.size("up") - 1), lambda n, i: _step(
        n["sum"], F.get("up", i + 1)["sum"], 1 - n["node"] % 2))
    return inner.join(F.broadcast(sizes), "size").select(
        "source", (F.col("own") / F.col("total")).alias("share"),
        F.filter(F.concat(steps, "outer"), lambda s: s["own"] < s["of"]).alias("path"))


def _step(own: Column, of: Column, first: Column | int) -> Column:
    first = F.lit(first) if isinstance(first, int) else first
    return F.struct(own.cast("bigint").alias("own"), of.cast("bigint").alias("of"), first.cast("int").alias("first"))


def slot_of(part: str, path: str) -> Column:
    """The slot of a source's part, counted from 0.

    At a fork, part n of a branch is due when the branch's share of the fork's slots reaches n + 1/2, and the
    branch whose next part is due earlier goes first.  So its place among the parts of the whole fork is known
    without placing any other, and that place is its number at the next fork."""
    return F.expr(f"aggregate({path}, cast({part} as bigint), (n, s) -> "
                  "((2 * n + 1) * cast(s.of as decimal(13, 0)) - s.first) div (2 * s.own))")


def mix_sources(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(key, source, part, release, deadline, slot) for every document: read by slot, they are mixed.

    Every row gets a slot, which holds half a block; a document belongs to the part in which it starts.  Within a source,
    documents stand in the order of a hash of their key.  A source that has run out leaves its slots
    empty, so the others keep their proportions.  Null sources form a source of their own, sources
    without a weight get a billionth of the slots, and null texts count as empty."""
    name = F.when(F.col(source).isNotNull(), F.concat(F.lit("="), F.col(source))).otherwise("")
    size = F.coalesce(F.length(text), F.lit(0)).cast("bigint") + 1
    order = F.xxhash64(F.col(key))
    rows = docs.select(F.col(key).alias("_key"), name.alias("_name"), size.alias("_size"), order.alias("_order"),
                       F.shiftrightunsigned(order, 64 - (PARTS.bit_length() - 1)).alias("_part"))
    parts = rows.groupBy("_name", "_part").agg(F.sum("_size").alias("_sum"))
    earlier = Window.partitionBy("_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_name", "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_name", "_part").orderBy("_order", "_key").rowsBetween(Window.unboundedPreceding, 0)
    begin = F.col("_before") + F.sum("_size").over(inside) - F.col("_size")
    placed = rows.join(parts, ["_name", "_part"]).withColumn("part", F.floor(begin * 2 / block_chars))

    present = rows.select("_name").distinct()
    given = weights.select(F.when(F.col("source").isNotNull(), F.concat(F.lit("="), F.col("source"))).otherwise("")
                           .alias("_name"), "weight")
    paths = stored(source_paths(present.join(given, "_name", "left").select(F.col("_name").alias("source"), "weight"))
                   .withColumnRenamed("source", "_name"), "source-paths")
    timed = placed.join(checked_broadcast(paths), "_name")
    return timed.select(
        F.col("_key").alias(key), F.when(F.col("_name") != "", F.substring("_name", 2, 1 << 30)).alias(source), "part",
        F.greatest(F.floor((F.col("part") - 1) / F.col("share")), F.lit(0)).alias("release"),
        F.ceil((F.col("part") + 2) / F.col("share")).alias("deadline"), slot_of("part", "path").alias("slot"))


def in_mixed_order(docs: DataFrame, weights: DataFrame, key: str = "doc_id") -> DataFrame:
    """The same rows and columns, sorted into the mixed order, so that files written from them are mixed."""
    slots = mix_sources(docs, weights, key).groupBy(key).agg(F.min("slot").alias("_slot"))
    return (docs.join(slots, key, "left").orderBy("_slot", F.xxhash64(key), key)
            .select(*(docs[c] for c in docs.columns)))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in a mix that damps large sources."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, damped_weights(docs))
