"""Exact search for the largest inner products.

Vectors are compared in order of falling length.  All are rotated first (by the singular vectors of a
sample), so that most of a product comes from its first terms.  After a few terms, the rest of the product
is at most the product of the two remaining lengths (Cauchy-Schwarz); pairs that can't reach a query's best
results any more are dropped there.  What is left is computed exactly, in whole numbers.

The longest vectors are searched first.  The results found there are the bar that all others have to reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktally.llm.common import stored
from stocktally.sources.tables import read_table

# Vectors that the rotation is fitted on, about; it changes the speed only.
SAMPLE_ROWS = 10_000
# Part of the vectors that is searched first.
FIRST_PART = 1 / 16
# Vectors, and queries, that one task compares; and how many of them at a time.
BLOCK_ROWS, VECTORS_AT_A_TIME, QUERIES_AT_A_TIME = 50_000, 2_000, 500
# Parts of the terms after which pairs are dropped.
STOPS = (0.25, 0.5, 1.0)


def whole_vectors(df: DataFrame, key: str, vector: str, scale: float) -> DataFrame:
    """(key, vec, length): components times ``scale``, rounded down.  Vectors that are null, hold null or
    non-finite components, or are so long that products could pass 64 bits are left out."""
    scaled = df.select(F.col(key).cast("bigint").alias("key"),
                       F.transform(F.col(vector).cast("array<double>"), lambda x: x * scale).alias("vec"))
    sound = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0 ** 31))
    length = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    whole = F.transform("vec", lambda x: F.floor(x).cast("int"))
    return (scaled.where(F.col("key").isNotNull() & sound).select("key", whole.alias("vec"))
            .withColumn("length", length).where(F.col("length") < 2.0 ** 31))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _best(rows: list[np.ndarray], top: int) -> list[np.ndarray]:
    """Of (query, key, score) the ``top`` largest scores of each query, ties to smaller keys."""
    query, key, score = rows
    order = np.lexsort((key, -score, query))
    query, key, score = query[order], key[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return [column[rank < top] for column in (query, key, score)]


def largest_in_block(queries: np.ndarray, names: np.ndarray, bars: np.ndarray, vectors: np.ndarray, keys: np.ndarray,
                     rotation: np.ndarray, top: int) -> list[np.ndarray]:
    """(query number, key, product) of each query's ``top`` largest products that reach its bar; a vector with
    the query's own name doesn't count.  ``bars`` rise as results are found."""
    width = vectors.shape[1]
    stops = sorted({max(1, int(width * stop)) for stop in STOPS}) if width else []
    left, right = queries @ rotation, vectors @ rotation
    order = np.argsort(-np.linalg.norm(right, axis=1), kind="stable")
    vectors, right, keys = vectors[order], right[order], keys[order]
    rests = [[np.linalg.norm(side[:, stop:], axis=1) for side in (left, right)] for stop in [0, *stops]]
    slack = 1e-12 * (width + 1) * rests[0][0]  # more than what rounding can change, times the vector's length
    found = [np.zeros(0, np.int64)] * 3
    for start in range(0, len(vectors), VECTORS_AT_A_TIME):
        there = np.arange(start, min(start + VECTORS_AT_A_TIME, len(vectors)))
        reached = rests[0][0] * rests[0][1][start] * (1 + 1e-9) >= bars
        asking = np.flatnonzero(reached)
        if not len(asking):  # all further vectors are shorter
            break
        for first in range(0, len(asking), QUERIES_AT_A_TIME):
            rows, columns, done = asking[first:first + QUERIES_AT_A_TIME], there, 0
            products = np.zeros((len(rows), len(columns)))
            alive = np.ones(products.shape, bool)
            for stop, (rest_left, rest_right) in zip(stops, rests[1:]):
                products += left[rows, done:stop] @ right[columns, done:stop].T
                room = np.outer(rest_left[rows], rest_right[columns]) + np.outer(slack[rows], rests[0][1][columns])
                alive = products + room >= bars[rows, None]
                keep_rows, keep_columns = alive.any(axis=1), alive.any(axis=0)
                rows, columns, done = rows[keep_rows], columns[keep_columns], stop
                products, alive = products[keep_rows][:, keep_columns], alive[keep_rows][:, keep_columns]
            i, j = np.nonzero(alive)
            if len(i) > 4 * top * len(rows):  # the bars are low still: only the best of each query can count
                near = np.where(names[rows][:, None] != keys[columns], products, -np.inf)
                if len(columns) > top:
                    bar = np.partition(near, -top, axis=1)[:, -top]
                    i, j = np.nonzero(near >= (bar - 2 * slack[rows] * rests[0][1][start])[:, None])
            i, j = rows[i], columns[j]
            other = names[i] != keys[j]
            i, j = i[other], j[other]
            scores = np.concatenate([np.zeros(0, np.int64), *(
                np.einsum("ij,ij->i", queries[i[a:a + 100_000]].astype(np.int64), vectors[j[a:a + 100_000]].astype(np.int64))
                for a in range(0, len(i), 100_000))])
            found = _best([np.concatenate(pair) for pair in zip(found, (i, keys[j], scores))], top)
            full = np.flatnonzero(np.bincount(found[0], minlength=len(bars)) == top)
            last = np.searchsorted(found[0], full, side="right") - 1
            bars[full] = np.maximum(bars[full], found[2][last])
    return found


def largest_products(vectors: DataFrame, queries: DataFrame, top: int = 5, key: str = "vec_id",
                     vector: str = "embedding", scale: float = 256.0) -> DataFrame:
    """(query_id, rank, key, score): each query's ``top`` largest inner products, ties to smaller keys.

    ``queries`` are rows of the same form; rows with a query's own key are no results for it.  Vectors are
    compared as whole numbers (see ``whole_vectors``, which also says which are left out) and only with queries
    of as many components.  Repeated vectors are results each time, repeated queries are answered once; of a key
    that names several queries, each is answered.  An empty table gives no rows."""
    spark = vectors.sparkSession
    spot = F.monotonically_increasing_id().alias("spot")  # stored, so that it stays
    rows = stored(whole_vectors(vectors, key, vector, scale).select("*", F.size("vec").alias("width"), spot), "whole-vectors")
    asked = stored(whole_vectors(queries, key, vector, scale).distinct().select("*", F.size("vec").alias("width"), spot), "product-queries")
    n_rows, n_asked = rows.count(), asked.count()
    sample = rows.where(F.pmod(F.xxhash64("spot"), F.lit(1 + n_rows // SAMPLE_ROWS)) == 0).limit(2 * SAMPLE_ROWS)
    rotations = spark.sparkContext.broadcast(_rotation(sample.select("vec", "width").toArrow()))
    # lengths are often equal, so a broken part from the row's number decides between them
    rank = F.col("length") + F.pmod(F.xxhash64("spot"), F.lit(1 << 20)) / float(1 << 30)
    ranked = rows.withColumn("rank", rank)
    border = ranked.agg(F.percentile_approx("rank", 1 - FIRST_PART)).first()[0] or 0.0

    def search(there: DataFrame, asked: DataFrame, n_there: int) -> DataFrame:
        parts, teams = 1 + n_there // BLOCK_ROWS, 1 + n_asked // BLOCK_ROWS

        def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
            return df.withColumns({own: F.pmod(F.xxhash64("spot"), F.lit(n_own)).cast("int"),
                                   other: F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))})

        def compare(left: pa.Table, right: pa.Table) -> pa.Table:
            columns = [np.zeros(0, np.int64)] * 4
            if left.num_rows and right.num_rows:
                width = left["width"][0].as_py()
                names, spots = left["key"].to_numpy(), left["spot"].to_numpy()
                query, keys, scores = largest_in_block(
                    _matrix(left["vec"]), names, left["bar"].to_numpy().copy(), _matrix(right["vec"]), right["key"].to_numpy(),
                    rotations.value.get(width, np.eye(width)), top)
                columns = [spots[query], names[query], keys, scores]
            return pa.table(columns, ["question", "query_id", "key", "score"])

        groups = [df.groupBy("width", "part", "team") for df in (
            dealt(asked.select("key", "vec", "width", "spot", "bar"), "team", teams, "part", parts),
            dealt(there.select("key", "vec", "width", "spot"), "part", parts, "team", teams))]
        found = groups[0].cogroup(groups[1]).applyInArrow(compare, "question bigint, query_id bigint, key bigint, score bigint")
        return best_of(found)

    def best_of(found: DataFrame) -> DataFrame:
        by_score = Window.partitionBy("question").orderBy(F.desc("score"), "key")
        return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)

    first = stored(search(ranked.where(F.col("rank") >= border), asked.withColumn("bar", F.lit(float("-inf"))),
                          int(n_rows * FIRST_PART)), "first-products")
    bars = first.where(F.col("rank") == top).select(F.col("question").alias("spot"), F.col("score").cast("double").alias("bar"))
    higher = asked.join(bars, "spot", "left").withColumn("bar", F.coalesce("bar", F.lit(float("-inf"))))
    rest = search(ranked.where(F.col("rank") < border), higher, n_rows)
    return best_of(first.unionByName(rest).drop("rank")).select("query_id", "rank", F.col("key").alias(key), "score")


def _rotation(sample: pa.Table) -> dict[int, np.ndarray]:
    """The singular vectors of the sample's most frequent width, by that width; other widths stay as they are."""
    widths = sample["width"].to_numpy()
    if not len(widths) or not (width := int(np.bincount(widths).argmax())):
        return {}
    points = _matrix(sample.filter(pa.array(widths == width))["vec"]).astype(float)
    return {width: np.linalg.eigh(points.T @ points)[1][:, ::-1]}


def products_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every vector whose id is divisible by 50, in steps of 1/256."""
    vectors = read_table(spark, folder, "embeddings")
    return largest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
