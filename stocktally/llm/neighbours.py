"""Approximate nearest neighbours by cosine, with an inverted multi-index.

Vectors of length one are cut in two halves, and each half is rounded to the nearest of ``k``
centroids, which gives k x k cells.  A query visits cells in order of the summed distance of their two
centroids, found with a heap, until it has seen a set share of all vectors; these are then compared
exactly.  The share is measured on a sample, so that it gives the wanted recall on the data at hand.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktally.llm.common import stored
from stocktally.sources.tables import read_table

# Bound of the vectors that the centroids and the share are fitted on; every vector is indexed.
SAMPLE_ROWS = 20_000
TARGET_RECALL = 0.97
# Vectors, and queries, of one index row that one task compares at a time, on average.
BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class MultiIndex:
    halves: tuple[np.ndarray, np.ndarray]  # centroids of the first and of the second half
    share: float  # of all vectors that a query looks at

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances from each half of the vectors to that half's centroids."""
        parts = np.split(vectors, [self.halves[0].shape[1]], axis=1)
        return [(p * p).sum(1)[:, None] - 2 * p @ c.T + (c * c).sum(1) for p, c in zip(parts, self.halves)]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (d.argmin(axis=1) for d in self.distances(vectors))
        return first * len(self.halves[1]) + second


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells by rising sum of the two centroid distances, until they hold ``wanted`` vectors (or all)."""
    rows, columns = np.argsort(first), np.argsort(second)
    a, b = first[rows].tolist(), second[columns].tolist()
    heap, width, found, seen = [(a[0] + b[0], 0, 0)], len(b), [], 0
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * width + int(columns[j])
        if sizes[cell]:
            found.append(cell)
            seen += int(sizes[cell])
        if j + 1 < width:
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):  # each pair is reached from exactly one other
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return found


def _centroids(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    chosen = points[np.random.default_rng(7).choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = ((chosen * chosen).sum(1) - 2 * points @ chosen.T).argmin(axis=1)
        sums = np.zeros_like(chosen)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(chosen))
        chosen = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], chosen)
    return chosen


def fit_index(sample: np.ndarray, total: int, neighbours: int) -> MultiIndex:
    """Fit centroids on a sample of length-one vectors, and the share of vectors that a query must see."""
    k = int(np.clip(2 ** round(np.log2(max(1.0, total ** 0.5 / 4))), 4, 1024))
    cut = max(1, sample.shape[1] // 2)
    index = MultiIndex((_centroids(sample[:, :cut], k), _centroids(sample[:, cut:], k)), 1.0)
    queries = sample[:200]
    near = queries @ sample.T
    near[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    best = np.argsort(-near, axis=1)[:, :neighbours]
    cells = index.cells(sample)
    sizes = np.bincount(cells, minlength=len(index.halves[0]) * len(index.halves[1]))
    seen_before = []
    for row, (first, second) in enumerate(zip(*index.distances(queries))):
        order = np.argsort((first[:, None] + second).ravel(), kind="stable")
        reached = np.empty(len(order))
        reached[order] = np.cumsum(sizes[order])
        seen_before += (reached[cells[best[row]]] / len(sample)).tolist()
    return MultiIndex(index.halves, float(np.quantile(seen_before, TARGET_RECALL)) if seen_before else 1.0)


def _matrix(column) -> np.ndarray:
    """Rows of an Arrow list column of equal lengths as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score): for each query its nearest vectors by cosine, ties to smaller keys.

    ``queries`` are rows of the same form; a vector is never its own neighbour (same key).  Vectors that
    are null, zero, or hold null or non-finite numbers take no part, nor do those whose length isn't
    the table's most frequent one.  Equal vectors are indexed and searched once: of each, the smallest
    ``neighbours + 1`` keys are kept, as no query can return more."""
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(key).cast("bigint").alias("key"), F.col(vector).cast("array<double>").alias("vec"))
        sound = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("key").isNotNull() & sound & F.exists("vec", lambda x: x != 0))

    nothing = spark.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score double")
    width = (usable(vectors).groupBy(F.size("vec").alias("width")).count()
             .orderBy(F.desc("count"), "width").first())
    if width is None:
        return nothing
    rows = usable(vectors).where(F.size("vec") == width["width"])
    by_key = Window.partitionBy("vec").orderBy("key")
    classes = stored(rows.distinct().withColumn("n", F.row_number().over(by_key)).where(F.col("n") <= neighbours + 1)
                     .groupBy("vec").agg(F.sort_array(F.collect_list("key")).alias("keys")), "vector-classes")
    asked = usable(queries).where(F.size("vec") == width["width"]).distinct()
    questions = stored(asked.groupBy("vec").agg(F.min("key").alias("question")), "questions")
    total, n_questions = classes.count(), questions.count()
    if not n_questions:
        return nothing
    sample = _matrix(classes.orderBy(F.xxhash64("vec")).limit(SAMPLE_ROWS).select("vec").toArrow()["vec"])
    index = fit_index(sample / np.linalg.norm(sample, axis=1, keepdims=True), total, neighbours)
    rows_of_cells = len(index.halves[1])

    def place(batches):
        for batch in batches:
            points = _matrix(batch.column(0))
            cells = index.cells(points / np.linalg.norm(points, axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype(np.int32))],
                                             ["vec", "keys", "cell"])

    placed = stored(classes.select("vec", "keys").mapInArrow(place, "vec array<double>, keys array<bigint>, cell int"),
                    "vector-cells")
    sizes = np.zeros(len(index.halves[0]) * rows_of_cells, np.int64)  # at most 1024 x 1024 cells
    for cell, count in placed.groupBy("cell").count().collect():
        sizes[cell] = count
    wanted = max(neighbours + 1, int(np.ceil(index.share * total)))
    shared = spark.sparkContext.broadcast((index, sizes))

    def visit(batches):
        index, sizes = shared.value
        for batch in batches:
            points = _matrix(batch.column(0))
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            who, lines, columns = [], [], []
            for i, (first, second) in enumerate(zip(*index.distances(points))):
                cells = np.sort(visited_cells(first, second, sizes, wanted))
                by_line, starts = np.unique(cells // rows_of_cells, return_index=True)
                who += [i] * len(by_line)
                lines += by_line.tolist()
                columns += np.split((cells % rows_of_cells).astype(np.int32), starts[1:])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(who)), batch.column(1).take(pa.array(who)),
                 pa.array(lines, pa.int32()), pa.array(columns, pa.list_(pa.int32()))],
                ["vec", "question", "line", "columns"])

    visits = questions.select("vec", "question").mapInArrow(
        visit, "vec array<double>, question bigint, line int, columns array<int>")
    # Cells that share their first centroid are a line.  A long line is cut into blocks of vectors, and the
    # queries into blocks too, so that no task gets more than two blocks.
    longest = int(sizes.reshape(-1, rows_of_cells).sum(axis=1).max())
    parts, teams = 1 + longest // BLOCK_ROWS, 1 + n_questions // BLOCK_ROWS
    right = (placed.withColumn("line", F.floor(F.col("cell") / rows_of_cells).cast("int"))
             .withColumn("part", F.pmod(F.xxhash64("vec"), F.lit(parts)))
             .withColumn("team", F.explode(F.sequence(F.lit(0), F.lit(teams - 1)))))
    left = (visits.withColumn("team", F.pmod(F.xxhash64("question"), F.lit(teams)).cast("int"))
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint")))))

    def compare(asked: pa.Table, there: pa.Table) -> pa.Table:
        result = {"question": [], "key": [], "score": []}
        if asked.num_rows and there.num_rows:
            points, ids = _matrix(there["vec"]), there["keys"].to_pylist()
            lengths = np.linalg.norm(points, axis=1)
            columns = there["cell"].to_numpy() % rows_of_cells
            for start in range(0, asked.num_rows, 500):
                part = asked.slice(start, 500)
                targets = _matrix(part["vec"])
                near = targets @ (points / lengths[:, None]).T
                for row, (question, open_columns) in enumerate(zip(part["question"].to_pylist(),
                                                                   part["columns"].to_pylist())):
                    visited = np.zeros(rows_of_cells, bool)
                    visited[open_columns] = True
                    candidates = np.flatnonzero(visited[columns])
                    target = targets[row]
                    if len(candidates) > neighbours + 1:  # all that reach the last place, but for rounding
                        found = near[row, candidates]
                        last = np.partition(found, -neighbours - 1)[-neighbours - 1]
                        candidates = candidates[found >= last - 1e-9 * np.sqrt(target @ target)]
                    scores = (points[candidates] * target).sum(axis=1) / (lengths[candidates] * np.sqrt(target @ target))
                    hits = sorted((-s, k) for s, c in zip(scores.tolist(), candidates) for k in ids[c])
                    for score, key in hits[:neighbours + 1]:
                        result["question"].append(question)
                        result["key"].append(key)
                        result["score"].append(-score)
        return pa.table(result, schema=pa.schema([("question", pa.int64()), ("key", pa.int64()),
                                                  ("score", pa.float64())]))

    found = (left.groupBy("line", "part", "team").cogroup(right.groupBy("line", "part", "team"))
             .applyInArrow(compare, "question bigint, key bigint, score double"))
    by_score = Window.partitionBy("question").orderBy(F.desc("score"), "key")
    best = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= neighbours + 1)
    answers = best.groupBy("question").agg(F.sort_array(F.collect_list(F.struct("rank", "key", "score"))).alias("best"))
    own = asked.join(questions, "vec").select(F.col("key").alias("query_id"), "question").join(answers, "question")
    others = F.slice(F.filter("best", lambda b: b["key"] != F.col("query_id")), 1, neighbours)
    return (own.select("query_id", F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.key").alias(key), "hit.score"))


def neighbours_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
