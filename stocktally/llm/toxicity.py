"""Toxic passages by maximum-scoring segments over token log-odds.

Words, and the stems that words start with, get log-odds from labelled documents with a Dirichlet
prior.  Every other word costs a little.  A linear scan finds each stretch of text whose scores sum
to a local maximum: a passage.  Long texts reach high sums by chance more often, so the sums are
corrected for length as extreme values are, and a logistic curve turns them into a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.llm.common import labelled_sample, map_texts, stored, without_keys
from stocktally.sources.tables import read_table

# Bounds of the model: labelled documents that it learns from, and words and stems that it keeps.
TRAINING_ROWS = 20_000
MODEL_UNITS = 100_000
STEM_LENGTHS = (3, 4, 5, 6)
PRIOR = 0.5
GAP_COST = 0.05  # what a word without a score of its own takes off a passage
_EDGES = r"""^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"""


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]  # log-odds of words ("word") and stems ("stem*")
    mean_words: float
    slope: float = 1.0
    offset: float = 0.0

    def word_score(self, word: str) -> float:
        """The log-odds of a word, or else of its longest known stem; 0 if neither is known."""
        start, end = 0, len(word)
        while start < end and not word[start].isalnum():
            start += 1
        while end > start and not word[end - 1].isalnum():
            end -= 1
        word = word[start:end].lower()
        found = self.weights.get(word)
        for n in reversed(STEM_LENGTHS):
            if found is None and len(word) > n:
                found = self.weights.get(word[:n] + "*")
        return found or 0.0

    def evidence(self, text: str | None, score_of) -> tuple[float, int]:
        """Sum of what each passage scores above what a text of this length reaches by chance, and their number."""
        words = (text or "").split()
        chance = math.log1p(len(words) / self.mean_words)
        found = passages(list(map(score_of, words)))
        return sum(max(0.0, score - chance) for _, _, score in found), len(found)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * evidence + self.offset))))


class _Scores(dict):
    """Word scores of a model, remembered up to a bound."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) > 300_000:
            self.clear()
        self[word] = score = self.model.word_score(word)
        return score


def passages(scores: list[float], gap_cost: float = GAP_COST) -> list[tuple[int, int, float]]:
    """All maximum-scoring segments (first word, end word, score), in order, in linear time.

    Words that score 0 cost ``gap_cost``.  Each candidate remembers the running sum before it and
    after it; a new one joins an earlier one if the stretch between them is worth bridging.  It also
    remembers the last candidate before it with a smaller sum before, so no search looks at the ones between again."""
    found: list[list] = []  # [start, end, sum before, sum after, last candidate with a smaller sum before]
    total, at = 0.0, 0
    for i, score in enumerate(scores):
        if score == 0.0:
            continue
        total -= gap_cost * (i - at)
        at = i + 1
        if score < 0:
            total += score
            continue
        first, before = i, total
        total += score
        j = len(found) - 1
        while j >= 0 and found[j][2] >= before:
            j = found[j][4]
        while j >= 0 and found[j][3] < total:
            first, _, before, _, earlier = found[j]
            del found[j:]
            j = earlier
        found.append([first, i + 1, before, total, j])
    return [(start, end, after - before) for start, end, before, after, _ in found]


def _units(text: Column) -> Column:
    """The distinct words and stems of a text."""
    words = F.array_distinct(F.transform(F.split(F.lower(text), r"\s+"), lambda w: F.regexp_replace(w, _EDGES, "")))

    def stems(n: int) -> Column:
        longer = F.filter(words, lambda w: F.length(w) > n)
        return F.transform(longer, lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))

    return F.array_distinct(F.concat(F.filter(words, lambda w: w != ""), *map(stems, STEM_LENGTHS)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, where: Column | None = None, label: str = "toxic",
                 key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from at most ``TRAINING_ROWS`` labelled documents that ``where`` allows.

    Near copies would make any of their words look telling, so documents that share their smallest
    word hash count once.  A unit enters the model if its lean towards toxic documents is beyond
    what chance gives among so many units."""
    sample = labelled_sample(docs, labels, label, TRAINING_ROWS, where, key, text)
    sketch = F.array_min(F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.xxhash64(w)))
    sample = stored(sample.withColumn("sketch", sketch), "toxicity-sample")
    single = sample.join(sample.groupBy("sketch", "label").agg(F.min(key).alias(key)), [key, "sketch", "label"])
    sizes = sample.agg(F.avg(F.size(F.split("text", r"\s+"))).alias("words")).first()
    totals = dict(single.groupBy("label").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    mean_words = max(1.0, sizes.words or 1.0)
    if not toxic or not clean:
        return ToxicityModel({}, mean_words, 1.0, -5.0)
    share = toxic / (toxic + clean)
    counts = (single.select("label", F.explode(_units(F.col("text"))).alias("unit"))
              .groupBy("unit").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b"))
              .where((F.col("a") >= 3) & (F.col("a") > 4 * share / (1 - share) * F.col("b"))))
    counts = counts.withColumn("weight", F.log((F.col("a") + PRIOR) / (toxic + 2 * PRIOR))
                               - F.log((F.col("b") + PRIOR) / (clean + 2 * PRIOR)))
    n = F.col("a") + F.col("b")
    lean = 2 * (F.col("a") * F.log(F.col("a") / (n * share))
                + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (n * (1 - share)))).otherwise(0))
    beyond_chance = 2 * math.log(20 * (toxic + clean))
    rows = (counts.withColumn("lean", lean).where(F.col("lean") > beyond_chance)
            .orderBy(F.desc("lean"), "unit").limit(MODEL_UNITS).select("unit", "weight").collect())
    model = ToxicityModel({r.unit: r.weight for r in rows}, mean_words)

    def build():
        scores = _Scores(model)
        return lambda texts: [[model.evidence(t, scores.__getitem__)[0] for t in texts]]

    seen = map_texts(sample, key, "text", {"evidence": "double"}, build).join(sample.select(key, "label"), key)
    evidence, answers = (np.array(x, float) for x in zip(*seen.select("evidence", "label").collect()))
    slope, offset = fit_curve(evidence, answers)
    return ToxicityModel(model.weights, mean_words, slope, offset)


def fit_curve(values: np.ndarray, answers: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve that gives the answers by the values (Newton steps)."""
    slope, offset = 0.0, 0.0
    target = np.where(answers > 0, 1 - 1 / (answers.sum() + 2), 1 / ((1 - answers).sum() + 2))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(slope * values + offset, -30, 30)))
        w, error = p * (1 - p) + 1e-9, target - p
        pull = np.array([error @ values - 1e-3 * slope, error.sum()])
        bend = np.array([[w @ values ** 2 + 1e-3, w @ values], [w @ values, w.sum() + 1e-6]])
        step = np.linalg.solve(bend, pull)
        step *= min(1.0, 2.0 / max(1e-12, np.abs(step).max()))
        slope, offset = slope + step[0], offset + step[1]
    return float(slope), float(offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score, passages): the probability that a text is toxic, and how many passages speak for it.

    Null and empty texts have no passage and get the lowest score; repeated rows stay repeated."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def build():
        model, scores = shared.value, _Scores(shared.value)

        def work(texts):
            found = [model.evidence(t, scores.__getitem__) for t in texts]
            return [[model.probability(evidence) for evidence, _ in found], [count for _, count in found]]

        return work

    return map_texts(docs, key, text, {"score": "double", "passages": "int"}, build)


def _split(key: str = "doc_id") -> Column:
    """0, 1 or 2 by a checksum of the key; 1 marks the documents held out from learning."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(3))


def learned_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all ``docs`` by a model that learned from those not held out."""
    return score_toxicity(docs, fit_toxicity(docs, labels, _split() != 1))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents whose toxicity score is under the threshold, with their columns."""
    toxic = stored(learned_toxicity(docs, labels).where(F.col("score") >= threshold).select("doc_id"), "toxic")
    return without_keys(docs, toxic, "doc_id")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, and whether it reaches 0.7."""
    scores = learned_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scores.select("doc_id", (_split() == 1).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"), "passages")
