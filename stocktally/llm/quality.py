"""Quality rules for text: counts with fixed limits, and a classifier over hashed n-grams.

The classifier is a logistic regression over hashed word and character n-grams, learned from labelled
documents and calibrated on labelled documents that it didn't learn from.  Both run over whole texts
in one pass of Arrow batches.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.llm.common import labelled_sample, map_texts
from stocktally.llm.toxicity import fit_curve
from stocktally.sources.tables import read_table

# Bound of the labelled documents that the classifier learns from; about a quarter of them calibrate it.
TRAINING_ROWS = 3_000
HASH_BITS = 14
SLICE_BYTES = 1 << 20
KEEP_FROM = 0.3  # probability of good quality from which a text is kept
SYMBOLS = "#*$%&|<>"
_WHITE = " \t\n\v\f\r"


def hashed_grams(data: bytes) -> list[np.ndarray]:
    """Buckets of all character trigrams, and of all words and word pairs, of a UTF-8 text."""
    values, found = np.frombuffer(data, np.uint8), []
    for start in range(0, max(0, len(values) - 2), SLICE_BYTES):
        part = values[start:start + SLICE_BYTES + 2].astype(np.uint32)
        found.append(part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16))
    words = np.fromiter(map(zlib.crc32, data.split()), np.uint32)
    pairs = words[:-1] * np.uint32(31) + words[1:]
    return [_bucket(np.concatenate(x)) if x else np.empty(0, np.uint32)
            for x in (found, [words ^ np.uint32(0x5BD1E995), pairs])]


def _bucket(codes: np.ndarray) -> np.ndarray:
    return codes * np.uint32(2654435761) >> np.uint32(32 - HASH_BITS)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # one row for character n-grams, one for word n-grams
    slope: float
    offset: float

    def probability(self, data: bytes) -> float:
        score = sum(float(w[g].mean()) for w, g in zip(self.weights, hashed_grams(data)) if len(g))
        return float(1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -30, 30))))


def rule_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text; all 0 for null.

    Words are what ASCII white space separates.  A repeated line has a word and equals an earlier
    line.  Repeated words lie in a window of five words that the text has twice or more."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    word_chars = len(text) - sum(map(text.count, _WHITE))
    lines = [line for line in text.split("\n") if line.strip(_WHITE)]
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        first, again = {}, np.zeros(len(words) + 1, np.int64)
        for i, window in enumerate(windows):
            j = first.setdefault(window, i)
            if i != j:
                for k in (i, j):
                    again[k:k + 5] = 1
        repeated = int(again.sum())
    return len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                text: str = "text") -> QualityModel:
    """Learn from at most ``TRAINING_ROWS`` labelled documents; without both labels, all texts pass."""
    rows = labelled_sample(docs, labels, label, TRAINING_ROWS, key=key, text=text)

    def counted(batches):
        import pyarrow as pa
        for batch in batches:
            names, counts = [], []
            for text in batch.column(0).to_pylist():
                grams = hashed_grams(text.encode())
                both = np.concatenate([grams[0], grams[1] + (1 << HASH_BITS)])
                share = np.repeat([1 / max(1, len(g)) for g in grams], [len(g) for g in grams])
                sums = np.bincount(both, share)
                names.append(np.flatnonzero(sums).astype(np.int32))
                counts.append(sums[names[-1]].astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.float32())), batch.column(1)],
                ["grams", "shares", "label"])

    found = (rows.select("text", "label").mapInArrow(counted, "grams array<int>, shares array<float>, label int")
             .toArrow())
    answers = found["label"].to_numpy().astype(np.float32)
    empty = np.zeros((2, 1 << HASH_BITS), np.float32)
    if len(answers) < 8 or answers.min() == answers.max():
        return QualityModel(empty, 0.0, 5.0)
    grams, shares = (found[c].combine_chunks() for c in ("grams", "shares"))
    starts = grams.offsets.to_numpy()
    names, values = grams.flatten().to_numpy(), shares.flatten().to_numpy()
    row_of = np.repeat(np.arange(len(answers)), np.diff(starts))
    held = np.random.default_rng(5).random(len(answers)) < 0.25
    balance = np.where(answers > 0, 0.5 / answers[~held].mean().clip(1e-3, 1), 0.5 / (1 - answers[~held].mean()).clip(1e-3, 1))
    balance = np.where(held, 0, balance) / np.count_nonzero(~held)
    weights, bias = np.zeros(2 << HASH_BITS), 0.0
    scale = 1 / np.sqrt(1e-8 + np.bincount(names, values.astype(float) ** 2, len(weights)) / len(answers))
    scale = np.minimum(scale, 300.0)  # rare n-grams don't outweigh common ones
    speed, speed_bias = np.zeros_like(weights), 0.0
    for _ in range(120):  # gradient descent with momentum over scaled shares
        score = np.bincount(row_of, (weights * scale)[names] * values, len(answers)) + bias
        error = (answers - 1 / (1 + np.exp(-np.clip(score, -30, 30)))) * balance
        pull = np.bincount(names, error[row_of] * values, len(weights)) * scale - 1e-4 * weights
        speed, speed_bias = 0.9 * speed + 0.05 * pull, 0.9 * speed_bias + 0.05 * error.sum()
        weights, bias = weights + speed, bias + speed_bias
    score = np.bincount(row_of, (weights * scale)[names] * values, len(answers))
    slope, offset = fit_curve(score[held], answers[held])
    return QualityModel((weights * scale).astype(np.float32).reshape(2, -1), slope, offset)


def quality_rules(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, probability) of every text.

    Null and empty texts have no words and probability 0; repeated rows stay repeated."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def build():
        model = shared.value

        def work(texts):
            counts = zip(*map(rule_counts, texts))
            return [*map(list, counts), [model.probability(t.encode()) if t else 0.0 for t in texts]]

        return work

    columns = dict.fromkeys(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "bigint")
    return map_texts(docs, key, text, {**columns, "probability": "double"}, build)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule counts, whether they fail it, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    rules = quality_rules(docs, fit_quality(docs, read_table(spark, folder, "labels")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rules.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & (F.col("probability") >= KEEP_FROM)).alias("kept"),
                        "probability")
