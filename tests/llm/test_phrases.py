"""Collocations against counting by hand, on small texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from stocktally.llm import phrases
from stocktally.llm.phrases import collocations


def by_hand(docs, longest, least, top):
    """The result from plain counters over all phrases."""
    counts, totals = {}, Counter()
    for _, text, lang in docs:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            found.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    rows = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = set()
        for p, a in candidates.items():
            inside |= {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                       if j - i < len(p) and found[p[i:j]] <= a}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                n = totals[lang]
                score, k = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]], n))
        for rank, (score, a, p, left, right, n) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(rows)


def made_up_texts(seed, rows):
    draw = random.Random(seed)
    words = ["the", "The", "of", "new", "york", "city", "ação", " x", "a", "b"] + [f"w{i}" for i in range(30)]
    marks = [" ", " ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n"]
    texts = ["".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randint(0, 60))) for _ in range(rows)]
    texts += ["new york city hall is old"] * 20 + [None, "", " \t\n", "the " * 500, "one-word"]
    return [(i % 7 if i % 11 else None, text, draw.choice(["en", "pt", None])) for i, text in enumerate(texts)]


@pytest.mark.parametrize("batch, piece", [(4_000_000, 1_000_000), (50, 7)])
def test_equals_counting_by_hand(spark, monkeypatch, batch, piece):
    from pyspark import cloudpickle
    monkeypatch.setattr(phrases, "BATCH_WORDS", batch)
    monkeypatch.setattr(phrases, "SLICE_CHARS", piece)
    cloudpickle.register_pickle_by_value(phrases)  # tasks get the small sizes too
    try:
        docs = made_up_texts(3, 900)
        df = spark.createDataFrame(docs, "doc_id bigint, text string, lang string").withColumnRenamed("lang", "tongue")
        df = df.selectExpr("*", "1 as phrase", "2 as n", "3 as lang").repartition(3)
        result = collocations(df, longest=5, least=6, top=40, lang="tongue")
        expected = by_hand(docs, 5, 6, 40)
        assert len(expected) > 60
        assert sorted(map(tuple, result.collect())) == expected
    finally:
        cloudpickle.unregister_pickle_by_value(phrases)


def test_phrases_that_the_sample_misses(spark):
    """A sample without the phrases leads to further passes, which find them all."""
    docs = [(i, f"x{i} red green blue white black x{i}", "en") for i in range(12)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string, lang string")
    assert sorted(map(tuple, collocations(df, least=12, sample_chars=1).collect())) == by_hand(docs, 5, 12, 2000)


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert collocations(empty).collect() == []
