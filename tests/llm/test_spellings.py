"""Spelling groups against comparing all words with all, on small texts made up for the test."""

import random
import re
import zlib
from collections import Counter

import pytest

from stocktally.llm import spellings
from stocktally.llm.spellings import counted_words, near_words, spelling_groups


def differ_in_one(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(counts, shortest=5, least=3):
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    form, rows = {}, []
    near = {w: [v for v in words if differ_in_one(w, v)] for w in words}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= 2 * n else None
    for w, n in words.items():
        root = w
        while form[root] is not None:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(rows)


def counted_by_hand(docs, slip):
    counts = Counter()
    for key, text in docs:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            if slip and h % slip == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    return counts


def made_up_words(seed, n, letters="abcÀé", sizes=(3, 9)):
    draw = random.Random(seed)
    return list({"".join(draw.choice(letters) for _ in range(draw.randint(*sizes))) for _ in range(n)})


def test_near_words():
    words = made_up_words(1, 600)
    everyone = list(range(len(words)))
    expected = {(i, j) for i in everyone for j in everyone if differ_in_one(words[i], words[j])}
    assert len(expected) > 500
    assert set(near_words(words, everyone, everyone)) == expected


@pytest.mark.parametrize("block", [8_000, 20])
def test_groups(spark, monkeypatch, block):
    """Also with blocks so small that common halves are cut."""
    monkeypatch.setattr(spellings, "BLOCK_WORDS", block)
    draw = random.Random(block)
    counts = {w: int(draw.paretovariate(0.6)) for w in made_up_words(2, 1500)}
    rows = [(w, n) for w, n in counts.items()] + [(None, 50)]
    result = spelling_groups(spark.createDataFrame(rows, "word string, n bigint").repartition(4))
    expected = by_hand(counts)
    assert any(row[2] not in row[:2] for row in expected)  # some chains are longer than one step
    assert sorted(map(tuple, result.collect())) == expected


def test_words_of_texts(spark):
    draw = random.Random(5)
    words = made_up_words(3, 200, "abXYÉß", (1, 8))
    docs = [(i % 50, "".join(draw.choice(words) + draw.choice(" ,-1×÷_\n") for _ in range(80))) for i in range(120)]
    docs += [(None, "Straße Straße"), (7, None), (8, ""), (9, "123"), (10, "x" * 3_000_000 + " end")]
    df = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as word", "2 as n")
    assert {r.word: r.n for r in counted_words(df, slip=7).collect()} == counted_by_hand(docs, 7)


def test_no_words(spark):
    assert spelling_groups(counted_words(spark.createDataFrame([], "doc_id bigint, text string"))).collect() == []
