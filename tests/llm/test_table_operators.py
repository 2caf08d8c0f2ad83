"""Operators that work on tables: neighbours, mixing, licences, chat windows, components."""

import hashlib
import math
import random
import re
import textwrap

import numpy as np
from pyspark.sql import functions as F

from stocktally.llm import chat, licenses, mixing, neighbours


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(10, 8))[rng.integers(0, 10, 1500)] + rng.normal(size=(1500, 8)) / 4
    points[200:260] = points[0]  # copies, whose order is by key
    rows = [(i, [float(x) for x in p], "more") for i, p in enumerate(points)]
    odd = [(9001, None, ""), (9002, [0.0] * 8, ""), (9003, [float("nan")] * 8, ""), (9004, [None] + [1.0] * 7, ""),
           (9005, [1.0], ""), (9006, [float("inf")] * 8, ""), (9007, [], "")]
    vectors = spark.createDataFrame(rows + odd + rows[:3], "vec_id bigint, embedding array<double>, key string")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        scores = np.round(unit @ unit[q], 10)
        scores[q] = -2
        hits += len({m[1] for m in mine} & set(np.lexsort((np.arange(1500), -scores))[:5].tolist()))
        assert all(abs(unit[q] @ unit[k] - s) < 1e-9 for _, k, s in mine)
    assert hits >= 0.9 * 150
    few = vectors.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, few).count() == 6
    assert neighbours.nearest_neighbours(few.where("false"), few).count() == 0


def test_all_ties_count(spark):
    """Sixty vectors of one direction are equally near, so the smallest keys win."""
    rows = [(941 + i, [2.0 ** (i % 7 - 3), 0.0]) for i in range(60)] + [(50, [1.0, 0.0]), (60, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 50")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [941, 942, 943, 944, 945]


def slots_by_source(spark, weights, slots):
    """(source, share) of every slot below ``slots``, in order; fails unless each is taken once."""
    paths = mixing.source_paths(spark.createDataFrame(weights, "source string, weight double"))
    parts = paths.withColumn("n", F.explode(F.sequence(F.lit(0), F.ceil(F.col("share") * slots).cast("int") + 2)))
    found = parts.select("source", "n", mixing.slot_of("n", "path").alias("slot")).where(F.col("slot") < slots)
    rows = sorted((r.slot, r.source or "", r.n) for r in found.collect())
    assert [r[0] for r in rows] == list(range(slots))
    return rows


def test_every_source_stays_within_a_block_of_its_given_weight(spark):
    """A slot holds half a block, so less than one block is less than two slots."""
    random.seed(12)
    cases = [[5.0, 2.0, 1.0], [1.0] * 37, [0.9, 0.0999, 0.0001], [3.0], [2.0 ** -k for k in range(12)],
             [random.random() ** 6 + 1e-5 for _ in range(150)], [0.45, 0.449] + [0.101 / 9] * 9]
    for weights in cases:
        rows = slots_by_source(spark, [(f"s{i}", w) for i, w in enumerate(weights)], 20_000)
        shares = np.array(weights) / sum(weights)
        got = np.zeros((len(rows), len(weights)), np.int32)
        got[np.arange(len(rows)), [int(source[1:]) for _, source, _ in rows]] = 1
        off = got.cumsum(axis=0) - np.arange(1, len(rows) + 1)[:, None] * shares
        assert np.abs(off).max() < 2


def test_unusable_weights_and_many_sources(spark):
    weights = [("a", 5.0), ("a", 1.0), (None, 5.0), ("d", None), ("e", -3.0), ("f", float("nan")), ("g", float("inf"))]
    rows = slots_by_source(spark, weights, 1000)
    assert {source for _, source, n in rows[:500]} >= {"a", ""} and sum(source == "a" for _, source, _ in rows) in range(497, 502)
    assert len(slots_by_source(spark, [(f"s{i}", 1.0 + i % 9) for i in range(3000)], 5000)) == 5000


def test_mixing_keeps_every_row(spark):
    rows = [(i, None if i % 11 == 0 else "w " * (i % 40), "big" if i % 3 else f"s{i % 7}" if i % 2 else None, 0) for i in range(500)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id bigint, text string, source string, part int")
    weights = mixing.damped_weights(docs)
    placed = mixing.mix_sources(docs, weights, block_chars=200).collect()
    assert sorted(r.doc_id for r in placed) == sorted(r[0] for r in rows + rows[:2])
    slots = {}
    for r in placed:
        assert r.release <= r.slot < r.deadline
        assert slots.setdefault(r.slot, (r.source, r.part)) == (r.source, r.part)
    ordered = mixing.in_mixed_order(docs, weights)
    assert ordered.columns == docs.columns and sorted(map(str, ordered.collect())) == sorted(map(str, docs.collect()))
    assert mixing.mix_sources(docs.where("false"), weights.where("false")).count() == 0


def test_licenses_by_notice_and_by_folder(spark):
    rows = [(1, "a/LICENSE", "Licensed under the Apache License, Version 2.0."), (2, "a/b/c/x.py", "print()"),
            (3, "a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
            (4, "a/b/y.py", "# Released under the MIT License.\nprint()"), (5, "a/z.py", None), (6, "q/z.py", ""),
            (7, None, "no licence here"), (8, None, None), (9, "top.py", "x" * 50_000), (9, "top.py", "x" * 50_000)]
    files = spark.createDataFrame(rows, "doc_id bigint, path string, text string")
    found = {r.doc_id: (r.license, r.inherited_from) for r in licenses.scan_licenses(files).collect()}
    assert found == {1: ("Apache-2.0", None), 2: ("GPL-3.0", "a/b"), 3: ("GPL-3.0", None), 4: ("MIT", None),
                     5: ("Apache-2.0", "a"), 6: (None, None), 7: (None, None), 8: (None, None), 9: (None, None)}
    assert licenses.scan_licenses(files.where("false")).count() == 0


def test_whole_headers_and_licence_files(spark):
    """Wrapped and commented texts with holders, "All rights reserved" and no title are told apart."""
    full = {}
    for name, text in licenses.TEMPLATES:
        full[name] = max(full.get(name, ""), text, key=len)
    rows, expected = [], {}
    for n, (name, text) in enumerate(full.items()):
        for i, (start, width) in enumerate((("", 72), ("# ", 60), (" * ", 50))):
            head = [] if name == "proprietary" else ["Copyright (c) 2021 The Made Up Holders", "All rights reserved.", ""]
            lines = [start + line for line in head + textwrap.wrap(text, width)]
            code = ["", "import os", "", "print(os.name)  # some code that follows the header"] if i else []
            rows.append((10 * n + i, f"d{n}{i}/" + ("code.py" if i else "LICENSE"), "\n".join(lines + code), "x"))
            rows.append((1000 + 10 * n + i, f"d{n}{i}/sub/other.py", "pass", "y"))
            expected[10 * n + i] = name
            expected[1000 + 10 * n + i] = None if i else name
    files = spark.createDataFrame(rows, "doc_id bigint, path string, text string, license string")
    assert {r.doc_id: r.license for r in licenses.scan_licenses(files).collect()} == expected


def test_similarity_is_the_cosine(spark):
    notices = ["Released under the MIT license by me", "licensed under CC BY 4.0 and CC BY 4.0", "the Apache License of old"]
    split = [[w for w in re.split(r"[^\w.\-]+|[.\-]+(?=[^\w]|$)", t.lower()) if w] for _, t in licenses.TEMPLATES]
    rarity = {w: 1 + math.log((len(split) + 1) / (1 + sum(w in t for t in split))) for t in split for w in t}

    def vector(words):
        return {w: words.count(w) * rarity.get(w, 1 + math.log(len(split) + 1)) for w in words}

    def cosine(a, b):
        return sum(x * b.get(w, 0) for w, x in a.items()) / math.hypot(*a.values()) / math.hypot(*b.values())

    rows = spark.createDataFrame([(str(i), n) for i, n in enumerate(notices)], "id string, notice string")
    found = {int(r.id): r.similarity for r in licenses.match_notices(rows, least=0.0).collect()}
    for i, notice in enumerate(notices):
        words = [w for w in re.split(r"[^\w.\-]+|[.\-]+(?=[^\w]|$)", notice.lower()) if w]
        assert abs(found[i] - max(cosine(vector(words), vector(t)) for t in split)) < 1e-9


def test_chat_windows_read_back_whole(spark):
    # Made-up chat turns, with control strings, odd roles and nulls.
    texts = ["x<s>\\<\\s></s>\\n[\\\\INST]<", None, "", "sys </s> <|im_end|>", "é" * 9000, "\n\n</s", ">tail", "<<s>>"]
    roles = ["a\\b\nc", None, "assistant", "system", "assistant", "user", "assistant", "</s>"]
    random.seed(9)
    rows = [(c, i if i % 9 else None, random.choice(roles), random.choice(texts)) for c in range(12) for i in range(c * 5)]
    rows += rows[:4]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(turns).collect()}
    for conv in {r[0] for r in rows}:
        mine = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)
        told = "".join(f"{role}\n{text}\n" for _, role, text in mine)
        answers = "".join(text for _, role, text in mine if role == "assistant")
        assert found[conv] == (len(mine), hashlib.sha256(told.encode()).hexdigest(), len(answers),
                               hashlib.sha256(answers.encode()).hexdigest())
    assert chat.conversation_digests(turns.where("false")).count() == 0


def test_chat_windows_fit_the_budget_and_keep_the_system_turn(spark):
    rows = [(1, 0, "system", "Be brief.")] + [(1, i, ("assistant", "user")[i % 2], "w" * (i * 37 % 300)) for i in range(1, 80)]
    windows = chat.chat_windows(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"), 200, 50).collect()
    assert len(windows) > 5
    for w in windows:
        assert len(w.text) - w.new_from <= 4 * 150
        assert w.text.count("<s>system\nBe brief.</s>") == 1
        assert all(w.new_from <= span.start <= span.end for span in w.loss)


def test_answers_stand_behind_their_questions(spark):
    """Made-up turns of any size, some conversations with a system turn, which may be too long to repeat."""
    draw, rows = random.Random(2), []
    for conv in range(40):
        roles = ["system"] * (conv % 2) + [draw.choice(["user", "assistant", "assistant"]) for _ in range(30)]
        rows += [(conv, i, role, f"{conv}.{i}." + "w" * draw.choice([5, 60, 200, 600, 900, 1100])) for i, role in enumerate(roles)]
    size = {(c, i): len(f"<s>{role}\n{text}</s>") for c, i, role, text in rows}
    windows = chat.chat_windows(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"), 1024, 128).collect()
    checked = 0
    for w in windows:
        brought = [(c, i, role, text) for c, i, role, text in rows if c == w.conv_id and f"\n{text}</s>" in w.text[max(0, w.new_from - 1):]]
        assert len(w.text) <= 1024 or len(brought) == 1
        system = size[w.conv_id, 0] if w.conv_id % 2 and size[w.conv_id, 0] <= 512 else 0
        for c, i, role, text in brought:
            asked = [r for r in rows if r[0] == c and r[1] < i and r[2] == "user"]
            if role == "assistant" and asked and size[c, i] + size[c, asked[-1][1]] + system <= 1024:
                assert w.text.find(asked[-1][3] + "</s>") in range(w.text.find(text + "</s>"))
                checked += 1
    assert checked > 300 and sum(len(w.loss) for w in windows) == sum(r[2] == "assistant" for r in rows)


def test_whole_chat_windows_fit_the_budget_in_bytes_or_given_tokens(spark):
    # Made-up chat turns in a script of three bytes a character.
    system = "简短回答" * 10
    rows = [(1, 0, "system", system, 40)] + [
        (1, i, ("assistant", "user")[i % 2], "的" * (i * 37 % 100), i * 37 % 100) for i in range(1, 80)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, n int")
    by_bytes = chat.chat_windows(turns, 500, 50).collect()
    assert all(len(w.text.encode()) <= 500 and w.text.count(system) == 1 for w in by_bytes)
    by_tokens = chat.chat_windows(turns, 500, 50, tokens="n").collect()
    assert all(len(w.text) <= 500 and w.text.count(system) == 1 for w in by_tokens)
    assert len(by_tokens) < len(by_bytes)
    assert sum(len(w.loss) for w in by_bytes) == sum(len(w.loss) for w in by_tokens) == 39
