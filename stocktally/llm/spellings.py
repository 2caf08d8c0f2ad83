"""Groups of spellings of the same word, found with a bit-sliced position index.

For a block of words, the index has a set for each place and letter: the words with that letter there,
as the bits of one number.  A word is then compared with all words of the block at once, letter by letter.
Four sets follow the comparison: words that agree so far, and words that agree but for one replaced,
inserted or deleted letter; for the last two, the places are shifted by one.

Two words that differ in one letter share their first or their second half, so only words that do so
meet in a block.  Halves that very many words share are cut into several blocks.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.llm.common import stored
from stocktally.operators.joins import checked_broadcast
from stocktally.sources.tables import read_table

LETTERS = "A-Za-zÀ-ÿ"
# Words that meet in one block, on average.
BLOCK_WORDS = 8_000
# Characters split at a time, and distinct words that a task counts before it hands them on.
SLICE_CHARS, COUNTED_WORDS = 1_000_000, 500_000

_RUN, _NO_LETTER = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]")


def counted_words(docs: DataFrame, slip: int | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(word, n) of the runs of letters in all texts, lower-cased in A-Z.

    With ``slip``, a word of a document whose checksum (CRC-32 of ``<key>:<word>``) that number divides is
    taken as misspelt: the letter that the checksum points at is left out."""
    def slices(text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            cut = _NO_LETTER.search(text, start + SLICE_CHARS)
            end = cut.start() if cut else len(text)
            yield text[start:end].encode().lower().decode()
            start = end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, int] = defaultdict(int)

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array(list(totals.values()), pa.int64())],
                                               ["word", "n"])
            totals.clear()
            return batch

        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                start = zlib.crc32(f"{name.as_py()}:".encode())
                for piece in slices(text.as_py()):
                    for word, n in Counter(_RUN.findall(piece)).items():
                        if slip and (check := zlib.crc32(word.encode(), start)) % slip == 0:
                            at = check % len(word)
                            word = word[:at] + word[at + 1:]
                        totals[word] += n
                    if len(totals) > COUNTED_WORDS:
                        yield rows()
        yield rows()

    texts = docs.where(F.length(text) > 0).select(F.coalesce(F.col(key).cast("string"), F.lit("")), text)
    return texts.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: list[str], index: list[int], asked: list[int]) -> Iterator[tuple[int, int]]:
    """(i, j) for asked words i and indexed words j that differ in exactly one inserted, deleted or replaced letter."""
    by_letter: dict[tuple[int, str], list[int]] = defaultdict(list)
    by_size: dict[int, list[int]] = defaultdict(list)
    for bit, j in enumerate(index):
        by_size[len(words[j])].append(bit)
        for place in enumerate(words[j]):
            by_letter[place].append(bit)

    def as_number(bits: list[int]) -> int:
        flags = np.zeros(bits[-1] + 1, np.uint8)
        flags[bits] = 1
        return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")

    letters = {place: as_number(bits) for place, bits in by_letter.items()}
    sizes = {size: as_number(bits) for size, bits in by_size.items()}
    for i in asked:
        word = words[i]
        size = len(word)
        fitting = [sizes.get(size + d, 0) for d in (-1, 0, 1)]
        # words that agree with the letters so far: exactly, or but for one letter that they have
        # replaced, have more (their places are one ahead) or lack (one behind)
        same = more = fitting[0] | fitting[1] | fitting[2]
        replaced = fewer = 0
        for at, letter in enumerate(word):
            here = letters.get((at, letter), 0)
            fewer = (fewer & letters.get((at - 1, letter), 0)) | same
            replaced = (replaced & here) | (same & ~here)
            same &= here
            more = (more & letters.get((at + 1, letter), 0)) | same
        found = (fewer & fitting[0]) | (replaced & fitting[1]) | (more & fitting[2])
        while found:
            last = found & -found
            yield i, index[last.bit_length() - 1]
            found ^= last


def _halves(shortest: int) -> Column:
    """What a word can share with one that differs in a letter: for its own size and the next smaller one as the
    size of the shorter word, the first and the second half; ``tag`` is twice that size, plus 1 for second halves."""
    size = F.length("word")

    def half(shorter: Column, second: int) -> Column:
        cut = F.floor(shorter / 2).cast("int")
        part = F.right("word", shorter - cut) if second else F.left("word", cut)
        tag = (2 * shorter + second).cast("int")
        return F.struct(tag.alias("tag"), F.xxhash64(tag, part).alias("half"))

    found = F.array(*(half(size - less, second) for less in (0, 1) for second in (0, 1)))
    return F.filter(found, lambda h: h["tag"] >= 2 * shortest)


def _near_in_blocks(words: DataFrame, shortest: int) -> DataFrame:
    """(word, near, n, best): how many near words each word has, and the most frequent of them."""
    rows = stored(words.select("word", "n", F.explode(_halves(shortest)).alias("h")).select("word", "n", "h.*"), "word-halves")
    common = rows.groupBy("half").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BLOCK_WORDS)
    blocks = F.coalesce(F.ceil(F.col("size") / BLOCK_WORDS).cast("int"), F.lit(1))
    rows = (rows.join(checked_broadcast(common), "half", "left").withColumn("blocks", blocks)
            .withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")))
    # a word of a common half asks each of its blocks, and stands in its own one for the words of all
    every = F.sequence(F.lit(0), F.col("blocks") - 1)

    asking = F.transform(every, lambda b: F.struct(F.col("own").alias("asking"), b.alias("standing"), F.lit(True).alias("asks"),
                                                   (b == F.col("own")).alias("stands")))
    standing = F.transform(F.filter(every, lambda b: b != F.col("own")), lambda b: F.struct(
        b.alias("asking"), F.col("own").alias("standing"), F.lit(False).alias("asks"), F.lit(True).alias("stands")))
    batches = 1 + rows.count() // BLOCK_WORDS
    seated = (rows.withColumn("seat", F.explode(F.concat(asking, standing)))
              .select(F.pmod(F.xxhash64("half", "seat.asking", "seat.standing"), F.lit(batches)).alias("batch"),
                      "word", "n", "tag", "seat.asks", "seat.stands"))

    def compare(table: pa.Table) -> pa.Table:
        words, counts, tags, asks, stands = (table[c].to_pylist() for c in ("word", "n", "tag", "asks", "stands"))
        near: dict[int, tuple[int, int, str]] = {}
        for i, j in near_words(words, [k for k, s in enumerate(stands) if s], [k for k, a in enumerate(asks) if a]):
            shorter, second = divmod(tags[i], 2)
            a, b = words[i], words[j]
            # words that share both halves meet twice, and others may meet by chance: the first common half counts
            if tags[j] == tags[i] and shorter == min(len(a), len(b)) and (a[:shorter // 2] != b[:shorter // 2]) == second:
                n, most, best = near.get(i, (0, 0, ""))
                n_b = counts[j]
                near[i] = (n + 1, n_b, b) if n_b > most or n_b == most and b < best else (n + 1, most, best)
        found = [(words[i], *found) for i, found in near.items()]
        columns = list(zip(*found)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                        ["word", "near", "n", "best"])

    return seated.groupBy("batch").applyInArrow(compare, "word string, near bigint, n bigint, best string")


def _with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following the forms ends.

    Each pass doubles the steps that are taken at once; a form is twice as frequent as its word, so there are few."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "spelling-roots")
    while not roots.where("open").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")), "spelling-roots")
    return roots.select("word", "root")


def spelling_groups(words: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for words with counts, as ``counted_words`` returns them.

    Words of at least ``shortest`` letters and ``least`` occurrences take part.  The form of a word is the most
    frequent word that differs from it in one letter (ties: the first in code-point order), if that is ``times``
    as frequent; the root is where the forms lead.  Words without a form are their own root.  Null words are left
    out, the counts of repeated words add up, and an empty table gives no rows."""
    words = (words.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least))
    words = stored(words.select("word", F.col("n").cast("bigint").alias("n")), "words")
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("best").alias("word"))).alias("best")
    near = _near_in_blocks(words, shortest).groupBy("word").agg(F.sum("near").alias("n_near"), best)
    often = -F.col("best.less") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("best.word")).alias("form"),
        F.when(often, -F.col("best.less")).alias("form_n")), "spellings")
    roots = _with_roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spellings_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling groups of the documents' words, with one word in 97 misspelt."""
    return spelling_groups(counted_words(read_table(spark, folder, "documents"), slip=97))
