"""Fixed phrases of each language, mined with a sample first and exact counts after it (Toivonen).

A sample of the documents proposes phrases that look frequent.  One pass over all documents then counts
the proposals exactly, and with them their negative border: phrases that were not proposed although all
their parts were.  If a phrase of the border turns out to be frequent, longer phrases around it may have
been missed, so a further pass counts the phrases that hold it.  A frequent phrase that was not counted
before holds a frequent phrase of the border, so nothing is missing after that.

Tasks test whether a phrase is known in a bit map of fixed size.  A false hit there only means that one
phrase more is counted, so the result doesn't depend on it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktally.llm.common import ROWS_AT_A_TIME, stored
from stocktally.sources.tables import read_table

# The sample proposes only; its size changes the number of passes, never the result.
SAMPLE_CHARS = 100_000_000
KNOWN_BITS = 1 << 27
# Words that a task counts, characters that it splits and phrases that it returns at a time.
BATCH_WORDS, SLICE_CHARS, ROWS_OUT = 700_000, 1_000_000, 20_000
UNKNOWN_LANGUAGE = "und"

# A byte that UTF-8 never uses marks where a piece ends.
_END = b"\xff"
_TO_ENDS = bytes(0xFF if chr(i) in ".,;:!?\n\x0b\x0c\r" else i for i in range(256))
_DELIMITER = re.compile(r"[ \t.,;:!?\n-\r]")


class _Numbered(dict):
    """Numbers for words, in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _slices(text: str) -> Iterator[bytes]:
    """The text in lower case (A-Z), cut in front of delimiters, so that no word is cut."""
    start = 0
    while start < len(text):
        cut = _DELIMITER.search(text, start + SLICE_CHARS)
        end = cut.start() if cut else len(text)
        yield text[start:end].encode().lower()
        start = end


class _Stream:
    """The words of many texts of one language in a row, as numbers; 0 ends a piece."""

    def __init__(self, words: list[bytes] = ()):
        self.numbers = _Numbered({_END: 0})
        self.parts: list[np.ndarray] = []
        self.size = 0
        self.append(words)

    def append(self, words: list[bytes]) -> None:
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self.size += len(words)


def _joined(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hashes of phrases that have one word more: those of the phrases, turned by 7 bits, and those of the words."""
    return (phrase << np.uint64(7) | phrase >> np.uint64(57)) ^ word


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(KNOWN_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_phrases(ids: np.ndarray, words: list[bytes], longest: int, language: bytes, known: np.ndarray | None = None,
                  new: np.ndarray | None = None, ahead: int = 0) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """(phrases, counts) of the phrases of up to ``longest`` words whose parts are all ``known``.

    Number 0 in ``ids`` ends a piece, which no phrase crosses; phrases that start in the last ``ahead`` places
    don't count.  With the bit map ``new``, only phrases that hold one of its phrases are returned, and parts that
    do are taken as known.  Without bit maps, a part is known if it stands here twice."""
    stop = len(ids) - ahead
    word_hashes = np.fromiter((xxhash.xxh64_intdigest(w + b"\n" + language, 42) for w in words), np.uint64, len(words))
    if new is not None:  # the rest of the text can be left out
        near, hashes = np.zeros(len(ids), bool), word_hashes[ids]
        for size in range(1, longest + 1):
            places = np.flatnonzero(_has(new, hashes))
            for step in range(size - longest, longest):
                near[np.clip(places + step, 0, len(ids) - 1)] = True
            hashes = _joined(hashes[:-1], word_hashes[ids[size:]])
        ids = np.where(near, ids, 0)
    starts = np.flatnonzero(ids)
    classes, size, totals, hashes = ids, 1, np.bincount(ids[:stop], minlength=len(words)), word_hashes
    totals[0] = 0
    first = np.zeros(len(words), np.int64)
    first[ids[starts]] = starts  # a place where each phrase stands
    shown = np.full(len(words), new is None)
    while True:
        if new is not None:
            shown = shown | _has(new, hashes)
        chosen = np.flatnonzero(shown & (totals > 0))
        yield [b" ".join([words[i] for i in ids[at:at + size].tolist()]) for at in first[chosen].tolist()], totals[chosen]
        if size == longest or not len(starts):
            return
        fit = totals > 1 if known is None else _has(known, hashes)
        if new is not None:
            fit |= shown
        # a longer phrase has a known one at its start and another one a word later
        place = np.full(len(ids) + 1, -1)
        place[starts] = np.where(fit[classes[starts]], classes[starts], -1)
        starts = starts[(place[starts] >= 0) & (place[starts + 1] >= 0)]
        left, right, last = place[starts], place[starts + 1], ids[starts + size]
        _, first, inverse = np.unique(left * len(words) + last, return_index=True, return_inverse=True)
        hashes, shown = _joined(hashes[left[first]], word_hashes[last[first]]), (shown[left] | shown[right])[first]
        first, size = starts[first], size + 1
        totals = np.bincount(inverse[starts < stop], minlength=len(first))
        classes = np.zeros(len(ids), np.int64)
        classes[starts] = inverse


def _phrase_counts(docs: DataFrame, longest: int, maps: dict[str, np.ndarray]) -> DataFrame:
    """(phrase, lang, n) over (lang, text): see ``count_phrases``, which the bit maps are for; the phrase '' counts
    all words.  The maps are broadcast and have a fixed size."""
    shared, again = docs.sparkSession.sparkContext.broadcast(maps), "new" in maps

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams: dict[str, _Stream] = {}

        def emptied(open_language: str | None = None) -> Iterator[pa.RecordBatch]:
            """The counts of all streams; of a text that goes on, the last words stay for the next phrases."""
            for language in list(streams):
                stream = streams.pop(language)
                ids, words = np.concatenate(stream.parts), list(stream.numbers)
                ahead = min(longest - 1, len(ids)) if language == open_language else 0
                if ahead:
                    streams[language] = _Stream([words[i] for i in ids[-ahead:].tolist()])
                if not again:
                    yield rows(language, [b""], np.array([np.count_nonzero(ids[:len(ids) - ahead])]))
                for phrases, counts in count_phrases(ids, words, longest, language.encode(), ahead=ahead, **shared.value):
                    for start in range(0, len(phrases), ROWS_OUT):
                        yield rows(language, phrases[start:start + ROWS_OUT], counts[start:start + ROWS_OUT])

        for language, text in (
                row for batch in batches for start in range(0, batch.num_rows, ROWS_AT_A_TIME)
                for row in zip(*(column.to_pylist() for column in batch.slice(start, ROWS_AT_A_TIME).columns))):
            for piece in _slices(text):
                if language not in streams:
                    streams[language] = _Stream()
                streams[language].append(piece.translate(_TO_ENDS).replace(_END, b" \xff ").split())
                if sum(s.size for s in streams.values()) >= BATCH_WORDS:
                    yield from emptied(language)
            streams[language].append([_END])
        yield from emptied()

    def rows(language: str, phrases: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(phrases, pa.binary()).cast(pa.string()), pa.array([language] * len(phrases), pa.string()),
             pa.array(counts.astype(np.int64))], ["phrase", "lang", "n"])

    return (docs.select("lang", "text").mapInArrow(run, "phrase string, lang string, n bigint")
            .groupBy("phrase", "lang").agg(F.sum("n").alias("n")))


def _bit_map(phrases: DataFrame) -> np.ndarray:
    """The phrases as set bits; what reaches the driver has a fixed size."""
    hashes = F.transform(F.split("phrase", " "), lambda word: F.xxhash64(F.concat(word, F.lit("\n"), "lang")))
    turned = F.reduce(F.slice(hashes, 2, F.size(hashes)), hashes[0], lambda phrase, word: F.shiftleft(phrase, 7).bitwiseOR(
        F.shiftrightunsigned(phrase, 57)).bitwiseXOR(word))
    at = turned.bitwiseAND(F.lit(KNOWN_BITS - 1))
    per_row = 8 * 4096  # bits in one result of bitmap_construct_agg
    rows = (phrases.where("phrase <> ''").select(at.alias("at")).groupBy(F.floor(F.col("at") / per_row).alias("part"))
            .agg(F.bitmap_construct_agg(F.col("at") % per_row).alias("bits")).toArrow())
    bits = np.zeros((KNOWN_BITS // per_row, 4096), np.uint8)
    for part, found in zip(rows["part"].to_pylist(), rows["bits"].to_pylist()):
        bits[part] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100, key: str = "doc_id", text: str = "text",
                     lang: str = "lang", sample_chars: int = SAMPLE_CHARS) -> DataFrame:
    """(phrase, lang, n) of every phrase of up to ``longest`` words that stands ``least`` times or more in
    a language's texts, and the row '' with the number of all its words."""
    spark = docs.sparkSession
    texts = docs.where(F.length(text) > 0).select(
        F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"),
        F.xxhash64(key).alias("_at"))
    parts = 8 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // sample_chars
    sample = texts.where(F.pmod("_at", F.lit(parts)) == 0)
    lowered = max(2, least // (2 * parts))
    maps = {"known": _bit_map(_phrase_counts(sample, longest, {}).where(F.col("n") >= lowered))}
    often = (F.col("n") >= least) | (F.col("phrase") == "")
    found = stored(_phrase_counts(texts, longest, maps).where(often), "phrases")
    known = maps["known"]
    more = known | _bit_map(found)
    if np.array_equal(more, known):
        return found
    around = _phrase_counts(texts, longest, {"known": more, "new": more & ~known}).where(often)
    return stored(found.unionByName(around).dropDuplicates(["phrase", "lang"]), "phrases")  # counts of both passes agree


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, key: str = "doc_id",
                 text: str = "text", lang: str = "lang", sample_chars: int = SAMPLE_CHARS) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language whose words belong together.

    Texts are lower-cased in A-Z and cut at ``.,;:!?`` and line breaks; words end at spaces and tabs.  A
    phrase of 2 to ``longest`` words that occurs a >= ``least`` times is cut in two where the parts, which
    occur l and r times among all n words, explain it best; its score is 1000 * a * n / (l * r), rounded
    down.  A phrase that never occurs outside a longer one is left out.  Null languages count as 'und', null
    and empty texts have no words, repeated rows count each time, and an empty table gives no rows."""
    found = frequent_phrases(docs, longest, least, key, text, lang, sample_chars)
    words = F.split("phrase", " ")
    long = found.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    def part(start: Column | int, size: Column) -> Column:
        return F.concat_ws(" ", F.slice("words", start, size))

    cuts = (long.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("left"),
                    part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("right")))
    counts = found.select("lang", "phrase", "n")
    total = found.where("phrase = ''").groupBy("lang").agg(F.max("n").alias("n"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(total, "lang"))
    # the counts have at most 16 digits each, so both products fit 38
    exact = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))) "
                   "div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    best = (scored.groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct(exact.alias("score"), "cut", "l", "r")).alias("best")))
    # what is inside a longer phrase of the same count is also inside one that is a single word longer
    size = F.size("words") - 1
    inside = (long.where(size > 1).withColumn("phrase", F.explode(F.array(part(1, size), part(2, size))))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = (best.join(inside, ["lang", "phrase"], "left").where(F.coalesce("longer", F.lit(0)) < F.col("a"))
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (free.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among phrases that occur 100 times or more."""
    return collocations(read_table(spark, folder, "documents"))
