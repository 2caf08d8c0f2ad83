"""Secrets in text: known patterns, and strings that compression finds new where a secret is expected.

Beside the fixed patterns, a string that follows a word such as "key" or "password" is a candidate, and
so are the lines of a key block under its header.  A zstandard compressor is primed with common
identifiers and the text around the candidate; words and names compress well against these, random keys
don't, so the bytes that a candidate adds, compared with those of a random string, tell them apart.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.llm.common import ROWS_AT_A_TIME, map_texts
from stocktally.sources.tables import read_table

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

_ANNOUNCES = r"(?:key|secret|token|passw|pwd|credential|private|bearer|signature|auth)"
_WORD = re.compile(_ANNOUNCES, re.ASCII | re.IGNORECASE)
# Strings that may be secrets if such a word stands up to REACH characters before them on their line; long parts
# joined by dots, as in signed tokens, are one string.
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+(?:\.[A-Za-z0-9+/_=-]{16,}+)*+")
REACH = 60
# A line break, real or written as \n, with the indentation, quotes and marks around it.
_BREAK = r"""(?:[\x20\t"',;>|#*]*+(?:\\[rn]|[\r\n])(?:[\x20\t"',;>|#*\r\n]|\\[rn])*+)"""
# Such a word near the end of its line, header lines as in "Proc-Type: 4,ENCRYPTED", then lines of one string each.
_BLOCK = re.compile(rf"""(?<!public\x20){_ANNOUNCES}[^\n]{{0,40}}?{_BREAK}(?:[A-Z][A-Za-z-]*:\x20[^\n\\]*+{_BREAK}){{0,8}}+"""
                    rf"""([A-Za-z0-9+/_=-]++(?:{_BREAK}[A-Za-z0-9+/_=-]++(?={_BREAK}|[\x20\t"',;]*+\Z))*+)"""
                    rf"""(?={_BREAK}|[\x20\t"',;]*+\Z)""", re.ASCII | re.IGNORECASE)
_BETWEEN = re.compile(_BREAK)
NEIGHBOURHOOD = 2000  # characters of text on each side that prime the compressor
# From these shares of what a random string would add, a candidate counts as new.  Long words add
# nearly as much as random letters, so strings without digits need more.
LEAST_NOVELTY = 0.8
LEAST_NOVELTY_OF_LETTERS = 0.9
_ALPHABETS = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "+/", "-_", "=")

# Words that identifiers in code and configuration are made of.
IDENTIFIER_WORDS = (
    "access account address admin algorithm amount api application argument array async auth authorization bearer "
    "boolean buffer bucket byte cache callback certificate client cluster column command comment config connection "
    "console const constructor content context controller cookie count create credential database date debug default "
    "delete description destination development directory document domain element email enable encoding endpoint "
    "environment error event example exception expires export extends false field file filter format function "
    "generate global handler hash header hidden host identifier image import index initialize input instance integer "
    "interface internal iterator json key language length level library license link list local location logger "
    "manager message metadata method model module name namespace network null number object offset option order "
    "output package parameter parent password path pattern payload permission placeholder platform policy port "
    "position prefix private process production profile project property protected provider public query queue "
    "reference region register release remote repository request required resource response result return role "
    "schema scope script secret section select sequence server service session settings signature source static "
    "status storage string submit suffix system table target template text thread timeout timestamp title token "
    "transaction true type undefined update upload user username validate value variable version virtual window")


def random_like(candidate: str, count: int) -> list[str]:
    """``count`` random strings of the candidate's length and alphabet, always the same ones."""
    alphabet = "".join(part for part in _ALPHABETS if not set(part).isdisjoint(candidate))
    chance = random.Random(len(candidate))
    return ["".join(chance.choices(alphabet, k=len(candidate))) for _ in range(count)]


def novelty(candidate: str, around: str) -> float:
    """Bytes that the candidate adds to its surroundings and the identifier words, as a share of what
    random strings of the same length and alphabet add."""
    primer = zstandard.ZstdCompressionDict(around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=12, dict_data=primer if around else None, write_content_size=False)
    known = len(packer.compress(IDENTIFIER_WORDS.encode()))

    def added(string: str) -> int:
        return len(packer.compress(f"{IDENTIFIER_WORDS} {string}".encode())) - known

    others = random_like(candidate, 4 if len(candidate) < 200 else 1)  # short ones differ more by chance
    return added(candidate) * len(others) / max(1, sum(map(added, others)))


def is_new(candidate: str, around: str) -> bool:
    """Whether a string with letters is about as new to its surroundings as a random one."""
    if not any(c.isalpha() for c in candidate):
        return False
    least = LEAST_NOVELTY if any(c.isdigit() for c in candidate) else LEAST_NOVELTY_OF_LETTERS
    return novelty(candidate, around) >= least


def surroundings(text: str, start: int, end: int) -> str:
    """The text on both sides of a span, with other copies of the span blanked out.

    A secret that stands twice would otherwise seem known from its own copy."""
    span, far = text[start:end], NEIGHBOURHOOD + end - start  # far enough to hold copies that cross the border whole
    before = text[max(0, start - far):start].replace(span, "\n" * len(span))
    after = text[end:end + far].replace(span, "\n" * len(span))
    return before[-NEIGHBOURHOOD:] + after[:NEIGHBOURHOOD]


def announced(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of every string in reach of a word that announces a secret, in one pass over both."""
    words = (m.end() for m in _WORD.finditer(text))
    last, following = -1, next(words, None)
    if following is None:
        return
    for m in _STRING.finditer(text):
        while following is not None and following <= m.start():
            last, following = following, next(words, None)
        if last >= 0 and m.start() - last <= REACH and "\n" not in text[last:m.start()]:
            yield m.span()


def _is_free(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether no span of ``taken``, which are sorted and apart, overlaps this one."""
    at = bisect_left(taken, (end,))
    return at == 0 or taken[at - 1][1] <= start


def _apart(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The stretches that the spans cover, sorted."""
    merged: list[tuple[int, int]] = []
    for start, _, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, sorted; offsets are characters, ends exclusive."""
    if not text:
        return []
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    taken, blocks = _apart(spans), []
    for m in _BLOCK.finditer(text):
        start, end = m.span(1)
        string = _BETWEEN.sub("", m[1])
        at = bisect_left(taken, (start + 1,))
        if len(string) >= 16 and (at == 0 or taken[at - 1][1] < end):  # not inside a known one
            if is_new(string, surroundings(text, start, end)):
                blocks.append((start, 3, end))
    spans += blocks
    taken = _apart(spans)
    spans += [(start, 3, end) for start, end in announced(text)
              if _is_free(taken, start, end) and is_new(text[start:end], surroundings(text, start, end))]
    return sorted(spans)


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans string): the secrets of every text as ``kind:start:end``, comma-joined by start.

    Texts without secrets, empty texts and nulls have an empty string; repeated rows stay repeated."""
    def build():
        return lambda texts: [[",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in find_secrets(t))
                               for t in texts]]

    return map_texts(docs, key, text, {"spans": "string"}, build)


def mask_secrets(text: str | None, mask: str = "[SECRET]") -> str | None:
    """The text with every secret replaced by ``mask``; overlapping secrets become one mask."""
    kept, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, end)
    return text if not kept else "".join([*kept, text[at:]])


def without_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with every secret in ``text`` masked; nulls stay null."""
    place = docs.columns.index(text)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(at, ROWS_AT_A_TIME)
                clean = pa.array([mask_secrets(t) for t in part.column(place).to_pylist()], pa.string())
                yield part.set_column(place, text, clean)

    return docs.mapInArrow(run, docs.schema)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts of the pattern kinds, their digest, and all spans."""
    every = F.filter(F.split("spans", ","), lambda s: s != "")
    known = F.filter(every, lambda s: ~s.startswith("novel:"))

    def count(kind: str):
        return F.size(F.filter(every, lambda s: s.startswith(f"{kind}:"))).cast("bigint").alias(f"n_{kind}")

    return secret_spans(read_table(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(F.concat_ws(",", known), 256).alias("base_sha256"), "spans")
