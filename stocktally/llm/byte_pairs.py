"""Byte-level BPE encoding and decoding of whole texts in linear time.

A token sequence is the BPE encoding of a string exactly when every two neighbouring tokens are
what BPE makes of their joined bytes.  So instead of merging pairs step by step, the encoder takes
the longest token at each position (found by an Aho-Corasick automaton over bytes mapped to
Latin-1), checks it against its left neighbour, and backs up to a shorter token where the two
don't fit.  Each check is remembered, and so is each word.
"""

from __future__ import annotations

import base64
import os
import re
import string
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.llm.common import ROWS_AT_A_TIME, map_texts
from stocktally.sources.tables import read_table

# The split pattern that the rank files are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Words remembered per Python worker: two generations of this many, of which the older one is dropped.
REMEMBERED_WORDS = 150_000

# The split pattern always starts a new piece at a space that a non-space follows.
_CUT = re.compile(r" (?=\S)")


class _Remembered(dict):
    """Results of ``compute`` by argument; what hasn't been asked for in a long while is forgotten."""

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, word):
        found = self.older.get(word)
        if found is None:
            found = self.compute(word)
        if len(word) < 100:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


class BytePairEncoder:
    """Encodes and decodes text by the ranks of a ``.tiktoken`` file (base64 token, rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.lengths = {rank: len(token) for rank, token in self.tokens.items()}
        self.next_tokens: dict[int, int] = {}
        self.prefixes: dict[int, int | None] = {}
        self.short_pieces = _Remembered(lambda piece: array("i", self.encode_piece(piece)).tobytes())
        self.words = _Remembered(self._encode_word)

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        return np.frombuffer(self.encode_packed(text), np.int32)

    def encode_packed(self, text: str) -> bytes:
        """The token ids of a text as the bytes of 32-bit numbers, which join faster than numbers do."""
        first, *rest = _CUT.split(text)
        return self._encode_span(first) + b"".join(map(self.words.__getitem__, rest))

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def _encode_span(self, span: str) -> bytes:
        return b"".join(map(self.short_pieces.__getitem__, self.pieces.findall(span)))

    def _encode_word(self, word: str) -> bytes:
        """The tokens of a word that a space precedes."""
        letters = word.rstrip(string.punctuation)
        if not letters.isalpha():
            return self._encode_span(" " + word)
        marks = word[len(letters):]  # without letters after them, they are one match of the pattern
        found = self.short_pieces[" " + letters]
        return found + self.short_pieces[marks] if marks else found

    def encode_piece(self, text: str) -> list[int]:
        """The tokens of one match of the split pattern."""
        piece = text.encode()
        if piece in self.ranks:
            return [self.ranks[piece]]
        size, lengths, next_tokens, shown = len(piece), self.lengths, self.next_tokens, piece.decode("latin-1")
        longest_from = self.automaton.iter_long  # every byte is a token, so the first match starts at once
        path: list[int] = []
        position, last, dead_ends = 0, -1, set()
        longest = next(longest_from(shown))[1]
        while True:
            token = next_tokens.get(last << 32 | longest)
            if token is None:
                token = self._next_token(last, longest)
            if token < 0:  # the one valid encoding up to here can't go on
                dead_ends.add(position)
                longest = path.pop()
                position -= lengths[longest]
                last = path[-1] if path else -1
            else:
                end = position + lengths[token]
                if end not in dead_ends:
                    path.append(token)
                    if end == size:
                        return path
                    position, last, longest = end, token, next(longest_from(shown, end))[1]
                    continue
                longest = token
            while (longest := self._shorter(longest)) is None:
                dead_ends.add(position)
                longest = path.pop()
                position -= lengths[longest]
                last = path[-1] if path else -1

    def _next_token(self, left: int, longest: int) -> int:
        """The longest token that ``longest`` starts with and that BPE leaves whole after ``left``, or -1.

        ``left`` is -1 at the start of a piece."""
        token: int | None = longest
        while token is not None:
            tokens = [token] if left < 0 else [left, token]
            if self._merge(self.decode(tokens)) == tokens:
                break
            token = self._shorter(token)
        found = self.next_tokens[left << 32 | longest] = -1 if token is None else token
        return found

    def _shorter(self, token: int) -> int | None:
        """The longest token that the given one starts with, other than itself."""
        if token not in self.prefixes:
            text = self.tokens[token]
            self.prefixes[token] = next(
                (self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), None)
        return self.prefixes[token]

    def _merge(self, text: bytes) -> list[int]:
        """BPE by its definition: join the neighbours of lowest rank, leftmost first, until none join."""
        ranks, none = self.ranks, len(self.ranks) + 1
        parts = [text[i:i + 1] for i in range(len(text))]
        joined = [ranks.get(text[i:i + 2], none) for i in range(len(text) - 1)]
        while joined and (rank := min(joined)) < none:
            at = joined.index(rank)
            parts[at:at + 2] = [self.tokens[rank]]
            del joined[at]
            if at:
                joined[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
            if at < len(joined):
                joined[at] = ranks.get(parts[at] + parts[at + 1], none)
        return [ranks[p] for p in parts]


@lru_cache(maxsize=2)
def encoder_for(rank_file: bytes) -> BytePairEncoder:
    """One encoder per Python worker and vocabulary, with what it has remembered."""
    return BytePairEncoder(rank_file)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> bytes:
    """A rank file from ``folder`` (default: the folder named by TOKENIZER_DIR), read on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(df: DataFrame, rank_file: bytes, key: str = "doc_id", text: str = "text",
                 carry: str | None = None) -> DataFrame:
    """(key, token_ids array<int>) for every row; a null or empty text has no tokens.

    An int column named in ``carry`` is kept between them.  Repeated rows give repeated rows.  The rank file has a fixed size and travels as a broadcast."""
    shared = df.sparkSession.sparkContext.broadcast(rank_file)

    def build():
        encode = encoder_for(shared.value).encode_packed

        def work(texts):
            packed = [encode(t) if t else b"" for t in texts]
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            return [pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))]

        return work

    return map_texts(df, key, text, {"token_ids": "array<int>"}, build, carry)


def decode_tokens(df: DataFrame, rank_file: bytes, key: str = "doc_id", tokens: str = "token_ids") -> DataFrame:
    """(key, token_ids, decoded binary): the bytes that the ids stand for; null ids give no bytes."""
    shared = df.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches):
        encoder = encoder_for(shared.value)
        tokens = np.empty(max(encoder.tokens) + 1, object)
        tokens[list(encoder.tokens)] = list(encoder.tokens.values())
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                stops = np.cumsum(part.column(1).value_lengths().fill_null(0).to_numpy())
                pieces = tokens[part.column(1).flatten().to_numpy()].tolist()
                texts = [b"".join(pieces[a:b]) for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 ["_key", "_ids", "decoded"])

    narrow = df.select(F.col(key).cast("bigint").alias("_key"), F.col(tokens).alias("_ids"))
    return (narrow.mapInArrow(run, "_key bigint, _ids array<int>, decoded binary")
            .withColumnsRenamed({"_key": key, "_ids": tokens}))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    ranks = read_vocabulary()
    decoded = decode_tokens(encode_texts(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
