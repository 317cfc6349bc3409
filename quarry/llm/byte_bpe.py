"""Byte-level BPE by tree reduction.

Encodings of neighbouring parts are joined like the elements of a monoid.  Between
a word and the space behind it, encodings are simply put together.  Longer unbroken
parts are halved until they are short, and the tokens of two halves are joined by
encoding a window over the cut again, which grows until the tokens outside it
provably stay: a token sequence is the encoding of its bytes exactly if every two
neighbours are the encoding of theirs.  Decoding joins bytes.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How texts are split before merging; no merge crosses a split.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A match depends on at most this many characters behind its end.
LOOKAHEAD = 2
LEAF_CHARS = 4096
LEAF_BYTES = 8
#: Texts are converted and handed over in slices of so many, which bounds the memory that results need.
SLICE_ROWS = 500
#: Strings whose tokens a task remembers: the latest so many, up to as many before them, and
#: short parts of words; and the longest such string.  All take about 130 MB.
REMEMBERED, REMEMBERED_PARTS, REMEMBERED_CHARS = 200_000, 150_000, 64
#: The characters that Unicode calls white space.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_split = regex.compile(SPLIT).findall
#: White space with the word behind it.  Every match of SPLIT ends where such a part ends, or before.
_parts = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+").findall


def split_text(text: str) -> list[str]:
    """The matches of ``SPLIT``; two halves of a long text are joined by splitting anew around the cut."""
    if len(text) <= LEAF_CHARS:
        return _split(text)
    half = len(text) // 2
    return _join_splits(split_text(text[:half]), split_text(text[half:]))


def _join_splits(left: list[str], right: list[str]) -> list[str]:
    tail = ""
    while left and len(tail) < LOOKAHEAD:  # what lies behind the cut could change these
        tail = left.pop() + tail
    width = 4
    while True:
        window = tail + "".join(right[:width])
        pieces = _split(window)
        if width >= len(right):
            return left + pieces
        starts = {len(tail) + n: i + 1 for i, n in enumerate(accumulate(map(len, right[:width])))} | {len(tail): 0}
        for i, end in enumerate(accumulate(map(len, pieces))):
            if end <= len(window) - LOOKAHEAD and end in starts:  # from here on, both splits agree
                return left + pieces[: i + 1] + right[starts[end] :]
        width *= 2


class Vocabulary:
    """Token ranks, and what a task remembers of encoding by them."""

    def __init__(self, rank_file: bytes):
        rows = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.short: dict[bytes, list[bytes]] = {}
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _merge(self, data: bytes) -> list[bytes]:
        """Join the neighbours of lowest rank, leftmost first, until none can be joined."""
        parts = [data[i : i + 1] for i in range(len(data))]
        rank, none = self.ranks.get, len(self.ranks) + 256
        pairs = [rank(data[i : i + 2], none) for i in range(len(data) - 1)]
        while pairs:
            lowest = min(pairs)
            if lowest == none:
                break
            i = pairs.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
        return parts

    def _short(self, data: bytes) -> list[bytes]:
        """The tokens of a short string, remembered: parts of words recur far more often than words."""
        parts = self.short.get(data)
        if parts is None:
            if len(self.short) >= REMEMBERED_PARTS:
                self.short.clear()
            parts = self.short[data] = self._merge(data)
        return parts

    def _fit(self, left: bytes, right: bytes) -> bool:
        return len(parts := self._short(left + right)) == 2 and parts[0] == left

    def _tree(self, data: bytes) -> list[bytes]:
        if len(data) <= LEAF_BYTES:
            return self._short(data)
        half = len(data) // 2
        left, right, width = self._tree(data[:half]), self._tree(data[half:]), 1
        while True:
            cut = b"".join(left[-width:] + right[:width])
            window = self._short(cut) if width == 1 else self._merge(cut)
            before, behind = left[:-width], right[width:]
            if (not before or self._fit(before[-1], window[0])) and (not behind or self._fit(window[-1], behind[0])):
                return before + window + behind
            width *= 2

    def _encode_match(self, match: str) -> bytes:
        data = match.encode()
        whole = self.ranks.get(data)
        return array("I", [whole] if whole is not None else map(self.ranks.__getitem__, self._tree(data))).tobytes()

    def _encode_part(self, part: str) -> bytes:
        known, before = self.known.get, self.before.get
        packed = before(part)
        if packed is None:
            packed = b"".join([known(m) or before(m) or self._encode_match(m) for m in split_text(part)])
        if len(part) <= REMEMBERED_CHARS:
            self.known[part] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if len(self.known) >= REMEMBERED:
            self.before, self.known = self.known, {}
        known, encode = self.known.get, self._encode_part
        return b"".join([known(part) or encode(part) for part in _parts(text)])

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", packed)))


def _converted(ranks: Broadcast, convert: Callable[[Vocabulary, list], pa.Array], kind: T.DataType, column: Column) -> Column:
    """Convert ``column`` batch by batch with a vocabulary that lives as long as the task."""

    @F.arrow_udf(kind)
    def converted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(ranks.value)
        for batch in batches:
            for begin in range(0, len(batch), SLICE_ROWS):
                yield convert(vocabulary, batch.slice(begin, SLICE_ROWS))

    return converted(column)


def _each(function: Callable, values: Iterable) -> pa.Array:
    return pa.array([None if value is None else function(value) for value in values], pa.binary())


def _encoded(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    return _each(vocabulary.encode, (text.as_py() for text in texts))


def _decoded(vocabulary: Vocabulary, tokens: pa.Array) -> pa.Array:
    return _each(vocabulary.decode, (ids.as_py() for ids in tokens))


def _both_ways(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    tokens = _encoded(vocabulary, texts)
    return pa.StructArray.from_arrays([tokens, _decoded(vocabulary, tokens)], ["tokens", "decoded"])


class ByteBPE:
    """Column functions that encode and decode by a rank file, which every executor gets once.

    All map null to null; an empty text has no tokens.
    """

    def __init__(self, spark: SparkSession, rank_path: str):
        with open(rank_path, "rb") as file:
            self._ranks = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of ``text`` as a binary of little-endian unsigned 32-bit integers."""
        return _converted(self._ranks, _encoded, T.BinaryType(), text)

    def decode(self, tokens: Column) -> Column:
        """The bytes that the token ids stand for."""
        return _converted(self._ranks, _decoded, T.BinaryType(), tokens)

    def encode_and_decode(self, text: Column) -> Column:
        """A struct of the ``tokens`` of ``text`` and the bytes ``decoded`` from them, encoding once."""
        kind = T.StructType().add("tokens", T.BinaryType()).add("decoded", T.BinaryType())
        return _converted(self._ranks, _both_ways, kind, text)


def token_count(tokens: Column) -> Column:
    return (F.octet_length(tokens) / 4).cast("long")
