"""Splitting texts into words as bytes, in slices that bound the memory a very long text needs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Words are split off in slices of about so many bytes.
SLICE_BYTES = 1 << 20
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
WHITE = b" \t\n\v\f\r"


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of every text; null counts as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.binary()))


def word_slices(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text``, whose white space is spaces only, in order."""
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end
