"""Binary PPM / PGM image headers read with built-in expressions.

A header is the magic ``P6`` (colour, 3 bytes per pixel) or ``P5`` (grey, 1
byte per pixel), then whitespace-separated decimal width, height and maximum
value, then one whitespace byte before the pixels.  Bytes are viewed through
ISO-8859-1 so character offsets equal byte offsets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.lines import latin1

# Magic, width, height and maximum value, each number preceded by whitespace.
SIZE_PATTERN = r"^P([56])\s+([0-9]+)\s+([0-9]+)\s+([0-9]+)"
# The full header: the same followed by exactly one whitespace byte.
HEADER_PATTERN = SIZE_PATTERN + r"\s"

IMAGE_EXTENSIONS = (".ppm", ".pgm")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def image_size(content) -> tuple[Column, Column]:
    """(width, height) from the header; both NULL when there is no such header."""
    text = latin1(content)
    width = F.regexp_extract(text, SIZE_PATTERN, 2).try_cast("int")
    height = F.regexp_extract(text, SIZE_PATTERN, 3).try_cast("int")
    has = text.rlike(SIZE_PATTERN)
    return F.when(has, width), F.when(has, height)


def is_readable(content) -> Column:
    """Whether the content is a complete 8-bit binary PPM or PGM image.

    The maximum value is at most 255 and at least width x height x channels
    pixel bytes follow the header.  False for NULL or any other content.
    """
    text = latin1(content)
    channels = F.when(F.regexp_extract(text, HEADER_PATTERN, 1) == "6", 3).otherwise(1)
    width = F.regexp_extract(text, HEADER_PATTERN, 2).try_cast("long")
    height = F.regexp_extract(text, HEADER_PATTERN, 3).try_cast("long")
    max_value = F.regexp_extract(text, HEADER_PATTERN, 4).try_cast("long")
    header_len = F.length(F.regexp_extract(text, HEADER_PATTERN, 0))
    needed = F.try_multiply(F.try_multiply(width, height), channels.cast("long"))
    readable = (
        text.rlike(HEADER_PATTERN)
        & (max_value <= 255)
        & (F.length(_col(content)) - header_len >= needed)
    )
    return F.coalesce(readable, F.lit(False))


def has_image_extension(path) -> Column:
    """Base name ends in .ppm or .pgm in any case and does not start with ``_``."""
    name = F.substring_index(_col(path), "/", -1)
    lower = F.lower(name)
    return (lower.endswith(IMAGE_EXTENSIONS[0]) | lower.endswith(IMAGE_EXTENSIONS[1])) & ~name.startswith("_")
