"""Line counting and splitting over raw file bytes, as built-in expressions.

Bytes are viewed through ISO-8859-1, which maps every byte to one character,
so counting works on any encoding (invalid UTF-8 included) and character
offsets equal byte offsets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line end as a text-mode reader sees it: CR+LF, a lone CR or LF.
LINE_END = r"\r\n|\r|\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latin1(content) -> Column:
    """Lossless byte-per-character view of a binary column."""
    return F.decode(_col(content), "ISO-8859-1")


def _unterminated_tail(text: Column) -> Column:
    return (F.length(text) > 0) & ~text.endswith("\n") & ~text.endswith("\r")


def text_line_count(content) -> Column:
    """Lines as a text-mode reader counts them.

    Each LF, CR+LF pair or lone CR ends a line, and bytes after the last line
    end form one more line; empty content has no lines.
    """
    text = latin1(content)
    return (F.regexp_count(text, F.lit(LINE_END)) + F.when(_unterminated_tail(text), 1).otherwise(0)).cast("long")


def lf_segment_count(content) -> Column:
    """Number of LF bytes plus one: empty content gives 1 and CR is an ordinary byte."""
    return (F.regexp_count(latin1(content), F.lit("\n")) + 1).cast("long")


def split_lines(content) -> Column:
    """Array of the lines of a file, each as UTF-8 text, line ends removed.

    Cut as :func:`text_line_count` counts; bytes that are not valid UTF-8 become
    U+FFFD.  An empty file gives an empty array.
    """
    text = latin1(content)
    pieces = F.split(text, LINE_END, -1)
    # A final line end leaves one empty piece behind; it is not a line.
    kept = F.when(F.length(text) == 0, F.array().cast("array<string>")).when(
        _unterminated_tail(text), pieces
    ).otherwise(F.slice(pieces, 1, F.size(pieces) - 1))
    return F.transform(kept, lambda line: F.make_valid_utf8(F.encode(line, "ISO-8859-1").cast("string")))
