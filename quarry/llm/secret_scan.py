"""Finding credentials in texts: known shapes, and strings too random to be words.

Long unbroken strings are candidates.  A window slides over each one while counts
per character are updated by the character that enters and the one that leaves,
which gives the window's Shannon entropy.  A string is reported when a window is
more random than ordinary strings of its character class, unless the allow list
names its shape.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known shapes by kind: pattern, group that is measured, characters it needs at least.
SHAPES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WINDOW = 20
#: Candidates: unbroken strings of at least a window.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
#: Bits per character that a window must reach, by character class (the first that fits).
#: Of random windows, 1 in 100 or fewer stay below those for digits and for letters.
CLASSES = ((r"^[0-9]+$", 2.4), (r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z]+$", 3.2), (r"^[A-Za-z0-9]+$", 3.7), (r".", 3.9))
#: Shapes that look random but are public: UUIDs.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",)
#: What strings of letters, alone or joined by dashes, underscores or slashes, also with dates, never
#: hold.  Strings without it are allowed if their letters look like words.
UNJOINED = r"[0-9]{9}|[A-Za-z][0-9]|[0-9][A-Za-z]|[^A-Za-z0-9/_=+-]|^[^A-Za-z0-9]*$"
#: Pairs of letters that are common in European languages.  They are most pairs in words, and about a fifth in random letters.
WORD_PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra "
    "ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie wh ee "
    "wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ld mp bl ab ty ei au ue qu"
).split()
WORD_PAIR_SHARE = 0.45
#: With fewer pairs of letters, their share says nothing.
LEAST_PAIRS = 10
#: Parts of these are no secrets.
SEQUENCES = ("abcdefghijklmnopqrstuvwxyz" * 3, "0123456789" * 3, "1234567890" * 3, "9876543210" * 3)


def matches(text: Column, pattern: str, group: int, least: int, kind: str) -> Column:
    """Spans of the leftmost matches of ``pattern`` whose ``group`` has ``least`` characters.

    Returns an array of ``start, kind, end, value`` in code points, end exclusive.
    Positions come from the lengths of the matches and of the text between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def block_step(state: Column, block: Column) -> Column:
        found = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("spans")), step)
        return F.struct(found["at"].alias("at"), F.concat(state["spans"], found["spans"]).alias("spans"))

    def in_blocks(pieces: Column) -> Column:
        # Every step copies the spans so far; blocks of the square root's size keep that short.
        size = F.greatest(F.ceil(F.sqrt(F.size(pieces))).cast("int"), F.lit(1))
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(pieces), F.lit(1)), size), lambda i: F.slice(pieces, i, size))
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), none.alias("spans")), block_step)["spans"]

    pieces = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("match"), values.alias("value"))
    spans = F.transform(F.array(pieces), in_blocks)[0]  # bound to a variable, so that it is computed once
    return F.transform(
        F.filter(spans, lambda s: F.length(s["value"]) >= least),
        lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")),
    )


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters of an ASCII string.

    Counts per character move with the window: one step adds the entering
    character and removes the leaving one.  Shorter strings give 0.
    """
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    start = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("peak"), F.lit(1).alias("at")
    )

    def step(state: Column, moved_by: Column) -> Column:
        counts, entering, leaving = state["counts"], moved_by["entering"], F.coalesce(moved_by["leaving"], F.lit(-1))
        moved = F.transform(counts, lambda n, i: n + (i == entering).cast("int") - (i == leaving).cast("int"))
        before, gone = F.get(counts, entering), F.get(counts, leaving)
        change = F.when(entering == leaving, 0.0).otherwise(
            _weight(before + 1) - _weight(before) + F.when(leaving >= 0, _weight(gone - 1) - _weight(gone)).otherwise(0.0)
        )
        weight = state["weight"] + change
        entropy = F.when(state["at"] >= window, math.log2(window) - weight / window).otherwise(0.0)
        peak = F.greatest(state["peak"], entropy)
        return F.struct(moved.alias("counts"), weight.alias("weight"), peak.alias("peak"), (state["at"] + 1).alias("at"))

    def peak(codes: Column) -> Column:
        # Each character beside the one that leaves the window as it enters.
        leaving = F.concat(F.array_repeat(F.lit(None).cast("int"), window), codes)
        moves = F.arrays_zip(codes.alias("entering"), F.slice(leaving, F.lit(1), F.size(codes)).alias("leaving"))
        return F.aggregate(moves, start, step)["peak"]

    return F.transform(F.array(codes), peak)[0]


def looks_like_words(value: Column) -> Column:
    """Whether enough neighbouring letters are pairs that words are made of."""
    pairs = F.regexp_count(value, F.lit("[A-Za-z](?=[A-Za-z])"))
    common = F.regexp_count(F.lower(value), F.lit(f"(?={'|'.join(WORD_PAIRS)})"))
    return (pairs < LEAST_PAIRS) | (common >= WORD_PAIR_SHARE * pairs)


def looks_random(value: Column) -> Column:
    """Whether a candidate is too random for its character class and not on the allow list."""
    bare = F.rtrim(value, F.lit("="))
    needed = F.coalesce(*[F.when(bare.rlike(pattern), bits) for pattern, bits in CLASSES])
    allowed = ~bare.rlike(UNJOINED) & looks_like_words(bare)
    for sequence in SEQUENCES:
        allowed = allowed | F.lit(sequence).contains(F.lower(bare))
    for shape in ALLOWED:
        allowed = allowed | bare.rlike(shape)
    return F.when(allowed, False).otherwise(peak_entropy(bare) >= needed)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to ``docs``: every found span of ``text``, by start.

    Each has ``start, kind, end, value``; positions count code points, the end is
    exclusive.  Kinds are those of ``SHAPES`` and ``entropy`` for random strings
    outside of known shapes.  Null and empty texts give an empty array.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:string,end:int,value:string>>")

    def spans(kind: str, pattern: str, group: int, least: int) -> Column:
        return F.when(text.rlike(pattern), matches(text, pattern, group, least, kind)).otherwise(none)

    docs = docs.withColumn("_known", F.concat(*[spans(kind, *shape) for kind, shape in SHAPES.items()]))
    docs = docs.withColumn("_random", spans("entropy", CANDIDATE, 0, WINDOW))
    added = F.filter(
        "_random",
        lambda s: ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])) & looks_random(s["value"]),
    )
    order = F.create_map(*[F.lit(x) for i, kind in enumerate((*SHAPES, "entropy")) for x in (kind, i)])
    ranked = F.transform(
        F.concat("_known", added), lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("order"), s.alias("span"))
    )
    return docs.withColumn("secrets", F.transform(F.array_sort(ranked), lambda r: r["span"])).drop("_known", "_random")
