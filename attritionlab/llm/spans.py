"""Character spans of regular-expression matches, by SQL functions alone.

The work of every function grows about in proportion to the text and its matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TAGGED = "array<struct<start:int,rank:int,end:int,kind:string>>"
_DOUBLINGS = [1 << i for i in range(31)]
_BLOCK = 1024


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array, all values up to it combined, by an associative ``combine``.

    Each pass combines a value with the one twice as far back as in the pass before, so n values
    take log2(n) passes.
    """
    def step(totals: Column, back: Column) -> Column:
        return F.transform(totals, lambda x, i: F.when(i >= back, combine(totals[i - back], x)).otherwise(x))

    return bound(values, lambda held: F.aggregate(
        F.filter(F.array(*map(F.lit, _DOUBLINGS)), lambda back: back < F.size(held)), held, step))


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost, non-overlapping matches of ``pattern`` as an array of (start, end, value).

    ``start`` and ``end`` count code points, the end exclusive. The gaps between matches come
    from splitting the text by the pattern, and the running length of gaps and matches gives
    the positions. A null text has no matches. The pattern must not match nothing.
    """
    def place(parts: Column) -> Column:
        lengths = F.transform(parts["found"], lambda value, i: F.length(parts["gaps"][i]) + F.length(value))
        return F.transform(
            F.arrays_zip(parts["found"].alias("value"), running(lengths, lambda a, b: a + b).alias("end")),
            lambda m: F.struct((m["end"] - F.length(m["value"])).alias("start"), m["end"].alias("end"),
                               m["value"].alias("value")))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), bound(
        F.struct(F.split(text, pattern, -1).alias("gaps"), found.alias("found")), place)).otherwise(none)


def replace_spans(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` for each of ``spans``, which are sorted by start. Overlapping spans
    are replaced once, from the first start to the last end."""
    def between(parts: Column) -> Column:
        """The text before each span that begins a new stretch, and after the last one."""
        reach = F.concat(F.array(F.lit(0)), running(F.transform(parts["spans"], lambda s: s["end"]), F.greatest))
        starts = F.concat(F.transform(parts["spans"], lambda s: s["start"]), F.array(F.length(text)))
        gaps = F.filter(F.arrays_zip(reach.alias("low"), starts.alias("high")), lambda g: g["high"] >= g["low"])
        return F.transform(gaps, lambda g: piece(parts["blocks"], g["low"], g["high"]))

    def piece(blocks: Column, low: Column, high: Column) -> Column:
        first = F.floor(low / _BLOCK).cast("int")
        held = F.slice(blocks, first + 1, F.floor(high / _BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(held, ""), low % _BLOCK + 1, high - low)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))
    return F.array_join(bound(F.struct(spans.alias("spans"), blocks.alias("blocks")), between), mark)


def tagged(spans: Column, kind: str, rank: int) -> Column:
    """Spans as (start, rank, end, kind), the order in which reports list them."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
        F.lit(kind).alias("kind")))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of tagged spans by start, then rank, joined by commas."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def any_of(conditions: Sequence[Column]) -> Column:
    """True if one of the conditions holds; false for none at all."""
    out = F.lit(False)
    for condition in conditions:
        out = out | condition
    return out
