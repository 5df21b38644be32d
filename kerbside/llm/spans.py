"""Regular-expression spans with positions, as column expressions.

Positions count code points; an end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SPAN = "array<struct<start:int,end:int,kind:string,value:string,before:string>>"
CONTEXT = 64
#: Spans that are worked through together; cost grows with this number and with that of the groups.
GROUP = 128


def _groups(items: Column) -> Column:
    """First places, from 1, of the groups an array is worked through in; none if it is empty."""
    return F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(GROUP))).otherwise(F.array().cast("array<int>"))


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches of a Java pattern, in text order.

    The pieces between matches give each match its position.  ``before`` is
    the end of the text in front of the match, other matches included.  Texts
    without a match are scanned once.  Matches are placed in groups, each from
    its own start, so that a text with many of them costs little more for each.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("value"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        before = F.right(F.concat(state["before"], pair["gap"]), F.lit(CONTEXT))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        pair["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.right(F.concat(before, pair["value"]), F.lit(CONTEXT)).alias("before"),
                        F.concat(state["spans"], F.array(span)).alias("spans"))

    def place(all_pairs: Column, first: Column) -> Column:
        # No match is empty, so as many matches as the context has characters fill it.
        last = F.slice(all_pairs, F.greatest(first - CONTEXT, F.lit(1)), F.least(first - 1, F.lit(CONTEXT)))
        context = F.right(F.array_join(F.transform(last, lambda p: F.concat(p["gap"], p["value"])), ""), F.lit(CONTEXT))
        start = F.struct(F.lit(0).alias("at"), context.alias("before"), F.array().cast(SPAN).alias("spans"))
        return F.aggregate(F.slice(all_pairs, first, F.lit(GROUP)), start, add)

    def join(groups: Column) -> Column:
        ends = F.aggregate(groups, F.array(F.lit(0)), lambda ends, g: F.concat(ends, F.array(F.element_at(ends, -1) + g["at"])))
        return F.transform(F.array(ends), lambda known: F.flatten(F.transform(groups, lambda g, i: F.transform(g["spans"], lambda s: F.struct(
            (s["start"] + known[i]).alias("start"), (s["end"] + known[i]).alias("end"), s["kind"].alias("kind"),
            s["value"].alias("value"), s["before"].alias("before"))))))[0]

    placed = F.transform(F.array(pairs), lambda p: F.transform(_groups(p), lambda first: place(p, first)))
    return F.when(text.rlike(pattern), F.transform(placed, join)[0]).otherwise(F.array().cast(SPAN))


def apart(spans: Column, known: Column) -> Column:
    """The spans that overlap none of the known ones; each looks only into the groups of known spans that reach it."""
    def group(ordered: Column, first: Column) -> Column:
        own = F.slice(ordered, first, F.lit(GROUP))
        return F.struct(own[0]["start"].alias("start"), F.array_max(F.transform(own, lambda k: k["end"])).alias("end"), own.alias("spans"))

    def free(groups: Column) -> Column:
        meets = lambda s, k: (k["start"] < s["end"]) & (k["end"] > s["start"])
        return F.filter(spans, lambda s: ~F.exists(groups, lambda g: meets(s, g) & F.exists(g["spans"], lambda k: meets(s, k))))

    places = F.transform(known, lambda k: F.struct(k["start"].alias("start"), k["end"].alias("end")))
    grouped = F.transform(F.array(F.sort_array(places)), lambda k: F.transform(_groups(k), lambda first: group(k, first)))
    return F.transform(grouped, free)[0]


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column, kinds: tuple[str, ...], kind_first: bool = False) -> Column:
    """``kind:start:end`` of each span, comma-joined, by start and then kind or the other way round."""
    place = F.array(*[F.lit(k) for k in kinds])

    def key(s: Column) -> Column:
        rank = F.array_position(place, s["kind"]).cast("int").alias("rank")
        first = [rank, s["start"].alias("start")] if kind_first else [s["start"].alias("start"), rank]
        return F.struct(*first, s["end"].alias("end"), s["kind"].alias("kind"))

    ordered = F.array_sort(F.transform(spans, key))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
