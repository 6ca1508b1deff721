"""Regular-expression matches with their places, in plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def find_spans(text: Column, pattern: str, kind: str, present: Column | None = None) -> Column:
    """All leftmost matches that don't overlap, as structs of kind, start, end and value.

    Places count code points; the end is exclusive. Texts for which
    ``present`` is false are not searched. The pieces between the matches
    give the places, since the engine reports only the matched strings.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    state = F.struct(F.lit(0).alias("at"), F.array().cast(NO_SPANS).alias("found"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(matches)), matches,
                       lambda b, m: F.struct(b.alias("before"), m.alias("value")))
    spans = F.aggregate(pairs, state, add, lambda s: s["found"])
    found = F.when(text.isNotNull() if present is None else present, spans)
    return F.coalesce(found, F.array().cast(NO_SPANS))


def ordered(spans: Column, kinds: list[str], by_start: bool) -> Column:
    """Spans sorted by kind (as listed) and start, or by start and kind."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).cast("int")
    key = lambda s: F.struct(s["start"].alias("a"), rank(s).alias("b"), s.alias("span")) if by_start \
        else F.struct(rank(s).alias("a"), s["start"].alias("b"), s.alias("span"))
    return F.transform(F.array_sort(F.transform(spans, key)), lambda k: k["span"])


def listed(spans: Column, *more: str) -> Column:
    """Spans as ``kind:start:end``, followed by the fields in ``more``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", *[s[f] for f in ("kind", "start", "end", *more)])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def masked(text: Column, spans: Column, mask: str) -> Column:
    """Replace the text under ``spans`` (in order of their start) by ``mask``, once where they overlap."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(s: Column, span: Column) -> Column:
        kept = F.substring(text, s["at"] + 1, span["start"] - s["at"])
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= s["at"], F.concat(s["parts"], F.array(kept, F.lit(mask))))
                        .otherwise(s["parts"]).alias("parts"))

    whole = F.aggregate(spans, state, add, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
