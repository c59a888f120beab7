"""Positions of regular-expression matches as column expressions.

A span is ``struct<start, end, value>``: code points from the start of the text, the end
exclusive, and the text of one group of the pattern.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string>"
TAGGED = "struct<rank:int,start:int,end:int,kind:string,value:string>"


@dataclass(frozen=True)
class Kind:
    """A named pattern; ``valid`` accepts or drops a match by its ``group``.

    ``gate`` is a cheap pattern that every text with a match has.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    group: int = 0
    gate: str | None = None


def find_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, in order; none for a null text.

    The pieces between the matches and the matches themselves alternate, so their running
    length gives every position.
    """
    hits = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["gap"])
        end = start + F.char_length(x["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.when(x["hit"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))
        )

    empty = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))
    found = F.aggregate(hits, start, add, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(empty)


def find_kinds(text: Column, kinds: list[Kind]) -> Column:
    """Valid matches of every kind as one array of tagged spans, kind by kind."""
    parts = [_tagged(text, rank, kind) for rank, kind in enumerate(kinds)]
    return F.concat(*parts)


def _tagged(text: Column, rank: int, kind: Kind) -> Column:
    spans = find_spans(text, kind.pattern, kind.group)
    if kind.valid is not None:
        spans = F.filter(spans, lambda s: kind.valid(s["value"]))
    tagged = F.transform(spans, lambda s: tag(s, rank, kind.name))
    if kind.gate:
        return F.when(text.rlike(kind.gate), tagged).otherwise(F.array().cast(f"array<{TAGGED}>"))
    return tagged


def tag(span: Column, rank: int, kind: str) -> Column:
    return F.struct(
        F.lit(rank).alias("rank"), span["start"].alias("start"), span["end"].alias("end"),
        F.lit(kind).alias("kind"), span["value"].alias("value"),
    )


def by_start(spans: Column) -> Column:
    """Tagged spans by start, then kind."""
    moved = F.transform(
        spans, lambda s: F.struct(s["start"], s["rank"].alias("rank"), s["end"], s["kind"], s["value"])
    )
    return F.transform(
        F.sort_array(moved),
        lambda s: F.struct(s["rank"], s["start"], s["end"], s["kind"], s["value"]),
    )


def render(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined; an empty string for none."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def overlaps_any(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def replace_spans(text: Column, spans: Column, mask: Callable[[Column], Column]) -> Column:
    """``text`` with each span replaced by ``mask(kind)``; of overlapping spans the first masks all they cover."""

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(
            s["start"] >= state["at"],
            F.struct(s["end"].alias("at"), F.concat(state["parts"], F.array(gap, mask(s["kind"]))).alias("parts")),
        ).otherwise(F.struct(F.greatest(s["end"], state["at"]).alias("at"), state["parts"].alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(by_start(spans), start, step, rest)).otherwise(text)
