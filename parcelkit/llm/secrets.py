"""Find credentials in texts with column expressions only.

Rules find the usual shapes: assignments to a password-like name, cloud access keys and
long hexadecimal runs.  A sliding window of Shannon entropy then adds strings that no rule
names but that look random for the characters they use.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.spans import (
    Kind, by_start, count_kind, find_kinds, find_spans, overlaps_any, render, tag,
)
from parcelkit.llm.work import read_table

RULES = [
    Kind(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda v: F.char_length(v) >= 8,
        group=2,
    ),
    Kind("access", "AKIA[A-Z0-9]+", lambda v: F.char_length(v) >= 16),
    Kind("hex", "[0-9a-f]{32,}"),
]


@dataclass(frozen=True)
class CharacterClass:
    """Strings made of ``alphabet`` count as random from ``min_bits`` a character, over one window."""

    name: str
    alphabet: str
    min_bits: float


# Narrow classes first: a string belongs to the first class that holds all its characters.
CLASSES = [
    CharacterClass("digits", "^[0-9]+$", 99.0),
    CharacterClass("hex", "^([0-9a-f]+|[0-9A-F]+)$", 3.0),
    CharacterClass("letters", "^[A-Za-z]+$", 4.1),
    CharacterClass("base64", "^[A-Za-z0-9+/_=-]+$", 3.9),
]

# Long strings that are public by nature: UUIDs, subresource hashes, placeholders, file paths and slugs.
ALLOWED = [
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme|xxxx|0123456789|abcdefgh",
    r"^/?([a-z0-9_]++[/-])++[a-z0-9_]*$",
]


def window_entropy(value: Column, width: int, block: int = 256) -> Column:
    """The largest Shannon entropy, in bits a character, of any ``width`` characters in a row.

    The string is cut into blocks that overlap by a window less one character, so that a step never
    looks far and the work grows with the length.  In a block the window slides by one character a
    step.  The sum of ``c * log2(c)`` over the window's character counts then changes by two terms:
    the leaving character's count falls by one and the entering one's rises by one.  Zero for strings
    shorter than the window.
    """
    weights = [c * log2(c) if c else 0.0 for c in range(width + 1)]
    rises = F.array(*[F.lit(after - before) for before, after in pairwise(weights)])

    def rise(kept: Column, char: Column) -> Column:
        """What one more ``char`` beside the characters of ``kept`` adds to the sum."""
        return F.get(rises, F.char_length(kept) - F.char_length(F.replace(kept, char, F.lit(""))))

    def char(part: Column, i: Column) -> Column:
        return F.substring(part, i, F.lit(1))

    def least_sum(part: Column) -> Column:
        first = F.aggregate(
            F.sequence(F.lit(1), F.lit(width)), F.lit(0.0),
            lambda total, i: total + rise(F.substring(part, F.lit(1), i - 1), char(part, i)),
        )

        def slide(state: Column, i: Column) -> Column:
            kept = F.substring(part, i, F.lit(width - 1))
            change = rise(kept, char(part, i + width - 1)) - rise(kept, char(part, i - 1))
            return F.struct((state["sum"] + change).alias("sum"), F.least(state["least"], state["sum"]).alias("least"))

        start = F.struct(first.alias("sum"), F.lit(float("inf")).alias("least"))
        last = F.char_length(part) - width + 1
        steps = F.when(last > 1, F.sequence(F.lit(2), last)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(steps, start, slide, lambda s: F.least(s["least"], s["sum"]))

    parts = F.regexp_extract_all(value, F.lit(f"(?s)(?=(.{{1,{block + width - 1}}})).{{1,{block}}}"), F.lit(1))
    whole = F.filter(parts, lambda part: F.char_length(part) >= width)
    least = F.array_min(F.transform(whole, least_sum))
    return F.coalesce(F.lit(log2(width)) - least / width, F.lit(0.0))


def random_strings(text: Column, width: int = 24) -> Column:
    """Spans of strings whose densest window is too random for their character class."""
    run = "[A-Za-z0-9+/_=-]{%d,}" % width

    def is_random(s: Column) -> Column:
        bits = F.lit(99.0)
        for c in reversed(CLASSES):
            bits = F.when(s["value"].rlike(c.alphabet), F.lit(c.min_bits)).otherwise(bits)
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed = allowed | s["value"].rlike(pattern)
        return F.when(allowed | (bits > 90), False).otherwise(window_entropy(s["value"], width) >= bits)

    return F.filter(find_spans(text, run), is_random)


def find_secrets(docs: DataFrame, text: str = "text", width: int = 24) -> DataFrame:
    """``docs`` with ``rule_secrets`` and ``secrets``, arrays of tagged spans by start.

    ``secrets`` holds every rule match and the random strings that touch none of them.  A null
    or empty text has none.  Columns of ``docs`` named like the two results are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rules = by_start(find_kinds(body, RULES))
    added = F.transform(random_strings(body, width), lambda s: tag(s, len(RULES), "entropy"))
    found = docs.withColumn("rule_secrets", rules)
    fresh = F.filter(added, lambda s: ~overlaps_any(s, F.col("rule_secrets")))
    return found.withColumn("secrets", by_start(F.concat(F.col("rule_secrets"), fresh)))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts by kind, all spans and a digest of the rule matches for every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs)
    return found.select(
        "doc_id",
        *[count_kind(F.col("rule_secrets"), k.name).alias(f"n_{k.name}") for k in RULES],
        F.sha2(render(F.col("rule_secrets")), 256).alias("base_sha256"),
        render(F.col("secrets")).alias("spans"),
    )
