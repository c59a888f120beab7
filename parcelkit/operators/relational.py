"""Joins, top-1-per-key and whole-table statistics beside rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup_enrich(df: DataFrame, lookups: Mapping[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Left-join each code lookup on its code column, adding its description.

    ``lookups`` maps a name to ``(lookup frame, code column, description column)``.
    Rows whose code is null or has no lookup row keep a null description.  The
    lookups are not hinted: Spark broadcasts a side only when its size
    statistics are under ``spark.sql.autoBroadcastJoinThreshold`` and
    shuffle-joins it otherwise, so a lookup that grows stays correct and safe.
    """
    out = df
    for _, (lookup, code, desc) in lookups.items():
        out = out.join(lookup.select(code, desc), on=code, how="left")
    return out


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Keep one row per key: the largest by ``order`` (first column most significant).

    ``order`` must make the winner unique (end it with a unique id).  The window
    is limited to one row per key, which Spark runs as a partial top-1 before
    the shuffle and a final one after it, so a hot key ships one row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ordering = [F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_struct_per_key(df: DataFrame, key: str, order: Sequence[str], payload: Iterable[str]) -> DataFrame:
    """Top 1 per key by aggregation: ``max(struct(order..., payload...))``.

    A map-side combined aggregate, suited to narrow rows (such as sales); the
    struct compares field by field, so ``order`` decides and ``payload`` rides along.
    """
    fields = list(order) + [c for c in payload if c not in order]
    best = df.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in fields])


def likely_in(df: DataFrame, keys: DataFrame, key: str, slots: int = 1 << 26) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``keys``, and a few others.

    Meant to thin out a wide table before a join shuffles it.  Each key marks one of ``slots`` bits, and
    64 of them are one row, so every task can hold them however many keys there are.  A row whose bit
    isn't marked has no match.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(slots))
    word, bit = F.floor(F.col("_slot") / 64).alias("_word"), F.expr("shiftleft(1L, cast(_slot % 64 as int))")
    marked = keys.select(slot.alias("_slot")).groupBy(word).agg(F.bit_or(bit).alias("_bits"))
    asked = df.withColumn("_slot", slot).select("*", word)
    found = asked.join(F.broadcast(marked), "_word").where(F.col("_bits").bitwiseAND(bit) != 0)
    return found.select(*df.columns)


def drop_by_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Every column but those whose name ends in ``suffix``."""
    return df.drop(*[c for c in df.columns if c.endswith(suffix)])
