"""A keyed table kept as a compacted base plus an append-only log of deltas.

Merging a batch writes only the batch: its rows go to a new delta folder
named by a monotone sequence number.  The current table is the newest
complete base together with every complete delta after it, reduced to one
row per key (the row largest by the table's order), so merging costs
O(batch) and reading costs one top-1-per-key pass.  Every ``compact_every``
deltas, the current table is written as a new base that records the last
sequence number it covers; older folders are simply no longer read.

Folders count only with a committed ``_SUCCESS``.  Writing a batch again (a
replay after a stop) adds rows that the keyed maximum collapses, or, if a
newer base already covers it, rows that are never read; so a batch is
neither lost nor applied twice, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from parcelkit.operators.relational import latest_per_key
from parcelkit.sources.snapshot import is_complete, list_dirs

_WIDTH = 15


def _seq_of(name: str) -> int:
    return int(name[1 : 1 + _WIDTH])


class KeyedLog:
    """A table keyed by ``keys`` below ``root``; per key the row largest by ``order`` is current."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        keys: Sequence[str],
        order: Sequence[Column],
        compact_every: int = 32,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.order = list(order)
        self.compact_every = compact_every

    def _folders(self, kind: str) -> list[tuple[int, str]]:
        """Sequence number and path of each folder, complete or not, in order."""
        folder = f"{self.root}/{kind}"
        return [(_seq_of(name), f"{folder}/{name}") for name in list_dirs(self.spark, folder) if name.startswith("s")]

    def _base(self) -> tuple[int, str | None]:
        """The newest complete base; older ones are not looked at."""
        bases = reversed(self._folders("base"))
        return next(((s, p) for s, p in bases if is_complete(self.spark, p)), (-1, None))

    def _live_deltas(self) -> list[tuple[int, str]]:
        covered, _ = self._base()
        return [(s, p) for s, p in self._folders("delta") if s > covered and is_complete(self.spark, p)]

    def next_seq(self) -> int:
        return max([self._base()[0], *[s for s, _ in self._live_deltas()]]) + 1

    def current(self) -> DataFrame:
        """The current rows: one per key."""
        _, base = self._base()
        paths = ([base] if base else []) + [p for _, p in self._live_deltas()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        return latest_per_key(rows, self.keys, self.order)

    def append(self, batch: DataFrame, seq: int | None = None) -> DataFrame:
        """Merge ``batch`` (columns of the schema) under sequence number ``seq`` (default: the next one); the rows as written."""
        seq = self.next_seq() if seq is None else seq
        path = f"{self.root}/delta/s{seq:0{_WIDTH}d}-{uuid.uuid4().hex[:8]}"
        batch.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(path)
        if len(self._live_deltas()) >= self.compact_every:
            self.compact()
        return self.spark.read.schema(self.schema).parquet(path)

    def compact(self) -> None:
        """Write the current rows as a new base covering every complete delta so far."""
        live = self._live_deltas()
        if not live:
            return
        covered = live[-1][0]
        path = f"{self.root}/base/s{covered:0{_WIDTH}d}-{uuid.uuid4().hex[:8]}"
        self.current().write.mode("errorifexists").parquet(path)
