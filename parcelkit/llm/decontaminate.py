"""Find benchmark items inside documents, small edits included.

Both texts are lower-cased and their white space evened out.  By the q-gram lemma, an item of
``m`` characters that appears with at most ``k`` edits shares ``m + 1 - (k + 1) * q`` character
q-grams with the document along a narrow band of diagonals.  Shared q-grams are counted in
overlapping bands, and only bands that reach the bound are aligned.  Short items have shorter
q-grams, so that the bound never falls below one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.codepoints import STEP, encode, mix, slices
from parcelkit.llm.work import keep, read_table

GRAM = 10
SPACE = 32
LEAK = "doc_id long, item_id long, start long, end long, edits long"


@cache
def _folded() -> np.ndarray:
    """Lower-case form of each character of the basic plane, all white space as one character."""
    chars = [chr(c) for c in range(0x10000)]
    return np.array([SPACE if c.isspace() else ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in chars], np.uint32)


def normalise(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded code points without repeated spaces, their offsets, and each one's place in the input."""
    folded = np.where(codes < 0x10000, _folded()[np.minimum(codes, 0xFFFF)], codes)
    first = np.zeros(len(codes) + 1, bool)
    first[offsets] = True
    keep = folded != SPACE
    keep[1:] |= folded[:-1] != SPACE
    keep |= first[:-1]
    places = np.flatnonzero(keep)
    return folded[places], np.searchsorted(places, offsets), places


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` characters from each position on; shorter tails have none."""
    count = max(0, len(codes) - size + 1)
    part, total = codes.astype(np.uint64) + np.uint64(1), np.zeros(count, np.uint64)
    width, done = 1, 0
    while done < size and count:  # parts of 1, 2, 4, ... characters add up to ``size``
        power = np.uint64(pow(int(STEP), width, 1 << 64))
        if size & width:
            total = total * power + part[done : done + count]
            done += width
        part = part[:-width] * power + part[width:]
        width *= 2
    return mix(total)


def gram_sizes(sizes: np.ndarray, max_edits: float) -> np.ndarray:
    """The q-gram length for items of these sizes: the whole item where no edit is allowed."""
    edits = np.floor(sizes * max_edits).astype(np.int64)
    return np.where(edits == 0, sizes, np.minimum(GRAM, sizes // (edits + 1)))


def edit_distance(item: np.ndarray, text: np.ndarray, limit: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``item`` into a part of ``text``, and where that part ends.

    None above ``limit``.  ``text`` begins where the band begins, so a cell's column is its diagonal,
    and each row is one vector over the band.
    """
    width = len(text) - len(item) + 1
    if width < 1:
        return None
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, c in enumerate(item):
        best = row + (text[i : i + width] != c)
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        row = np.minimum.accumulate(best - steps) + steps
        if row.min() > limit:
            return None
    at = int(row.argmin())
    return int(row[at]), at + len(item)


class Items:
    """Benchmark items of one q-gram length with an index of their q-grams."""

    def __init__(self, ids: list[int], texts: list[str], max_edits: float, gram: int):
        self.gram = gram
        codes, offsets = encode(texts)
        codes, offsets, _ = normalise(codes, offsets)
        self.ids = ids
        self.codes = [codes[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        size = np.diff(offsets)
        self.size, self.edits = size, np.floor(size * max_edits).astype(np.int64)
        self.need = np.maximum(1, size + 1 - (self.edits + 1) * gram)
        self.band = int(self.edits.max(initial=0)) + 1
        grams = gram_hashes(codes, gram)
        item = np.repeat(np.arange(len(ids)), size)[: len(grams)]
        place = np.arange(len(grams)) - offsets[item]
        inside = place + gram <= size[item]
        order = np.argsort(grams[inside], kind="stable")
        self.grams, self.item, self.place = grams[inside][order], item[inside][order], place[inside][order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.grams >> np.uint64(42)] = True

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Index of the text, item, start, end and edits of the best match of each item in each text."""
        raw, raw_offsets = encode(texts)
        codes, offsets, places = normalise(raw, raw_offsets)
        grams = gram_hashes(codes, self.gram)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(42)])
        low = np.searchsorted(self.grams, grams[at], "left")
        count = np.searchsorted(self.grams, grams[at], "right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(at, count)
        doc = np.searchsorted(offsets, at, "right") - 1
        inside = at + self.gram <= offsets[doc + 1]
        at, doc, entry = at[inside], doc[inside], entry[inside]
        item = self.item[entry]
        if not self.edits.any():  # the q-gram is the whole item, so its first place will do
            for hit in np.unique(doc * len(self.ids) + item, return_index=True)[1]:
                d, start, end = int(doc[hit]), int(at[hit]), int(at[hit]) + self.gram
                yield d, self.ids[item[hit]], int(places[start] - raw_offsets[d]), int(places[end - 1] + 1 - raw_offsets[d]), 0
            return
        # Each diagonal lies in two bands, so any run of ``band`` diagonals lies whole in one of them.
        band = (at - self.place[entry] + len(codes)) // self.band
        span = 2 * len(codes) // self.band + 3
        keys, shared = np.unique(
            np.concatenate([(item * span + band), (item * span + band - 1)]) * len(texts) + np.concatenate([doc, doc]),
            return_counts=True,
        )
        key_item = keys // len(texts) // span
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for key, i in zip(keys[shared >= self.need[key_item]], key_item[shared >= self.need[key_item]], strict=True):
            d, b = int(key % len(texts)), int(key // len(texts) % span)
            slack = int(self.edits[i])
            first = max(int(offsets[d]), b * self.band - len(codes) - slack)
            last = min(int(offsets[d + 1]), (b + 2) * self.band - len(codes) + int(self.size[i]) + slack)
            # The text may be up to ``slack`` shorter than the item; blanks let the band reach past its end.
            part = np.concatenate([codes[first:last], np.zeros(slack, np.uint32)])
            found = edit_distance(self.codes[i], part, slack)
            if found and (found[0], first) < best.get((d, i), (slack + 1, 0, 0))[:2]:
                edits, end = found
                stop = min(first + end, last)
                best[d, i] = (edits, first, stop)
        for (d, i), (edits, first, stop) in best.items():
            start = max(first, stop - int(self.size[i]))
            yield d, self.ids[i], int(places[start] - raw_offsets[d]), int(places[stop - 1] + 1 - raw_offsets[d]), edits


def index_items(ids: list[int], texts: list[str], max_edits: float) -> list[Items]:
    """The items by q-gram length; those that allow no edit apart from the others."""
    sizes = np.diff(normalise(*encode(texts))[1])
    groups: dict[tuple[int, bool], list[int]] = {}
    for i, (gram, exact) in enumerate(zip(gram_sizes(sizes, max_edits).tolist(), (sizes * max_edits < 1).tolist(), strict=True)):
        groups.setdefault((gram, exact), []).append(i)
    return [Items([ids[i] for i in g], [texts[i] for i in g], max_edits, gram) for (gram, _), g in groups.items()]


def _blocks(benchmark: DataFrame, max_chars: int) -> Iterator[tuple[list[int], list[str]]]:
    """Benchmark items in blocks of bounded size, streamed to the driver one after the other."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where(F.col("text").rlike(r"(?U)\S")).distinct().toLocalIterator():
        if ids and size + len(row["text"]) > max_chars:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
    if ids:
        yield ids, texts


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.08, block_chars: int = 2_000_000) -> DataFrame:
    """One row for each document and benchmark item found in it: place in the text and number of edits.

    An item counts when the whole of it appears with at most ``max_edits`` edits a character.
    Items are searched in blocks of ``block_chars``, one pass over ``docs`` each, so a task never
    holds more than one block.  Null and empty texts hold nothing, and blank items are never found.  Items too short for an edit must
    appear as they are.
    """

    def searcher(ids: list[int], texts: list[str]):
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            groups = index_items(ids, texts, max_edits)
            for batch in batches:
                names, bodies = batch["doc_id"].tolist(), batch["text"].tolist()
                rows = []
                for part in slices(bodies, 1_000_000):
                    found = chain.from_iterable(items.search(bodies[part]) for items in groups)
                    rows += [(names[part.start + d], *rest) for d, *rest in found]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"])

        return search

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("text != ''")
    found = [rows.mapInPandas(searcher(*block), LEAK) for block in _blocks(benchmark, block_chars)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], LEAK)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.08, min_chars: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of ``min_chars`` or more.

    Shorter items, such as one-word answers, turn up in clean documents by chance.
    """
    telling = benchmark.where(F.char_length("text") >= min_chars)
    leaks = keep(find_leaks(docs, telling, max_edits).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
