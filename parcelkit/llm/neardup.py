"""Group near-duplicate documents with a chosen-path set similarity join.

Documents are sets of five-word shingles.  A tree starts with all documents in one node and
branches each node by the shingle that a random order puts first in each document (its minwise
token), so similar documents mostly take the same branch.  A node small enough is compared
exhaustively and goes no deeper.  Several independent trees bring the share of missed pairs close
to zero: a pair at the threshold misses one branch in seven.

Documents with equal sets are joined as one.  Within a node, sketches show which documents may be
similar to another, and only those are compared on their full sets.  A node hands on just enough
links to connect its similar documents.  The first sweep compares small parts of large nodes, which
joins most groups.  The second compares every pair that the first left apart; it cuts large nodes into
blocks and compares each block with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.codepoints import STEP, mix, prefix_hashes, slices
from parcelkit.llm.work import keep, read_table

WORDS = 5
SKETCH = 128
CHUNK = 1_000_000
# Parts of a node hold about this many shingles at most, or a single document.
HEAVY = 1_000_000
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True


@dataclass(frozen=True)
class Forest:
    """``trees`` trees of at most ``depth`` branchings; nodes of up to ``leaf`` documents branch no further.

    Larger nodes at full depth are compared in blocks of about ``block`` documents.
    """

    trees: int = 16
    depth: int = 4
    leaf: int = 64
    block: int = 256

    def __post_init__(self):
        if self.trees * self.depth > SKETCH:
            raise ValueError("more branchings than minwise tokens")


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a text of fewer than five words has one, none if it has no word.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """
    bodies = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    ends = np.cumsum([len(b) + 1 for b in bodies])
    codes = np.frombuffer(b" " + b" ".join(bodies) + b" ", np.uint8)
    space = SPACES[codes]
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    stop = np.flatnonzero(~space[:-1] & space[1:]) + 1
    prefix, inverse = prefix_hashes(codes)
    word = mix((prefix[stop] - prefix[start]) * inverse[start])
    bounds = np.concatenate([[0], np.searchsorted(start, ends, "left")]) if len(texts) else np.zeros(1, int)
    with np.errstate(over="ignore"):
        shingle = np.zeros(max(0, len(word) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            shingle = shingle * STEP + word[k : k + len(shingle)]
        shingle = mix(shingle)
        out = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= WORDS:
                out.append(np.unique(shingle[a : b - WORDS + 1]))
            else:
                short = np.uint64(b - a)
                for w in word[a:b]:
                    short = short * STEP + w
                out.append(mix(np.array([short]))[:1] if b > a else np.zeros(0, np.uint64))
    return out


_factors = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``SKETCH`` random orders."""
    least = np.full(SKETCH, ~np.uint64(0))
    for part in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[part : part + 4096] * _factors[:, None]).min(axis=1))
    return least


def sketch_documents(docs: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit fingerprint of the set, the path in each tree and a sketch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
            for part in slices(texts, CHUNK):
                rows = []
                for doc_id, s in zip(ids[part], shingle_sets(texts[part]), strict=True):
                    if not len(s):
                        rows.append((doc_id, 0, None, None, None, None))
                        continue
                    least = mix(minwise(s))
                    path = least[: forest.trees * forest.depth].reshape(forest.trees, forest.depth).copy()
                    path[:, 0] += np.arange(forest.trees, dtype=np.uint64)
                    for k in range(1, forest.depth):
                        path[:, k] = mix(path[:, k - 1] * STEP + path[:, k])
                    marks = (s.sum(), mix(s + STEP).sum())
                    rows.append(
                        (doc_id, len(s), *np.array(marks, np.uint64).view(np.int64).tolist(),
                         path.ravel().view(np.int64), least.astype(np.uint8).tobytes())
                    )
                yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "mark1", "mark2", "path", "sketch"]).astype(
                    {"mark1": "Int64", "mark2": "Int64"}
                )

    rows = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(
        run, "doc_id long, n_shingles long, mark1 long, mark2 long, path array<long>, sketch binary"
    )


def grow(sets: DataFrame, forest: Forest) -> DataFrame:
    """``node``, ``doc_id``, ``n_shingles`` and the node's ``size`` and ``weight`` (all its shingles) for all nodes to compare.

    A node of more than ``forest.leaf`` documents holds those that agree in every branching.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
    rows = sets.select("doc_id", "n_shingles", "path", tree.alias("tree"))
    rows = rows.select("doc_id", "n_shingles", F.slice("path", F.col("tree") * forest.depth + 1, forest.depth).alias("path"))
    leaves = []
    for level in range(forest.depth):
        rows = rows.select("doc_id", "n_shingles", "path", F.col("path")[level].alias("node"))
        sizes = rows.groupBy("node").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("weight"))
        sizes = keep(sizes.where("size > 1"), "node-sizes")
        last = level + 1 == forest.depth
        done = sizes if last else sizes.where(F.col("size") <= forest.leaf)
        leaves.append(rows.join(done, "node").select("node", "doc_id", "n_shingles", "size", "weight"))
        if not last:
            rows = keep(rows.join(sizes.where(F.col("size") > forest.leaf), "node").select("doc_id", "n_shingles", "path"), "large-nodes")
    return reduce(DataFrame.unionAll, leaves)


def least_agreement(threshold: float) -> float:
    """The share of equal sketch entries that similar sets almost never fall below."""
    return threshold - 4.5 * (threshold * (1 - threshold) / SKETCH) ** 0.5


def whole_cells(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[tuple[int, int]]]]:
    """Rows of whole cells and where each cell starts and ends, from batches sorted by ``cell``."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch])
        ends = (np.flatnonzero(np.diff(rows["cell"].to_numpy())) + 1).tolist()
        if ends:
            yield rows.iloc[: ends[-1]], list(zip([0, *ends[:-1]], ends))
        rest = rows.iloc[ends[-1] :] if ends else rows
    if rest is not None and len(rest):
        yield rest, [(0, len(rest))]


def sides(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows to compare: those of the first part with those of the other, or one part with itself."""
    left = np.flatnonzero(part == part[0])
    return left, np.flatnonzero(part != part[0]) if len(left) < len(part) else left


def maybe_similar(n: np.ndarray, root: np.ndarray, part: np.ndarray, sketches: np.ndarray, threshold: float) -> np.ndarray:
    """Which documents of a cell may, by size and sketch, be similar to another that has a different root."""
    left, right = sides(part)
    found = np.zeros(len(n), bool)
    for i in left:
        fits = (root[right] != root[i]) & (np.minimum(n[right], n[i]) >= (threshold - 1e-9) * np.maximum(n[right], n[i]))
        near = right[fits]
        near = near[(sketches[near] == sketches[i]).mean(axis=1) >= least_agreement(threshold)]
        found[near] = True
        found[i] |= len(near) > 0
    return found


def connect(ids: np.ndarray, root: np.ndarray, part: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough links to connect all documents of a cell with ``100 * intersection >= percent * union``."""
    n, root = np.array([len(s) for s in sets]), root.copy()
    starts = np.concatenate([[0], np.cumsum(n)[:-1]])
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    (left, right), links = sides(part), []
    for i in left:
        fits = right[(root[right] != root[i]) & (100 * np.minimum(n[right], n[i]) >= percent * np.maximum(n[right], n[i]))]
        if not len(fits):
            continue
        own = np.zeros(code.max() + 1, bool)
        own[code[starts[i] : starts[i] + n[i]]] = True
        both = np.add.reduceat(own[code], starts, dtype=np.int64)[fits]
        for j in fits[100 * both >= percent * (n[i] + n[fits] - both)]:
            if root[j] != root[i]:
                links.append((int(min(ids[i], ids[j])), int(max(ids[i], ids[j]))))
                root[root == root[j]] = root[i]
    return links


def links_in_cells(cells: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links ``a < b`` that connect the similar documents of each cell.

    ``cells`` has ``cell, part, doc_id, root``.  Two parts of a cell are compared across, a single one
    with itself, and documents with equal roots are connected already.  Sketches travel to every cell,
    full sets only to those where a document may have a partner.
    """
    threshold = percent / 100
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, cells in whole_cells(batches):
            sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
            columns = [*(rows[c].to_numpy() for c in ("n_shingles", "root", "part")), sketches]
            found = np.zeros(len(rows), bool)
            for start, end in cells:
                if end - start > 1:
                    found[start:end] = maybe_similar(*(c[start:end] for c in columns), threshold)
            yield rows[["cell", "part", "doc_id", "root"]][found]

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts, CHUNK):
                found = [s.tobytes() for s in shingle_sets(texts[part])]
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[part], "shingles": found})

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, cells in whole_cells(batches):
            ids, root, part = (rows[c].to_numpy() for c in ("doc_id", "root", "part"))
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
            links = []
            for start, end in cells:
                links += connect(*(c[start:end] for c in (ids, root, part, sets)), percent)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    def by_cell(rows: DataFrame) -> DataFrame:
        # A fixed number of tasks, as few bytes can be many comparisons.
        return rows.repartition(tasks, "cell").sortWithinPartitions("cell")

    placed = by_cell(cells.join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id"))
    likely = keep(placed.mapInPandas(choose, "cell long, part long, doc_id long, root long"), "likely")
    wanted = keep(likely.select("doc_id").distinct(), "wanted")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(wanted, "doc_id", "left_semi")
    full = keep(texts.mapInPandas(shingles, "doc_id long, shingles binary").where("length(shingles) > 0"), "shingles")
    return by_cell(likely.join(full, "doc_id")).mapInPandas(confirm, "a long, b long").distinct()


def first_cells(nodes: DataFrame, forest: Forest) -> DataFrame:
    """Small nodes as they are, and large ones dealt out into small parts.

    Each tree deals the documents out by another hash, so that the parts of different trees overlap.
    """
    parts = F.ceil(F.greatest(F.when(F.col("size") > forest.leaf, F.col("size") * 2 / forest.leaf), F.col("weight") / HEAVY))
    return nodes.select(
        F.xxhash64("node", F.pmod(F.xxhash64("doc_id", "node"), parts)).alias("cell"), F.lit(0).cast("long").alias("part"),
        "doc_id", F.col("doc_id").alias("root"),
    )


def remaining_cells(nodes: DataFrame, roots: DataFrame, forest: Forest) -> DataFrame:
    """Cells in which every two documents of a node meet that ``roots`` does not join yet.

    A node is cut into parts of about ``forest.block`` documents, and each part meets each other.  A
    joined group that is larger has parts of its own, which need not meet, so a large group of
    near duplicates costs no more than its few neighbours.
    """
    members = nodes.select("node", "doc_id", "n_shingles").join(roots, "doc_id", "left")
    members = keep(members.withColumn("root", F.coalesce("root", "doc_id")), "rooted")
    groups = members.groupBy("node", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight"))
    groups = keep(groups, "node-groups")
    mixed = groups.groupBy("node").agg(F.count("*").alias("roots"), F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    groups = groups.join(mixed.where("roots > 1"), "node")

    def parts(n: str, weight: str) -> Column:
        return F.ceil(F.greatest(F.col(n) / forest.block, F.col(weight) / HEAVY))

    large = parts("n", "weight") > 1
    own = F.xxhash64("root", F.pmod(F.xxhash64("doc_id"), parts("n", "weight")))
    shared = F.pmod(F.xxhash64("root"), parts("all_n", "all_weight"))
    placed = members.join(groups, ["node", "root"]).select(
        "node", "doc_id", "root", F.when(large, F.col("root")).alias("owner"), F.when(large, own).otherwise(shared).alias("part")
    )
    placed = keep(placed, "node-parts")
    both = placed.select("node", "owner", "part").distinct()
    other = both.select("node", F.col("owner").alias("owner2"), F.col("part").alias("part2"))
    meets = both.join(other, "node").where("part <= part2 and not coalesce(owner = owner2, false)")
    meets = meets.select(
        "node", F.xxhash64("node", "part", "part2").alias("cell"), F.explode(F.array_distinct(F.array("part", "part2"))).alias("part")
    )
    return placed.join(meets, ["node", "part"]).select("cell", "part", "doc_id", "root")


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``root``, the smallest id that can be reached, for every document with a link.

    Large-star and small-star steps alternate until the links no longer change.  Only links between
    neighbours of a node's least neighbour are written, so no step makes more links than it reads.
    """

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").bitwiseAND(F.lit((1 << 31) - 1)))).first())

    edges = keep(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = keep(large, "large-star")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = keep(small.unionAll(least.select("u", F.col("m").alias("v"))).where("u != v").distinct(), "small-star")
        before, now = now, state(edges)
    return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("root"))


def group_duplicates(docs: DataFrame, percent: int = 85, forest: Forest = Forest()) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are linked when ``100 * intersection >= percent * union`` of their shingle sets, and a
    component is all that links reach.  Its smallest ``doc_id`` names it and is the one kept.  A
    document without a word is alone in its component.  Rows that share a ``doc_id`` count as one
    document and all stay; rows without one are left out.
    """
    sketched = keep(sketch_documents(docs, forest), "sketches")
    full = sketched.where("n_shingles > 0")
    equal = keep(full.groupBy("mark1", "mark2", "n_shingles").agg(F.min("doc_id").alias("first_id")), "equal-sets")
    marks = ["mark1", "mark2", "n_shingles"]
    copies = full.select("doc_id", *marks).join(equal, marks).where("doc_id != first_id").select("doc_id")
    sets = full.join(keep(copies, "copies"), "doc_id", "left_anti")
    nodes = keep(grow(sets, forest), "nodes")
    links = keep(links_in_cells(first_cells(nodes, forest), sets, docs, percent), "links")
    more = links_in_cells(remaining_cells(nodes, components(links), forest), sets, docs, percent)
    roots = components(links.unionAll(keep(more, "more-links")))
    named = equal.join(roots.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        "mark1", "mark2", "n_shingles", F.coalesce("root", "first_id").alias("root")
    )
    out = sketched.select("doc_id", "n_shingles", "mark1", "mark2").join(named, ["mark1", "mark2", "n_shingles"], "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each group of near duplicates."""
    groups = group_duplicates(docs.select("doc_id", "text"), percent)
    gone = keep(groups.where("not kept").select("doc_id"), "duplicates")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return group_duplicates(read_table(spark, source_dir, "documents").select("doc_id", "text"))
