"""Judge documents by a language model trained on trusted ones.

The model is an interpolated word bigram model with modified Kneser-Ney smoothing.  Its log
probability of a text is a sum of weights, one for each word and each pair of neighbours in the
text: a pair's weight corrects what its two words give on their own.  So scoring is a join of the
texts' terms with the table of weights.  Both sides are cut into shards by term.  A batch of
documents asks each shard once for all terms it holds there, so a frequent word costs no more than
any other, and gets back one partial sum for each of its documents.

A document's perplexity is compared with a quantile of the perplexities that held-out trusted
documents of its language have.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.codepoints import encode, mix, prefix_hashes, slices
from parcelkit.llm.work import fresh_dir, keep, passing_dir, read_table, write_portions

START, END = 1, 2
QUANTILES = (0.9, 0.95, 0.98, 0.99, 0.995, 0.999)
CHUNK = 2_000_000
PORTIONS = 8  # tables that take much room while they are shuffled are made in so many portions
TEXT_PORTIONS = 2  # fewer where each portion reads the texts again
MODEL = "size int, terms binary, weights binary"
TERMS = "batch long, shard int, size int, terms binary, repeats binary, docs binary, counts binary, ids array<string>, langs array<string>, sizes array<long>"
SUMS = "batch long, size int, docs binary, sums binary, ids array<string>, langs array<string>, sizes array<long>"
SCORED = "doc_id string, lang string, n_scored long, total double"


def word_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key of each lower-cased word, every text between ``START`` and ``END``, and the text of each key."""
    codes, offsets = encode([t.lower() for t in texts])
    inside = np.ones(len(codes) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    edge = np.zeros(len(codes) + 1, bool)
    edge[offsets] = True
    first = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    last = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    total, inverse = prefix_hashes(codes)
    words = mix((total[last] - total[first]) * inverse[first]).view(np.int64)
    text = np.searchsorted(offsets, first, "right") - 1
    every = np.arange(len(texts))
    order = np.argsort(np.concatenate([every * 3, text * 3 + 1, every * 3 + 2]), kind="stable")
    keys = np.concatenate([np.full(len(texts), START), words, np.full(len(texts), END)])
    return keys[order], np.concatenate([every, text, every])[order]


def pair_key(left, right):
    """One key for two neighbours; takes arrays or columns."""
    if isinstance(left, Column):
        return left.bitwiseXOR(F.shiftleft(right, 1).bitwiseOR(F.shiftrightunsigned(right, 63)))
    bits = right.view(np.uint64)
    return left ^ ((bits << np.uint64(1)) | (bits >> np.uint64(63))).view(np.int64)


def in_portion(key: str, k: int, portions: int = PORTIONS) -> Column:
    """Whether a row is in portion ``k`` by a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(portions)) == k


def count_pairs(texts: DataFrame, part: int = 0, parts: int = 1) -> DataFrame:
    """``left``, ``right`` and ``n`` for neighbours in the ``text`` column; texts without words have none.

    Of ``parts`` into which the left words are dealt, only ``part`` is counted.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = batch["text"].tolist()
            for span in slices(bodies, CHUNK):
                keys, text = word_keys(bodies[span])
                near = (text[1:] == text[:-1]) & ~((keys[:-1] == START) & (keys[1:] == END)) & (keys[:-1] % parts == part)
                pairs = pd.DataFrame({"left": keys[:-1][near], "right": keys[1:][near]})
                yield pairs.groupby(["left", "right"], sort=False).size().rename("n").reset_index()

    counted = texts.select("text").where("text is not null").mapInPandas(count, "left long, right long, n long")
    return counted.groupBy("left", "right").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts of the ``n`` column for counts of 1, 2 and 3 or more."""
    seen = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    n = [seen.get(k, 0) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    found = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else k * 0.5 for k in (1, 2, 3)]
    return [min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1)]


def fit(texts: DataFrame, path: str | None = None) -> tuple[DataFrame, float] | None:
    """The model of ``texts``: a table of packed terms with their weights, and the log probability of an unknown word.

    The log probability of a text is the sum of the weights of its words and neighbours, plus the
    unknown word's for every word and for the end.  None if there are no words to learn from.
    The table is kept in ``path``, or else in a new folder.
    """
    spark = texts.sparkSession
    with passing_dir(spark, "word-pairs") as counted:
        with passing_dir(spark, "texts") as learnt:
            # The text comes from a join that shuffles it, so it is kept before it is read for each part of the pairs.
            own = write_portions((texts.select("text").where(in_portion("text", k, TEXT_PORTIONS)) for k in range(TEXT_PORTIONS)), learnt)
            pairs = write_portions((count_pairs(own, k, TEXT_PORTIONS) for k in range(TEXT_PORTIONS)), counted)
        return weigh(pairs, path or fresh_dir(spark, "word-weights"))


def weigh(pairs: DataFrame, path: str) -> tuple[DataFrame, float] | None:
    """The model of counted ``pairs``, kept in ``path``; see ``fit``."""
    spark = pairs.sparkSession
    with passing_dir(spark, "words-after") as first, passing_dir(spark, "words-before") as second:
        words = write_portions([pairs.groupBy("right").agg(F.count("*").alias("n"))], first)  # different words before each
        size, total = words.agg(F.count("*"), F.sum("n")).first()
        if not size:
            return None

        def taken(d: list[float]) -> Column:
            return F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])

        by_word, by_pair = taken(discounts(words)), taken(discounts(pairs))
        unknown = words.agg(F.sum(by_word)).first()[0] / total / (size + 1)
        alone = words.select("right", ((F.col("n") - by_word) / total + unknown).alias("alone"))
        freed = F.sum(by_pair)  # what the discounts leave for words not seen after this one
        after = write_portions([pairs.groupBy("left").agg(freed.alias("freed"), (freed / F.sum("n")).alias("left_over"))], second)
        single = alone.join(after, alone["right"] == after["left"], "full").select(
            F.coalesce("right", "left").alias("term"),
            (F.coalesce(F.log("alone") - log(unknown), F.lit(0.0)) + F.coalesce(F.log("left_over"), F.lit(0.0))).alias("weight"),
        )

        def known(k: int) -> DataFrame:
            # A frequent word has many different neighbours; adaptive execution splits its part of these joins.
            mine = pairs.where(in_portion("right", k)).join(after.select("left", "freed"), "left").select(
                "right", pair_key(F.col("left"), F.col("right")).alias("term"), ((F.col("n") - by_pair) / F.col("freed")).alias("gain")
            )
            return mine.join(alone.where(in_portion("right", k)), "right").select("term", F.log1p(F.col("gain") / F.col("alone")).alias("weight"))

        weights = (t.select("term", F.col("weight").cast("float")) for t in (single, *map(known, range(PORTIONS))))
        return write_portions((t.mapInPandas(_pack_weights, MODEL) for t in weights), path), log(unknown)


def pack(values: np.ndarray) -> bytes:
    """Compressed numbers, all their lowest bytes first, so that bytes which are mostly zero take no room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).reshape(size)


def pack_terms(terms: np.ndarray) -> bytes:
    """Ascending terms as the gaps between them, which are smaller numbers."""
    return pack(np.diff(terms, prepend=np.uint64(0)))


def unpack_terms(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(unpack(data, size, np.uint64), dtype=np.uint64)


def shard_of(terms: np.ndarray, shards: int) -> np.ndarray:
    """Shards are equal ranges of terms."""
    return ((terms >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _pack_weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of up to about ``CHUNK`` terms each, in ascending order."""

    def packed() -> pd.DataFrame:
        rows = pd.concat(held)
        terms, weights = rows["term"].to_numpy().view(np.uint64), rows["weight"].to_numpy()
        order = np.argsort(terms)
        return pd.DataFrame([(len(rows), pack_terms(terms[order]), pack(weights[order]))], columns=["size", "terms", "weights"])

    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= CHUNK:
            yield packed()
            held.clear()
    if sum(map(len, held)):
        yield packed()


def _deal(shards: int):
    """The packed weights of each shard."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, packed, values in zip(batch["size"], batch["terms"], batch["weights"], strict=True):
                terms, weights = unpack_terms(packed, size), unpack(values, size, np.float32)
                own, first = np.unique(shard_of(terms, shards), return_index=True)
                rows = [(s, len(t), pack_terms(t), pack(w)) for s, t, w in zip(own, np.split(terms, first[1:]), np.split(weights, first[1:]), strict=True)]
                yield pd.DataFrame(rows, columns=["shard", "size", "terms", "weights"])

    return deal


def _ask(shards: int):
    """Each batch of documents as one row for each shard: its terms there, and which documents hold them how often."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32  # the same again when a lost task is repeated
        for batch in batches:
            bodies = batch["text"].tolist()
            for part in slices(bodies, CHUNK):
                keys, text = word_keys(bodies[part])
                near = text[1:] == text[:-1]
                term = np.concatenate([keys, pair_key(keys[:-1], keys[1:])[near]]).view(np.uint64)
                doc = np.concatenate([text, text[1:][near]]).astype(np.int32)
                order = np.argsort(term, kind="stable")  # the documents of a term stay in order
                term, doc = term[order], doc[order]
                first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])))
                n = np.diff(first, append=len(term)).astype(np.int32)
                term, doc = term[first], doc[first]
                shard = shard_of(term, shards)
                head, home = batch.iloc[part], number % shards  # one of the shards also takes what describes the batch
                about = head["doc_id"].tolist(), head["lang"].tolist(), (np.bincount(text, minlength=len(head)) - 2).tolist()
                rows = []
                asked = np.union1d(shard, home)
                for s, low, high in zip(asked, np.searchsorted(shard, asked), np.searchsorted(shard, asked, "right"), strict=True):
                    own, repeats = np.unique(term[low:high], return_counts=True)
                    packed = pack_terms(own), pack(repeats.astype(np.int32)), pack(doc[low:high]), pack(n[low:high])
                    extra = about if s == home else (None, None, None)
                    rows.append((number, s, len(own), *packed, *extra))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in TERMS.split(", ")])
                number += 1

    return ask


def _answer(asked: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
    """Partial sums of the documents in each row of one shard."""
    known = np.concatenate([np.empty(0, np.uint64), *map(unpack_terms, weights["terms"], weights["size"])])
    value = np.concatenate([np.empty(0, np.float32), *(unpack(w, n, np.float32) for w, n in zip(weights["weights"], weights["size"], strict=True))])
    order = np.argsort(known)
    known, value = np.append(known[order], np.uint64(0)), np.append(value[order], np.float32(0))
    sizes, docs, sums = [], [], []
    for size, terms, repeats, held, counts in zip(*(asked[c] for c in ("size", "terms", "repeats", "docs", "counts")), strict=True):
        term, repeats = unpack_terms(terms, size), unpack(repeats, size, np.int32)
        doc, n = (unpack(x, int(repeats.sum()), np.int32) for x in (held, counts))
        at = np.searchsorted(known[:-1], term)
        weight = np.where(known[at] == term, value[at], 0)
        total = np.bincount(doc, np.repeat(weight, repeats) * n)
        some = np.flatnonzero(total)
        sizes.append(len(some))
        docs.append(pack(some.astype(np.int32)))
        sums.append(pack(total[some].astype(np.float32)))
    return asked[["batch", "ids", "langs", "sizes"]].assign(size=sizes, docs=docs, sums=sums)


def _add_up(sums: pd.DataFrame) -> pd.DataFrame:
    """One row for each document of a batch."""
    about = sums[sums["ids"].notna()].iloc[0]
    total = np.zeros(len(about["ids"]))
    for size, docs, part in zip(sums["size"], sums["docs"], sums["sums"], strict=True):
        total[unpack(docs, size, np.int32)] += unpack(part, size, np.float32)
    return pd.DataFrame({"doc_id": list(about["ids"]), "lang": list(about["langs"]), "n_scored": list(about["sizes"]), "total": total})


def score_documents(docs: DataFrame, weights: DataFrame, unknown: float, shard_size: int = 1_000_000) -> DataFrame:
    """``doc_id``, ``lang``, ``n_scored`` words and ``perplexity`` a word for each row; null for a text without words.

    A shard holds about ``shard_size`` weights and the terms of 20 characters of text for each of them.
    The documents are scored in portions, since their terms take more room than the documents.
    """
    chars = docs.agg(F.sum(F.char_length("text"))).first()[0] or 0
    terms = weights.agg(F.sum("size")).first()[0] or 0
    shards = 1 + max(terms, chars // 20 // PORTIONS) // shard_size
    # Keys travel as text, because pandas would round long ones beside a null.
    rows = docs.select(F.col("doc_id").cast("string"), F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    sharded = weights.mapInPandas(_deal(shards), f"shard int, {MODEL}")

    def scored(k: int) -> DataFrame:
        asked = rows.where(in_portion("doc_id", k)).mapInPandas(_ask(shards), TERMS)
        sums = asked.groupBy("shard").cogroup(sharded.groupBy("shard")).applyInPandas(_answer, SUMS)
        return sums.groupBy("batch").applyInPandas(_add_up, SCORED)

    totals = write_portions(map(scored, range(PORTIONS)), fresh_dir(docs.sparkSession, "perplexity"))
    steps = F.col("n_scored") + 1  # the end of the text is predicted too
    perplexity = F.when(F.col("n_scored") > 0, F.exp(-F.col("total") / steps - unknown))
    return totals.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), "lang", "n_scored", perplexity.alias("perplexity"))


def held_out(key: Column) -> Column:
    """A fixed fifth of the labelled documents sets thresholds instead of training the model."""
    return F.pmod(F.xxhash64(key), F.lit(5)) == 0


def thresholds(judged: DataFrame, quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """``lang`` and ``threshold`` from rows with ``lang``, ``perplexity`` and ``good``.

    The threshold is the quantile of the good documents' perplexities that tells good from poor
    best: the share of good documents kept less the share of poor ones kept is largest, and of equal
    ones the highest counts.
    """
    good, poor = F.col("good"), ~F.col("good")
    limits = judged.where(good).groupBy("lang").agg(
        F.percentile_approx("perplexity", F.array(*map(F.lit, quantiles)), F.lit(10_000)).alias("limits")
    )
    kept = [F.col("perplexity") <= F.col("limits")[i] for i in range(len(quantiles))]
    share = lambda who, k: F.coalesce(F.avg(F.when(who, k.cast("int"))), F.lit(0.0))
    gains = judged.join(limits, "lang").groupBy("lang").agg(
        F.first("limits").alias("limits"), F.array(*[share(good, k) - share(poor, k) for k in kept]).alias("gains")
    )
    choices = F.arrays_zip("gains", "limits")
    return gains.select("lang", F.array_max(choices)["limits"].alias("threshold"))


def classify(docs: DataFrame, trusted: DataFrame, poor: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``lang``, ``n_scored``, ``perplexity``, ``threshold`` and ``kept`` for each row of ``docs``.

    ``trusted`` and ``poor`` list the ``doc_id`` of documents known as good and bad.  Four fifths of the
    trusted ones train the model; the others and the poor ones set the threshold of their language,
    or that of all languages where theirs has no trusted ones.  Documents without words are not kept.
    Without trusted text there is no model: perplexities are null and nothing is kept.  Rows that share
    a ``doc_id``, or have none, are scored one by one.
    """
    labels = trusted.select("doc_id", F.lit(True).alias("good"))
    if poor is not None:
        labels = labels.unionAll(poor.select("doc_id", F.lit(False).alias("good")))
    labels = keep(labels.groupBy("doc_id").agg(F.min("good").alias("good")), "labels")
    # The list grows with the corpus, so it is shuffled at every size instead of sent to each task.
    teachers = labels.where(F.col("good") & ~held_out(F.col("doc_id"))).select("doc_id").hint("merge")
    with passing_dir(docs.sparkSession, "word-weights") as path:
        model = fit(docs.select("doc_id", "text").join(teachers, "doc_id", "left_semi"), path)
        if model is None:
            model = docs.sparkSession.createDataFrame([], MODEL), 0.0
        scored = score_documents(docs, *model)
    judged = scored.join(labels.where(~F.col("good") | held_out(F.col("doc_id"))), "doc_id").where("perplexity is not null")
    own = thresholds(judged)
    common = thresholds(judged.withColumn("lang", F.lit(""))).first()
    threshold = F.coalesce("threshold", F.lit(common and common["threshold"]).cast("double"))
    return scored.join(own, "lang", "left").select(
        "doc_id", "lang", "n_scored", "perplexity", threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept"),
    )


def document_perplexity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity and verdict of every document, learnt from those labelled as good or bad."""
    labels = read_table(spark, source_dir, "labels")
    return classify(read_table(spark, source_dir, "documents"), labels.where("quality = 1"), labels.where("quality = 0"))
