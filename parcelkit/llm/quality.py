"""Quality rules for documents, with column expressions only.

Two kinds of rule apply.  Rules on a single text count words, symbols, repeated lines and
repeated word sequences.  A rule across documents finds boilerplate: lines that many different
documents of one source share are removed, and a document left with little text is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.work import keep, let, read_table, salted_join

SPACE = r"\x20\x09-\x0D"
WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found twice or more in the text."""
    windows = F.when(
        F.size(words) > WINDOW,
        F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            ordered,
            lambda s: F.filter(s, lambda x, j: F.coalesce(
                (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"]),
                F.get(s, j - 1)["h"] == x["h"],
                F.get(s, j + 1)["h"] == x["h"],
                F.lit(False),
            )),
        )
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        zero = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        step = lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n"))
        return F.aggregate(starts, zero, step, lambda s: s["n"])

    return let(
        windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))
    ).cast("long")


def measure_text(text: Column, min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """The counts that the single-text rules use and ``base_failed``, their verdict, as one struct.

    A null text counts as empty, and fails.
    """
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
        return F.struct(*[m[name].alias(name) for name in MEASURES], failed.alias("base_failed"))

    return let(let(F.regexp_extract_all(body, F.lit(f"[^{SPACE}]+"), F.lit(0)), counts), judged)


def _line_hash(source: Column, line: Column) -> Column:
    """Hash of a line of a source without regard to case, spacing and digits."""
    normal = F.lower(F.regexp_replace(F.regexp_replace(line, f"[{SPACE}]+", " "), "[0-9]+", "0"))
    return F.xxhash64(source, F.trim(normal))


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line with a word: its document, hash and length, and a hash of all the document's lines.

    Copies of a document share the last, so they do not make their own lines look like boilerplate.
    """
    source = F.coalesce(F.col("source"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    hashed = docs.select(
        "doc_id",
        F.transform(lines, lambda x: F.struct(_line_hash(source, x).alias("line"), F.char_length(x).alias("chars")))
        .alias("lines"),
    )
    whole = hashed.withColumn("whole", F.xxhash64(F.transform("lines", lambda x: x["line"])))
    return whole.select("doc_id", "whole", F.explode("lines").alias("x")).select("doc_id", "whole", "x.line", "x.chars")


def boilerplate_lines(docs: DataFrame, min_documents: int = 20) -> DataFrame:
    """Every occurrence of a boilerplate line: ``doc_id``, ``line`` (its hash) and ``chars``.

    A line is boilerplate when more than ``min_documents`` different documents of its source hold
    it, however large the source is.  Copies of a document count once.
    """
    lines = _lines(docs.select("doc_id", "source", "text"))
    common = keep(lines.groupBy("line").count().where(F.col("count") > min_documents).select("line"), "common-lines")
    seen = keep(salted_join(lines, common, "line", "doc_id"), "line-occurrences")
    spread = seen.select("line", "whole").distinct().groupBy("line").agg(F.count("*").alias("n"))
    above = spread.where(F.col("n") > min_documents)
    return salted_join(seen, above.select("line"), "line", "doc_id").select("doc_id", "line", "chars")


def apply_rules(docs: DataFrame, max_removed: float = 0.8) -> DataFrame:
    """Verdict for each document: its measures, ``removed_chars``, ``base_failed`` and ``kept``.

    A document is kept when it passes the text rules and boilerplate makes up at most
    ``max_removed`` of its characters.  An empty or null text fails.  ``docs`` needs
    ``doc_id``, ``source`` and ``text``; other columns are left out.
    """
    removed = keep(boilerplate_lines(docs).groupBy("doc_id").agg(F.sum("chars").alias("removed_chars")), "removed")
    measured = docs.select("doc_id", F.char_length("text").alias("all_chars"), measure_text(F.col("text")).alias("m"))
    few_removed = F.coalesce("removed_chars", F.lit(0)) <= max_removed * F.col("all_chars")
    return measured.join(removed, "doc_id", "left").select(
        "doc_id", *[f"m.{name}" for name in MEASURES], "m.base_failed",
        (~F.col("m.base_failed") & few_removed).alias("kept"),
        F.coalesce("removed_chars", F.lit(0)).cast("long").alias("removed_chars"),
    )


def clean_documents(docs: DataFrame, max_removed: float = 0.8) -> DataFrame:
    """Accepted documents without their boilerplate lines, with the columns of ``docs``.

    ``n_chars`` follows the new text where the table has it.
    """
    found = boilerplate_lines(docs).groupBy("doc_id").agg(
        F.collect_set("line").alias("lines"), F.sum("chars").alias("chars")
    )
    found = keep(found, "boilerplate")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.col("text").alias("text"))
    passed = rows.where(~measure_text(F.col("text"))["base_failed"]).withColumn("n_chars", F.char_length("text"))
    # Boilerplate grows with the documents, so it is never broadcast, however small it is at first.
    joined = passed.join(found.withColumnRenamed("doc_id", "id").hint("merge"), "id", "left")
    joined = joined.where(F.coalesce("chars", F.lit(0)) <= max_removed * F.col("n_chars"))
    source = F.coalesce(F.col("doc.source"), F.lit(""))
    rest = F.array_join(
        F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("lines", _line_hash(source, x))), "\n"
    )
    out = joined.select("doc", F.when(F.col("lines").isNull(), F.col("text")).otherwise(rest).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return out.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality verdict and its measures for every document."""
    return apply_rules(read_table(spark, source_dir, "documents").select("doc_id", "source", "text"))
