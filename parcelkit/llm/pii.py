"""Find and redact personal data with column expressions only.

Rules find e-mail addresses, IP addresses, payment cards and phone numbers.  Generators with
high recall then propose more spans, which may overlap: number groups of any layout and
written-out addresses such as ``name [at] host [dot] com``.  Gradient-boosted trees score them
by format and context, and a threshold for each shape, calibrated on held-out examples, decides
which of them join the rule matches.

The trees learn from the corpus itself.  Rule matches, and the same data written in layouts that no
rule knows, are the positive examples.  Damaged copies (a wrong check digit, an octet above 255, too
few digits, digits grouped like a date or not at all, letters right beside) are the negative ones.
The fitted trees are compiled into one column expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.spans import (
    Kind, count_kind, find_kinds, overlaps_any, render, replace_spans,
)
from parcelkit.llm.work import keep, let, read_table

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
SHAPES = ("email", "ip", "card", "phone")
NATIONAL_PHONE = r"^(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}$"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(number: Column) -> Column:
    """The check-digit test of payment cards for a string of digits; false for an empty one."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(number, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    steps = F.sequence(F.lit(1), F.char_length(number))
    return F.when(number == "", False).otherwise(F.aggregate(steps, F.lit(0), add) % 10 == 0)


def _is_card(value: Column) -> Column:
    return let(digits(value), lambda d: F.when(F.char_length(d).between(16, 19), passes_luhn(d)).otherwise(False))


# A match can begin only where a run of its first characters begins or where the last match
# ended, and runs are never re-read.  That keeps the search linear in a text without spaces.
RULES = [
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        gate="@",
    ),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", lambda v: v.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", _is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.char_length(digits(v)).between(8, 15)),
]

GENERATORS = [
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++"
        r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
        gate=r"[\[(]at[\])]",
    ),
    Kind("number", r"[+(]?[0-9]++(?:[\x20().-]{1,3}+[0-9]++)*+", lambda v: F.char_length(digits(v)) >= 7),
]

CONTEXT = 16
MENTION = "array<struct<rank:int,start:int,end:int,kind:string,value:string,before:string,after:string>>"


def _in_context(text: Column, spans: Column) -> Column:
    """Tagged spans with the characters beside them."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["rank"], s["start"], s["end"], s["kind"], s["value"],
            F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT)))
            .alias("before"),
            F.substring(text, s["end"] + 1, F.lit(1)).alias("after"),
        ),
    ).cast(MENTION)


def features(m: Column) -> list[Column]:
    """What the trees see of a mention: its layout, its check digits and its surroundings."""
    value = F.regexp_replace(m["value"], r"\x20?[\[(]at[\])]\x20?", "@")
    flag = lambda c: c.cast("double")
    count = lambda pattern: F.char_length(F.regexp_replace(value, pattern, "")).cast("double")
    return [
        count("[^0-9]+"),
        count("[^A-Za-z]+"),
        count("[^.]+"),
        count("[^ ()-]+"),
        flag(value.contains("@")),
        flag(value.rlike(NATIONAL_PHONE)),
        flag(value.startswith("+")),
        flag(_is_card(value)),
        flag(value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")),
        flag(m["before"].rlike("[A-Za-z0-9]$") | m["after"].rlike("^[A-Za-z0-9]")),
        flag(m["before"].rlike(r"(?i)\b(phone|tel|call|fax|mobile|card|visa|mail|contact|ip|addr)")),
    ]


def shape(m: Column) -> Column:
    """The kind of data that a mention most resembles."""
    n = F.char_length(digits(m["value"]))
    return (
        F.when(m["value"].rlike(r"@|[\[(]at[\])]"), "email")
        .when(m["value"].rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip")
        .when(n >= 13, "card")
        .otherwise("phone")
    )


def _grouped(number: Column, *sizes: int) -> list[Column]:
    """The leading digits of ``number`` in groups of ``sizes``."""
    return [F.substring(number, sum(sizes[:i]) + 1, size) for i, size in enumerate(sizes)]


def _examples(m: Column, *values: Column) -> Column:
    """``values`` in the place of the mention; nulls are left out."""
    made = F.array(*[F.struct(m["kind"], v.alias("value"), m["before"], m["after"]) for v in values])
    return F.filter(made, lambda x: x["value"].isNotNull())


def _rewritten(m: Column) -> Column:
    """A rule match in layouts that the rules do not know: national phone numbers, dotted cards, spelt-out addresses."""
    number = digits(m["value"])
    area, exchange, line = _grouped(F.right(number, F.lit(10)), 3, 3, 4)
    phone = (m["kind"] == "phone") & (F.char_length(number) >= 10)
    spelt = F.regexp_replace(F.replace(m["value"], F.lit("@"), F.lit(" [at] ")), r"\.(?=[A-Za-z0-9-]+$)", " [dot] ")
    return _examples(
        m,
        F.when(phone, F.concat(F.lit("("), area, F.lit(") "), exchange, F.lit("-"), line)),
        F.when(phone, F.concat_ws("-", area, exchange, line)),
        F.when(phone, F.concat_ws(".", area, exchange, line)),
        F.when(m["kind"] == "card", F.concat_ws(".", *_grouped(number, 4, 4, 4, 7))),
        F.when(m["kind"] == "email", spelt),
    )


def _damaged(m: Column) -> Column:
    """Near misses of a rule match: spoiled for its kind, its digits like a date or a plain number, inside a longer word."""
    v = m["value"]
    last = F.substring(v, F.char_length(v), F.lit(1))
    spoiled = (
        F.when(m["kind"] == "card", F.concat(F.left(v, F.char_length(v) - 1), ((last.cast("int") + 1) % 10).cast("string")))
        .when(m["kind"] == "ip", F.concat(F.lit("999"), v))
        .when(m["kind"] == "phone", F.substring(v, 2, 6))
        .otherwise(F.replace(v, F.lit("@"), F.lit(".")))
    )
    number = F.when(m["kind"] == "phone", digits(v))
    date = F.when(number.isNotNull(), F.concat_ws("-", *_grouped(number, 4, 2, 2)))
    inside = F.struct(m["kind"], v.alias("value"), F.lit("x").alias("before"), F.lit("7").alias("after"))
    return F.concat(_examples(m, spoiled, number, date), F.array(inside))


@dataclass(frozen=True)
class Scorer:
    """Boosted trees in text form, their weights and the threshold of each shape."""

    trees: tuple[str, ...]
    weights: tuple[float, ...]
    thresholds: dict[str, float]

    def probability(self, x: Column) -> Column:
        """The chance that a mention is personal data, from the array of its features."""
        total = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights, strict=True):
            lines = iter([line.strip() for line in tree.splitlines()[1:] if line.strip()])
            total = total + weight * _tree_column(lines, x)
        return 1 / (1 + F.exp(-2 * total))

    def accepts(self, m: Column) -> Column:
        limit = F.lit(2.0)
        for name, threshold in self.thresholds.items():
            limit = F.when(shape(m) == name, threshold).otherwise(limit)
        return let(F.array(*features(m)), self.probability) >= limit


def _tree_column(lines: Iterator[str], x: Column) -> Column:
    line = next(lines)
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    index, limit = re.match(r"If \(feature (\d+) <= (.+)\)", line).groups()
    low = _tree_column(lines, x)
    next(lines)  # the matching Else
    return F.when(x[int(index)] <= float(limit), low).otherwise(_tree_column(lines, x))


def propose(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``rule_mentions`` and ``candidates``, arrays of spans with their surroundings."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns(
        {
            "rule_mentions": _in_context(body, find_kinds(body, RULES)),
            "candidates": _in_context(body, find_kinds(body, GENERATORS)),
        }
    )


def fit_scorer(proposed: DataFrame, precision: float = 0.99, trees: int = 8, depth: int = 3) -> Scorer | None:
    """Trees fitted on all rule matches, their rewritten and their damaged copies.

    Examples with the same features count as one row with a weight, so the table that the trees
    learn from grows with the number of layouts and not with the corpus.  A quarter of the values
    is held out: the threshold of a shape is the lowest score from which the held-out examples
    reach ``precision``.  None without any rule match.
    """
    found = proposed.select(F.explode("rule_mentions").alias("m"))
    held_out = F.pmod(F.xxhash64("m.value"), F.lit(4)) == 0
    itself = F.array(F.struct("m.kind", "m.value", "m.before", "m.after"))
    labelled = F.array(*[
        F.struct(F.lit(label).alias("label"), copies.alias("examples"))
        for label, copies in ((1.0, F.concat(itself, _rewritten(F.col("m")))), (0.0, _damaged(F.col("m"))))
    ])
    rows = found.select(held_out.alias("held"), F.explode(labelled).alias("made"))
    rows = rows.select("held", "made.label", F.explode("made.examples").alias("m"))
    names = [f"x{i}" for i in range(len(features(F.col("m"))))]
    rows = rows.select("held", "label", shape(F.col("m")).alias("shape"), *[f.alias(n) for n, f in zip(names, features(F.col("m")), strict=True)])
    rows = keep(rows.groupBy(*rows.columns).agg(F.count("*").cast("double").alias("n")), "pii-examples")
    if rows.isEmpty():
        return None
    train = VectorAssembler(inputCols=names, outputCol="features").transform(rows.where("not held"))
    if train.select("label").distinct().count() < 2:
        return None
    # Spark looks for limits between values in all rows up to the square of maxBins.
    learner = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=1024, seed=1, weightCol="n")
    model = learner.fit(train.select("label", "features", "n"))
    raw = Scorer(tuple(t.toDebugString for t in model.trees), tuple(map(float, model.treeWeights)), {})
    score = F.floor(raw.probability(F.array(*names)) * 100) / 100
    counts = (
        rows.where("held").groupBy("shape", score.alias("score"))
        .agg(F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("n")).collect()
    )
    thresholds = {}
    for name in SHAPES:
        good_n = n = 0
        for r in sorted((r for r in counts if r["shape"] == name), key=lambda r: -r["score"]):
            good_n, n = good_n + r["good"], n + r["n"]
            if good_n >= precision * n:
                thresholds[name] = max(0.5, r["score"])
    return Scorer(raw.trees, raw.weights, thresholds)


def select_spans(proposed: DataFrame, scorer: Scorer | None) -> DataFrame:
    """``proposed`` with ``personal_data``, by kind and start: rule matches and accepted candidates that touch none."""
    rules = F.transform("rule_mentions", lambda m: F.struct(m["rank"], m["start"], m["end"], m["kind"], m["value"]))
    if scorer is None:
        return proposed.withColumn("personal_data", rules)
    fresh = F.filter("candidates", lambda m: ~overlaps_any(m, F.col("rule_mentions")))
    chosen = F.filter(fresh, scorer.accepts)
    added = F.transform(
        chosen,
        lambda m: let(shape(m), lambda kind: F.struct(
            (F.array_position(F.lit(list(SHAPES)), kind) - 1).cast("int").alias("rank"),
            m["start"], m["end"], kind.alias("kind"), m["value"],
        )),
    )
    return proposed.withColumn("personal_data", F.sort_array(F.concat(rules, added)))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, such as ``<EMAIL>``.

    ``n_chars`` follows the new text where the table has it.  Null and empty texts stay as they are.
    """
    names = docs.columns
    bare = docs.select(F.struct("*").alias("doc"), F.col("text"))
    scorer = fit_scorer(keep(propose(docs.select("text")).select("rule_mentions"), "pii"))
    spans = select_spans(propose(bare), scorer)
    clean = replace_spans(F.col("text"), F.col("personal_data"), lambda k: F.concat(F.lit("<"), F.upper(k), F.lit(">")))
    out = spans.select("doc", clean.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return out.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in names])


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts by kind, all spans and a digest of the rule matches for every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    proposed = keep(propose(docs).drop("text"), "pii")
    found = select_spans(proposed, fit_scorer(proposed))
    rules = F.col("rule_mentions")
    return found.select(
        "doc_id",
        *[count_kind(rules, k.name).alias(f"n_{k.name}") for k in RULES],
        F.sha2(render(rules), 256).alias("base_sha256"),
        render(F.col("personal_data")).alias("spans"),
    )
