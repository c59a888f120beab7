"""Extract the main text of web pages with the page template of each host.

A token is an element with its place in the page, such as ``body>div.box>ul``.  Tokens of a host
that occur equally often on every one of its pages form an equivalence class.  Classes whose
elements nest into each other make up the host's template, and what lies between is a slot.  Slots
that hold the same words on all pages are page furniture, inside an article as well; outside of
one, so are slots that hold mostly links.  Names such as ``nav`` or ``comments`` are further
evidence, which also serves hosts with few pages.  The slots that remain are the main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.work import keep, read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"'/]|/(?!>)|\"[^\"]*\"|'[^']*')*+/>"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta "
    "nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base col embed hr param source track".split())
FURNITURE_TAGS = set("nav footer aside form dialog menu".split())
NAME_WORDS = (
    r"(?:nav|navbar|navigation|menu|breadcrumbs?|masthead|site-header|footer|side-?bar|complementary|"
    r"ads?|adverts?|advertisement|banner|promo|sponsor(?:ed)?|cookies?|consent|notices?|alert|popup|modal|"
    r"newsletter|subscribe|share|social|related|comments?|comment-?list|disqus|respond)"
)
FURNITURE_NAMES = re.compile(rf"(?:^|[\s_-]){NAME_WORDS}(?:$|[\s_-])", re.I)
# Inside an article a whole name must say so: "share-buttons" does, "related-work" does not.
ARTICLE_FURNITURE = re.compile(
    rf"(?:^|\s)(?:(?:article|post|entry|page|inline|user|reader)[_-])?{NAME_WORDS}"
    r"(?:[_-]?(?:list|box|area|section|block|bar|wrapper|container|buttons?|links|widget|form|[0-9]+))?(?:$|\s)",
    re.I,
)
PROSE = set("h1 h2 h3 h4 h5 h6 p li dt dd blockquote pre td th figcaption".split())
ARTICLE = {"article", "main"}

TOKEN = (
    "host string, token string, pages long, vector1 long, vector2 long, chars long, link_chars long, "
    "in_article long, first_text long, last_text long"
)


def _says_furniture(tag: str, names: list[tuple[str, str]], article: bool) -> bool:
    """Whether the classes, id or role of an element mark it as furniture.

    The id of a heading or paragraph inside an article is a link target that repeats its words, so it doesn't count.
    """
    if not article:
        return any(FURNITURE_NAMES.search(value) for _, value in names)
    return any(ARTICLE_FURNITURE.search(value) for kind, value in names if kind != "id" or tag not in PROSE)


def walk(page: str) -> Iterator[tuple[str, str, bool, bool, bool, bool]]:
    """Pieces of text with their place: token, raw text, furniture, in an article, in a link, new block.

    Each block element also gives one piece without text, where it starts.

    Unclosed and wrongly nested elements are closed where the next block or the end of an outer
    element shows that they must have ended.
    """
    stack = [("", "", False, False)]  # name, token, furniture, article
    at, link, fresh = 0, False, True
    for m in MARKUP.finditer(page):
        if m.start() > at:
            _, token, furniture, article = stack[-1]
            yield token, page[at : m.start()], furniture, article, link, fresh
            fresh = False
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if name in INLINE:
            if name == "a":
                link = not m[2]
            elif name == "br":
                yield stack[-1][1], " ", stack[-1][2], stack[-1][3], link, fresh
                fresh = False
            continue
        fresh = True
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
            continue
        if name in EMPTY:
            continue
        while stack[-1][0] == "p" or stack[-1][0] == name == "li":
            stack.pop()
        _, parent, furniture, article = stack[-1]
        found = [(n[0].lower(), n[1] or n[2] or n[3]) for n in NAMES.findall(m[4])] if m[4] else []
        names = " ".join(value for _, value in found if value)
        furniture = (
            furniture or name in FURNITURE_TAGS or (name == "header" and not article)
            or bool(names and name not in ARTICLE and name not in ("html", "body") and _says_furniture(name, found, article))
        )
        stack.append((name, f"{parent}>{name}.{names}" if names else f"{parent}>{name}", furniture, article or name in ARTICLE))
        yield stack[-1][1], "", furniture, stack[-1][3], link, True
    if at < len(page):
        _, token, furniture, article = stack[-1]
        yield token, page[at:], furniture, article, link, fresh


def main_text(page: str, slots: frozenset[str] = frozenset()) -> str:
    """The blocks of the page's article, or of the whole page without one, less furniture and ``slots``.

    Outside an article a slot goes with all that it contains, inside one only its own text goes.
    """
    hidden: dict[str, bool] = {}
    blocks: list[tuple[bool, list[str]]] = []
    for token, text, furniture, article, _, fresh in walk(page):
        if not text:
            continue
        if fresh or not blocks or blocks[-1][0] != article:
            blocks.append((article, []))
        if token not in hidden:
            hidden[token] = token in slots or not article and any(token.startswith(s + ">") for s in slots)
        if not (furniture or hidden[token]):
            blocks[-1][1].append(text)
    has_article = any(article for article, _ in blocks)
    texts = (" ".join(html.unescape("".join(parts)).split()) for article, parts in blocks if article or not has_article)
    return "\n".join(t for t in texts if t)


def _count_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows: dict[tuple[str, str], list[int]] = {}
        for host, mark, page in zip(batch["host"], batch["mark"], batch["html"], strict=True):
            seen: dict[str, list] = {}
            for token, text, _, article, link, _ in walk(page):
                words = "".join(text.split())
                x = seen.setdefault(token, [0, 0, 0, 0, article])
                x[0] += len(words)
                x[1] += len(words) * link
                x[2] = crc32(words.encode("utf-8", "replace"), x[2])
                x[3] += not text
            mark1, mark2 = crc32(b"1%d" % mark), crc32(b"2%d" % mark)
            for token, (chars, links, digest, n, article) in seen.items():
                x = rows.setdefault((host, token), [0, 0, 0, 0, 0, 0, digest, digest])
                for i, value in enumerate((1, n * mark1, n * mark2, chars, links, int(article))):
                    x[i] += value
                x[6], x[7] = min(x[6], digest), max(x[7], digest)
        yield pd.DataFrame([(*k, *v) for k, v in rows.items()], columns=[c.split()[0] for c in TOKEN.split(", ")])


def furniture_slots(pages: DataFrame, min_pages: int = 5, max_link_share: float = 0.5) -> DataFrame:
    """For each host, the template slots that are furniture though their names may not say so.

    ``pages`` needs ``host``, ``html`` and ``mark``, a number for each page.  The occurrence vector
    of a token is summed up as two random projections, so partial sums from any number of tasks add
    up and no host's pages need to meet in one place.

    Where most article text of a host is the same on all its pages, these are copies of one article,
    and nothing inside it is furniture.  Neither is an article's main heading.
    """
    tokens = pages.select("host", "mark", "html").mapInPandas(_count_tokens, TOKEN)
    tokens = tokens.groupBy("host", "token").agg(
        *[F.sum(c).alias(c) for c in ("pages", "vector1", "vector2", "chars", "link_chars", "in_article")],
        F.min("first_text").alias("first_text"), F.max("last_text").alias("last_text"),
    ).where(F.col("pages") >= min_pages)
    tokens = keep(tokens, "page-tokens")
    vector = ["host", "pages", "vector1", "vector2"]
    classes = tokens.groupBy(*vector).agg(F.count("*").alias("size"))
    parent = tokens.select("host", F.col("token").alias("parent"), F.col("pages").alias("parent_pages"))
    placed = tokens.join(classes, vector).withColumn("parent", F.regexp_replace("token", ">[^>]*$", "")).join(
        parent, ["host", "parent"], "left"
    )
    template = (F.col("size") > 1) & (F.coalesce("parent_pages", "pages") >= F.col("pages")) & (F.col("chars") > 0)
    same = F.col("first_text") == F.col("last_text")
    links = F.col("link_chars") > max_link_share * F.col("chars")
    inside = F.col("in_article") > 0
    repeated = inside & same
    outer = F.when(template & ~inside & (same | links), F.col("token"))
    inner = F.when(template & repeated & ~F.col("token").rlike(r">h1(\.[^>]*)?$"), F.col("token"))
    slots = placed.groupBy("host").agg(
        F.collect_set(outer).alias("outer"), F.collect_set(inner).alias("inner"),
        F.sum(F.when(repeated, F.col("chars"))).alias("repeated"), F.sum(F.when(inside, F.col("chars"))).alias("all"),
    )
    return slots.select(
        "host", F.when(2 * F.col("repeated") <= F.col("all"), F.concat("outer", "inner")).otherwise(F.col("outer")).alias("slots")
    ).where(F.size("slots") > 0)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page; empty for a null or empty page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are left out.  Pages without a
    host are a host of their own.  Each row gives one row, with or without a ``page_id``.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots = [frozenset(s) if s is not None else frozenset() for s in batch["slots"]]
            text = [main_text(p, s) for p, s in zip(batch["html"], slots, strict=True)]
            yield batch[["page_id", "url"]].assign(text=text)

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1))
    rows = pages.select(
        # Text, because a column of numbers with gaps would pass through Python as inexact floats.
        F.col("page_id").cast("string").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"),
        host.alias("host"), F.xxhash64("page_id", "url").alias("mark"),
    )
    slots = keep(furniture_slots(rows), "page-slots")
    texts = rows.join(slots, "host", "left").select("page_id", "url", "html", "slots").mapInPandas(
        extract, "page_id string, url string, text string"
    )
    return texts.withColumn("page_id", F.col("page_id").cast("long"))


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(read_table(spark, source_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
