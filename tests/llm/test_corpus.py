"""The corpus operators against brute force on small tables with odd rows.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parcelkit.llm import decontaminate, licenses, neardup, perplexity, pii, quality, secrets, subwords, templates, warc, work

DOCS = "doc_id long, text string, lang string, source string, spans string"
CARD = "4111 1111 1111 1111"


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def docs(spark, texts):
    """A documents table with a column whose name some operators use for their results."""
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "s", "x") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "é" * 5000, "same text here", "same text here"]


def test_secrets_keep_rule_matches_and_add_random_strings(spark):
    random_key = "q7Zk2VbX9mTr4LwPc8HsYd3N"
    texts = [*ODD, 'Token: "abcdEFGH12"', "AKIA" + "A1" * 6 + " " + "0f" * 16, f"é {random_key} end", "password=short"]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(docs(spark, texts)).collect()}
    assert all(got[i] == [] for i in range(len(ODD)))
    assert got[7] == [("assign", 0, 18)]
    assert got[8] == [("access", 0, 16), ("hex", 17, 49)]
    assert got[9] == [("entropy", 2, 26)]
    assert got[10] == []


def test_window_entropy_matches_counting(spark):
    rng = random.Random(3)
    values = ["aabbccddeeffgghh0123456789", "short", "a" * 8, "aaaaaaaab", "".join(rng.choices("abcde", k=700)) + "01234567"]
    table = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r[0] for r in table.select(secrets.window_entropy(F.col("value"), 8, block=20)).collect()]

    def bits(w):
        return -sum(w.count(c) / 8 * np.log2(w.count(c) / 8) for c in set(w))

    want = [max((bits(v[i : i + 8]) for i in range(len(v) - 7)), default=0) for v in values]
    assert got == pytest.approx(want)


def test_secrets_in_very_long_strings(spark):
    """An unbroken string of a million characters takes seconds, so it can't hold up a task."""
    rng = random.Random(4)
    image = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWabcdefghijklmnopqrstuvw0123456789+/", k=1_000_000))
    texts = [image, "ab/" * 300_000, "a" * 1_000_000]
    start = time.monotonic()
    got = [[(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == [[("entropy", 0, 1_000_000)], [], [("hex", 0, 1_000_000)]]
    assert time.monotonic() - start < 60


def test_personal_data_is_found_and_redacted(spark):
    texts = [*ODD, f"mail a.b@mail.example.com or {CARD}.", "ip 10.0.0.255 not 10.0.0.256", "+1 (202) 555-0101", "4111 1111 1111 1112"]
    out = {r.doc_id: r for r in pii.redact(docs(spark, texts)).collect()}
    assert [out[i].text for i in range(len(ODD))] == ODD
    assert out[7].text == "mail <EMAIL> or <CARD>."
    assert out[8].text.startswith("ip <IP> not ")
    assert out[9].text == "<PHONE>"
    assert out[0].spans == "x"
    assert pii.redact(docs(spark, []).limit(0)).count() == 0


def test_trees_find_layouts_that_no_rule_knows(spark):
    rng = random.Random(8)
    number = lambda n: "".join(rng.choices("123456789", k=n))
    texts = []
    for i in range(300):
        texts.append(f"call +1 {number(3)} {number(3)} {number(4)} or write to {words(1, i)}@{words(1, 900 + i)}.com, ip 10.0.{i % 250}.7")
    asked = [
        "Ring (202) 555-0101 today", "jo.doe [at] example [dot] com +1 202 555 0199", "on 2025-01-11 we sold 20250111 pieces",
        "version 10.20.300.4000",
    ]
    proposed = pii.propose(docs(spark, [*asked, *texts]))
    found = pii.select_spans(proposed, pii.fit_scorer(proposed)).where("doc_id < 4").orderBy("doc_id").collect()
    assert [[(s.kind, s.value) for s in r.personal_data] for r in found] == [
        [("phone", "(202) 555-0101")],
        [("email", "jo.doe [at] example [dot] com"), ("phone", "+1 202 555 0199")],
        [], [],
    ]


def test_trees_learn_from_every_match(spark):
    """A few addresses of machines teach the trees their layout, however many mail addresses there are beside them."""
    mails = [" ".join(f"u{i}.{k}@mail.example.com" for k in range(1000)) for i in range(60)]
    rare = [f"from 10.20.{i}.7 to here" for i in range(8)]
    scorer = pii.fit_scorer(pii.propose(docs(spark, [*mails, *rare])))
    assert {"email", "ip"} <= scorer.thresholds.keys()


def brute_repeats(text: str) -> int:
    w = text.split()
    grams = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    return len({k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(i, i + 5)})


def test_quality_measures_and_boilerplate(spark):
    common = "subscribe to our letter"
    bodies = [f"{words(30, i)}\n{common}" for i in range(30)]
    texts = [*ODD, "a b c d e a b c d e f g h i j", *bodies]
    table = docs(spark, texts)
    got = {r.doc_id: r for r in quality.apply_rules(table).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert (got[i].n_words, got[i].n_repeat_words) == (len((t or "").split()), brute_repeats(t or "")), i
    assert not any(got[i].kept for i in range(8)) and all(got[i].kept for i in range(8, len(texts)))
    clean = quality.clean_documents(table).collect()
    assert {r.doc_id for r in clean} == set(range(8, len(texts)))
    assert not any(common in r.text for r in clean)


def test_boilerplate_limit_does_not_rise_with_the_source(spark):
    texts = [f"{words(6, i)}\nsubscribe to our letter" for i in range(25)] + [words(6, 100 + i) for i in range(2600)]
    got = quality.boilerplate_lines(docs(spark, texts)).collect()
    assert sorted(r.doc_id for r in got) == list(range(25))


def test_boilerplate_counts_documents_that_share_many_lines(spark):
    menu = "\n".join(words(3, 900 + i) for i in range(20))
    copies = [words(20, 1) + "\n" + words(20, 2)] * 30
    got = quality.boilerplate_lines(docs(spark, [f"{menu}\n{words(6, i)}" for i in range(30)] + copies)).collect()
    assert sorted(r.doc_id for r in got) == [i for i in range(30) for _ in range(20)]


def test_licenses_follow_ordered_rules(spark):
    texts = [*ODD, "Text.\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0. All rights reserved.", "A licence nobody knows."]
    got = {r.doc_id: (r.licenses, r.license_sentences) for r in licenses.find_licenses(docs(spark, texts)).collect()}
    assert all(got[i][0] == [] for i in range(len(ODD)))
    assert got[7][0] == ["MIT"]
    assert got[8][0] == ["CC-BY-NC-4.0", "all-rights-reserved"]
    assert got[9] == ([], ["unknown"])


NOTICES = {
    "Apache-2.0": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.""",
    "AGPL-3.0-or-later": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU Affero General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.""",
    "LGPL-2.1-only": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; version 2.1 of the License.""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
}


def test_standard_notices_are_recognised(spark):
    rows = licenses.find_licenses(docs(spark, [f"Some words\n\n{t}\n" for t in NOTICES.values()])).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [[name] for name in NOTICES]
    assert rows[0].license_sentences[:3] == ["apache2-header", "apache2-use", "apache2-copy"]


def test_near_duplicates_match_all_pairs(spark):
    base = words(80, 1)
    near = [" ".join(w if k != 7 * i else "changed" for k, w in enumerate(base.split())) for i in range(1, 9)]
    texts = [*ODD, base, base.upper(), *near, *[words(60, 100 + i) for i in range(20)], base + " " + words(80, 5)]
    got = {r.doc_id: r for r in neardup.group_duplicates(docs(spark, texts), forest=neardup.Forest(leaf=4)).collect()}
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(root))
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


@pytest.mark.parametrize("leaf", [4, 64])
def test_near_duplicates_among_documents_of_one_template(spark, leaf):
    """All documents share most of their text, and each has one partner that is just similar enough."""
    template = words(200, 1)
    texts = [f"{template} {words(8, 100 + i // 2)} {words(17, 500 + i)}" for i in range(60)]
    got = neardup.group_duplicates(docs(spark, texts), forest=neardup.Forest(leaf=leaf, block=16)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(60)}


def test_pipeline_drops_near_duplicates_from_a_similarity_of_four_fifths(spark):
    base = words(200, 1).split()
    near = ["changed" if k in (20, 60, 100, 140) else w for k, w in enumerate(base)]
    table = docs(spark, [" ".join(base), " ".join(near), words(200, 2)])
    assert sorted(r.doc_id for r in corpus_pipeline.near_duplicates(spark, table, "").collect()) == [0, 2]


def test_leaks_survive_edits(spark):
    item = words(40, 9)
    edited = item[:50] + "Z" + item[51:120] + item[122:]
    texts = [*ODD, f"{words(50, 2)} {item.upper()} x", f"é\n{edited}", words(300, 3), item[: len(item) // 2]]
    bench = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, " \n")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_leaks(docs(spark, texts), bench).collect()}
    assert got == {(7, 1): 0, (8, 1): 3}
    assert decontaminate.find_leaks(docs(spark, texts), bench.limit(0)).count() == 0


def fewest_edits(item: str, text: str) -> int:
    """Edits between ``item`` and the part of ``text`` most like it, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(text, 1):
            last, row[j] = row[j], min(last + (c != d), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_leaks_of_every_length_match_brute_force(spark):
    rng = random.Random(6)
    items = [(n, words(n, n).replace(" ", "")[:n]) for n in range(1, 61)]
    texts = []
    for n, item in items:
        for edits in range(4):
            copy = list(item)
            for at in sorted(rng.sample(range(n), min(edits, n)), reverse=True):
                copy[at : at + 1] = rng.choice(["", "z", copy[at] + "z"])
            texts.append(f"{words(3, 100 + n)} {''.join(copy)} {words(3, 200 + n)}")
    found = decontaminate.find_leaks(docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    want = {(d, n): fewest_edits(item, t) for d, t in enumerate(texts) for n, item in items if abs(d // 4 + 1 - n) < 2 or n < 6}
    got = {(r.doc_id, r.item_id): r.edits for r in found}
    assert {k: v for k, v in got.items() if k in want} == {k: v for k, v in want.items() if v <= int(0.08 * k[1])}
    for r in found:
        part = texts[r.doc_id][r.start : r.end]
        assert r.edits or part == items[r.item_id - 1][1]


def test_tokens_decode_to_the_text_and_repeat(spark):
    texts = [*ODD, "a  b ▁ c\n\n😀 ß\x00", words(500, 4)]
    run = lambda seed: {r.doc_id: r for r in subwords.encode_documents(docs(spark, texts), subwords.default_model(), seed=seed).collect()}
    a, b, c = run(0), run(0), run(1)
    assert all(r.lossless for r in a.values()) and a == b
    assert a[8].tokens != c[8].tokens
    model = subwords.SentencePieceProcessor(model_file=subwords.default_model())
    assert model.decode(a[8].tokens) == texts[8]


def test_sampled_segmentations_follow_their_probability():
    pieces = subwords.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 1.0)
    n = 20_000
    tokens, offsets = subwords.sample(pieces, ["the"] * n, np.arange(n, dtype=np.uint64) * np.uint64(7919))
    weight = dict(zip(pieces.ids.tolist(), pieces.weights.tolist(), strict=True))
    seen: dict[tuple, int] = {}
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        seen[tuple(tokens[a:b].tolist())] = seen.get(tuple(tokens[a:b].tolist()), 0) + 1
    first, second = sorted(seen, key=seen.get)[-2:]
    want = np.prod([weight[t] for t in first]) / np.prod([weight[t] for t in second])
    assert seen[first] / seen[second] == pytest.approx(want, rel=0.3, abs=0.01)


def test_perplexity_prefers_trusted_language(spark):
    texts = [*ODD, *[words(60, i) for i in range(60)], "##!! $$%% ##!! QQ" * 9]
    trusted = spark.range(7, 60).withColumnRenamed("id", "doc_id")
    got = {r.doc_id: r for r in perplexity.classify(docs(spark, texts), trusted).collect()}
    assert len(got) == len(texts) and got[0].perplexity is None and not got[0].kept
    assert np.mean([got[i].kept for i in range(7, 67)]) > 0.8 and not got[67].kept
    assert perplexity.classify(docs(spark, texts), trusted.limit(0)).where("kept").count() == 0


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def kneser_ney(texts):
    """Log probability of a text by the textbook recursion, with plain dictionaries."""
    pairs = Counter(p for t in texts if plain_words(t) for p in pairwise(["<s>", *plain_words(t), "</s>"]))
    before = Counter(right for _, right in pairs)

    def discount(counts):
        n = [sum(c == k for c in counts.values()) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        d = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
        return lambda c: [0, *(min(max(x, 0.05), k - 0.05) for k, x in enumerate(d, 1))][min(c, 3)]

    of_word, of_pair = discount(before), discount(pairs)
    total = sum(before.values())
    rest = sum(map(of_word, before.values())) / total / (len(before) + 1)
    follow = {}
    for (left, right), n in pairs.items():
        follow.setdefault(left, {})[right] = n

    def chance(left, right):
        alone = max(before[right] - of_word(before[right]), 0) / total + rest
        if left not in follow:
            return alone
        seen = follow[left]
        n, size = seen.get(right, 0), sum(seen.values())
        return (n - of_pair(n)) / size + sum(map(of_pair, seen.values())) / size * alone

    for left in [*follow, "never seen"]:
        assert sum(chance(left, w) for w in [*before, "never seen"]) == pytest.approx(1)
    return lambda t: [np.log(chance(*p)) for p in pairwise(["<s>", *plain_words(t), "</s>"])]


def test_perplexity_matches_the_textbook_model(spark):
    rng = random.Random(5)
    vocabulary = ["The", "the", "été", *(a + b for a in "abcdefghijklmnop" for b in "aeiouxyz")]
    prose = [" ".join(rng.choices(vocabulary, [1 / k for k in range(1, 132)], k=40)) for _ in range(40)]
    texts = [*ODD, *prose, "unknown words only", "a\u00a0b\x0bc"]
    table = docs(spark, texts).unionAll(docs(spark, texts[:8]).withColumn("doc_id", F.lit(None).cast("long")))
    model = perplexity.fit(docs(spark, prose[:30]))
    got = perplexity.score_documents(table, *model, shard_size=40).collect()
    score = kneser_ney(prose[:30])
    want = {i: np.exp(-np.mean(score(t))) if plain_words(t) else None for i, t in enumerate(texts)}
    assert len(got) == len(texts) + 8
    found = {r.doc_id: r.perplexity for r in got if r.doc_id is not None}
    assert found.keys() == want.keys()
    assert all(found[i] == (want[i] and pytest.approx(want[i], rel=1e-4)) for i in want)
    assert all(r.n_scored == len(plain_words(texts[r.doc_id])) for r in got if r.doc_id is not None)


def test_portions_leave_no_shuffle_files(spark, tmp_path):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {f.getName() for f in (files.apply(i) for i in range(files.size())) if f.getName().startswith("shuffle_")}

    def portions():
        for k in range(3):
            until = time.time() + 20
            while shuffled() - before and time.time() < until:
                time.sleep(0.1)
            left.append(shuffled() - before)
            yield spark.range(1000).groupBy((F.col("id") % 7 + 7 * k).alias("key")).count()

    before, left = shuffled(), []
    table = work.write_portions(portions(), str(tmp_path / "table"))
    assert left == [set()] * 3
    assert sorted(r.key for r in table.collect()) == list(range(21))


def test_packed_terms_take_less_room_than_plain_ones():
    terms = np.unique(np.random.default_rng(1).integers(0, 1 << 64, 50_000, np.uint64))
    packed = perplexity.pack_terms(terms)
    assert len(packed) < 6.8 * len(terms) and (perplexity.unpack_terms(packed, len(terms)) == terms).all()
    assert perplexity.unpack_terms(perplexity.pack_terms(terms[:0]), 0).size == 0


def test_threshold_separates_good_from_poor(spark):
    rows = [("en", float(i), True) for i in range(100)] + [("en", 96.5, False)] * 9 + [("de", 5.0, True)]
    got = perplexity.thresholds(spark.createDataFrame(rows, "lang string, perplexity double, good boolean"), (0.5, 0.95, 0.99))
    assert {r.lang: r.threshold for r in got.collect()} == {"en": 94.0, "de": 5.0}


PAGE = (
    '<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>'
    '<div class="ad">Buy</div><article><h1>A &amp; B</h1><p>one <b>two</b>\n three<br><p>{}</p>'
    '<div class="comments"><p>me too</p></div></article><footer>c</footer>'
)


def test_page_text_and_learnt_furniture(spark):
    bare = "<body><div class=q1>Read more of this</div><div class=q2><p>{}</p></div></body>"
    rows = [(1, "http://a.example/x", PAGE.format("four")), (2, None, None), (3, "http://a.example/y", "")]
    rows += [(10 + i, "http://b.example/%d" % i, bare.format(words(5, i))) for i in range(6)]
    got = {r.page_id: r.text for r in templates.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "A & B\none two three\nfour" and got[2] == got[3] == ""
    assert all(got[10 + i] == words(5, i) for i in range(6))


def test_template_finds_furniture_inside_articles(spark):
    """A repeated box whose class says nothing goes; headings and paragraphs stay, whatever their id."""
    page = (
        "<body><svg/><article><h1>Same title</h1><h2 id=related-work>Work {0}</h2><p id='social-history'>{1}</p>"
        "<div class=x7>Read on in our shop</div><div class='share-buttons'>Send {0}</div></article></body>"
    )
    rows = [(i or None, f"http://a.example/{i}", page.format(i, words(20, i)), "x") for i in range(8)]
    copies = [(100 + i, f"http://b.example/{i}", page.format(1, "one text"), "x") for i in range(8)]
    table = spark.createDataFrame([*rows, rows[1], *copies], "page_id long, url string, html string, text string")
    got = sorted((r.page_id or 0, r.text) for r in templates.extract_text(table).collect())
    want = [(i, f"Same title\nWork {i}\n{words(20, i)}") for i in (0, 1, 1, *range(2, 8))]
    assert got[:9] == want
    assert {t for _, t in got[9:]} == {"Same title\nWork 1\none text\nRead on in our shop"}
    assert templates.extract_text(table.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1" * 200
    rows = [(1, "http://a/1", long), (2, "http://a/2", long), (3, None, None), (4, "http://a/4", "x"), (5, "u\r\nv", "x"), (None, "http://a/6", long)]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    assert (got[1].record_type, got[1].refers_to, got[1].payload) == ("revisit", 2, None)
    assert got[2].payload == long and got[3].payload == "" and got[5].record_type == "response"
    assert got[1].payload_digest == hashlib.sha1(long.encode()).hexdigest()
    assert re.fullmatch("[0-9a-f]{40}", got[4].payload_digest)
    assert (got[None].record_type, got[None].payload) == ("response", long)


OPERATORS = {
    "quality": quality.apply_rules,
    "clean": quality.clean_documents,
    "groups": neardup.group_duplicates,
    "redact": pii.redact,
    "secrets": secrets.find_secrets,
    "licenses": licenses.find_licenses,
    "tokens": lambda df: subwords.encode_documents(df, subwords.default_model()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_repeated_rows_and_missing_keys(spark, name):
    """Equal rows get equal results, a row without a key does not disturb the others."""
    text = words(60, 3) + "\n" + words(40, 4)
    rows = [(2**60 + 1, text, None, None, "x"), (None, text + " end", "en", "s", None), (5, words(50, 8), "en", "s", "x")]
    plain = {r.doc_id: r for r in OPERATORS[name](spark.createDataFrame(rows[::2], DOCS)).collect()}
    got = OPERATORS[name](spark.createDataFrame([*rows, rows[0]], DOCS)).collect()
    assert set(plain) == {2**60 + 1, 5} <= {r.doc_id for r in got}
    assert all(r == plain[r.doc_id] for r in got if r.doc_id is not None)
