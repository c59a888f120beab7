"""Recognise software and content licences by their sentences, with column expressions only.

Texts are cut into sentences, each sentence is normalised and looked up among known licence
sentences, and the sequence of identifiers is matched against ordered rules.  A rule uses up the
sentences it matches, so the terms of one licence are not also reported as a shorter one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.work import read_table

# Identifier of each known sentence; case, punctuation and spacing do not count.
SENTENCES = {
    "Licensed under the Apache License, Version 2.0": "apache2",
    "Licensed under the Apache License, Version 2.0 (the \"License\")": "apache2-header",
    "You may not use this file except in compliance with the License": "apache2-use",
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "apache2-copy",
    "See the License for the specific language governing permissions and limitations under the License": "apache2-see",
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions":
        "mit-grant",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the Software": "mit-notice",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd-grant",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer": "bsd-source",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution": "bsd-binary",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd-endorse",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v": "mpl2",
    "Distributed under the Boost Software License, Version 1.0": "boost",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "This work is licensed under the GNU General Public License, version 3": "gpl3",
    "All rights reserved": "reserved",
}

# Licences in the order in which they are tried, each with its sentences in order.
RULES = [
    ("Apache-2.0", ["apache2-header", "apache2-use", "apache2-copy", "apache2-see"]),
    ("Apache-2.0", ["apache2-header"]),
    ("Apache-2.0", ["apache2"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc"]),
    ("MPL-2.0", ["mpl2"]),
    ("BSL-1.0", ["boost"]),
    ("Unlicense", ["unlicense"]),
    ("GPL-3.0-only", ["gpl3"]),
]

# The notices of these families differ only in the licence's name and version.
GNU = {"General": ("gpl", ["2", "3"]), "Lesser General": ("lgpl", ["2.1", "3"]), "Affero General": ("agpl", ["3"])}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _add_families() -> None:
    """Add the sentences and rules of the GNU and Creative Commons families."""
    for words, (name, versions) in GNU.items():
        terms = (
            f"you can redistribute it and/or modify it under the terms of the GNU {words} Public License as published "
            "by the Free Software Foundation"
        )
        SENTENCES[terms] = name
        for version in versions:
            this, later = f"version {version} of the License", "or (at your option) any later version"
            number = version.replace(".", "")
            SENTENCES.update({
                f"either {this}, {later}": f"later{number}", this: f"only{number}",
                f"{terms}, either {this}, {later}": f"{name}{number}-later", f"{terms}, {this}": f"{name}{number}-only",
            })
            full = f"{name.upper()}-{version if '.' in version else version + '.0'}"
            for ending, separate in (("or-later", "later"), ("only", "only")):
                RULES.append((f"{full}-{ending}", [name, f"{separate}{number}"]))
                RULES.append((f"{full}-{ending}", [f"{name}{number}-{separate}"]))
    for code, words in CREATIVE_COMMONS.items():
        for version, region in (("3.0", "Unported"), ("4.0", "International")):
            known = f"cc-{code.lower()}{version[0]}"
            SENTENCES[f"Licensed under CC {code} {version}"] = known
            SENTENCES[f"This work is licensed under a Creative Commons {words} {version} {region} License"] = known
            RULES.append((f"CC-{code}-{version}", [known]))


_add_families()
RULES.append(("all-rights-reserved", ["reserved"]))

# Sentences with one of these words are about terms of use, known or not.
TERMS = r"(?i)licen[cs]e|copyright|rights reserved|redistribut|permission is|permission notice|free software|unencumbered"
UNKNOWN = "unknown"


def normalise(sentence: Column) -> Column:
    """Lower-case words and digits with single spaces between."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentences(text: Column) -> Column:
    """Sentences of a text.

    A wrapped line goes on if the next one starts in lower case, with a bracket or in the middle of
    a licence's name.  An address belongs to the text before it, even after a blank line.  Comment marks at the start of lines, as in source files, are left out.
    """
    bare = F.regexp_replace(text, r"(?m)^[ \t]*+(?:/?[*#;]++|//+|--++)[ \t]*+", "")
    bare = F.regexp_replace(bare, r"(?<=[^\s.!?])\s++(?=https?://)", " ")
    name_goes_on = r"(?!\s*(?:Public )?License(?:,| as| along| for))"
    return F.split(bare, rf"(?<=[.!?:;])\s+|\n\s*\n|\n{name_goes_on}(?=\s*[^\s\p{{Ll}}(])")


def sentence_ids(text: Column, known: dict[str, str] = SENTENCES) -> Column:
    """Identifiers of the sentences about terms of use, in order; ``unknown`` for unlisted ones."""
    pairs = {normal: name for line, name in known.items() if (normal := _normal(line))}
    table = F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair])
    about = F.filter(sentences(text), lambda s: s.rlike(TERMS) | table[normalise(s)].isNotNull())
    ids = F.transform(about, lambda s: F.coalesce(table[normalise(s)], F.lit(UNKNOWN)))
    return F.when(text.rlike(TERMS), ids).otherwise(F.array().cast("array<string>"))


def _normal(line: str) -> str:
    return " ".join("".join(c if c.isalnum() else " " for c in line.lower()).split())


def match_rules(ids: Column, rules: list[tuple[str, list[str]]] = RULES) -> Column:
    """Licences whose sentences appear in order, with at most unknown sentences between them."""
    between = f"(?:{UNKNOWN} )*"
    table = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit("(?<= )" + between.join(f"{i} " for i in rule)).alias("pattern"))
        for name, rule in rules
    ])

    def apply(state: Column, rule: Column) -> Column:
        return F.when(
            F.regexp(state["left"], rule["pattern"]),
            F.struct(
                F.regexp_replace(state["left"], rule["pattern"], F.lit("- ")).alias("left"),
                F.concat(state["found"], F.array(rule["name"])).alias("found"),
            ),
        ).otherwise(state)

    line = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
    start = F.struct(line.alias("left"), F.array().cast("array<string>").alias("found"))
    found = F.aggregate(table, start, apply, lambda s: F.array_distinct(s["found"]))
    return F.when(F.size(ids) > 0, found).otherwise(F.array().cast("array<string>"))


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``license_sentences`` and ``licenses``; both empty for a null or empty text."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("license_sentences", sentence_ids(body)).withColumn(
        "licenses", match_rules(F.col("license_sentences"))
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences, licence sentences and the number of unknown ones for every document."""
    found = find_licenses(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.array_join("license_sentences", ",").alias("sentence_ids"),
        F.size(F.filter("license_sentences", lambda s: s == UNKNOWN)).cast("long").alias("n_unknown"),
    )
