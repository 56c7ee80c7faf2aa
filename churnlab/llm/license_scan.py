"""Find the licence of each file: by its own notices, else from the nearest directory above it.

Lines that speak of a licence, the paragraphs around them, the comment at the top of a file and
whole licence files are compared with known notices, headers and licence texts by the cosine of
sparse TF-IDF vectors; SPDX identifiers are read as they stand.  Files without a notice take the
licence file of their nearest ancestor directory.  All steps on files are joins and groupings of
DataFrames.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License "
    "as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
)
#: Licence identifier, the words a notice must have to name it, and a usual notice or header.
NOTICES = [
    ("Apache-2.0", "apache 2", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "apache 2", "Apache License 2.0"),
    (
        "Apache-2.0",
        "apache 2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES '
        "OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    ("MIT", "mit", "Released under the MIT License"),
    ("MIT", "mit", "The MIT License (MIT)"),
    ("BSD-3-Clause", "bsd", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "bsd 3", "BSD 3-Clause License"),
    ("BSD-2-Clause", "bsd 2", "BSD 2-Clause License"),
    ("ISC", "isc", "ISC License"),
    ("MPL-2.0", "mozilla 2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "mozilla 2", "Mozilla Public License Version 2.0"),
]
for _name, _kind, _version in (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
):
    _words = f"{_kind} public {_version}".lower().replace(".", " ")
    NOTICES += [
        (_name, _words, f"This work is licensed under the GNU {_kind} Public License, version {_version}"),
        (_name, _words, f"GNU {_kind} Public License version {_version}"),
        (_name, _words, _GNU.format(_kind, _version)),
        (_name, f"{_name[:-4]} {_version}".lower().replace(".", " "), f"Licensed under the {_name[:-4]} v{_version} license"),
    ]
_CC = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
for _name in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    _long = "-".join(_CC[_part] for _part in _name.split("-"))
    NOTICES += [
        (f"CC-{_name}-4.0", f"cc {_name} 4".lower().replace("-", " "), f"Licensed under CC {_name} 4.0"),
        (f"CC-{_name}-4.0", f"{_long} 4".lower().replace("-", " "), f"Creative Commons {_long} 4.0 International License"),
    ]
#: Least cosine with a notice or header, and with a whole licence text.
LEAST_COSINE = 0.6
LEAST_TEXT_COSINE = 0.7
NOTICE_LINE = r"(?i)licen[cs]e|copyright|spdx"
SPDX = r"(?i)spdx-license-identifier:\s*(\(?[a-z0-9][a-z0-9.+-]*(?:\)?\s+(?:and|or|with)\s+\(?[a-z0-9][a-z0-9.+-]*)*\)?)"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?(?<!\.(c|cc|cpp|cs|go|h|java|js|kt|php|py|rb|rs|sh|ts))$"
#: The first character after the comments at the top of a file, and the gap between paragraphs.
AFTER_HEADER = r"(?m)^(?![ \t]*(?:#|//|/\*|\*|--|;|%|<!--|\r?$))."
GAP = r"\n[\s#/*;%-]*\n"
#: Stretches of a line, in words before and after one that speaks of a licence, also compared alone.
STRETCHES = ((4, 0), (8, 0), (0, 7), (0, 9), (4, 3))
#: Keys over which the files with one notice are spread.
NOTICE_SHARES = 16


def known_texts() -> list[tuple[str, str]]:
    """Identifier and full text of each licence that comes with the library."""
    found = [f for f in resources("churnlab.llm.licence_texts").iterdir() if f.name.endswith(".txt")]
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in found)


def _templates(notices: list[tuple[str, str, str]]) -> tuple[list[tuple], list[tuple], float]:
    """Known texts (template, license, least cosine, words needed), their terms, and the rarest term's weight.

    A term has its inverse document frequency and, for each template with it, the number, the
    weight in the template's unit vector and whether the licence is named by it.
    """
    known = [(*n, LEAST_COSINE) for n in notices] + [(name, "", text, LEAST_TEXT_COSINE) for name, text in known_texts()]
    counts = [Counter(re.findall(r"[^\W\d_]+|\d+", text.lower())) for _, _, text, _ in known]
    seen = Counter(term for c in counts for term in c)
    idf = {term: math.log((len(known) + 1) / (n + 1)) + 1 for term, n in seen.items()}
    uses: dict[str, list[tuple[int, float, int]]] = {term: [] for term in seen}
    for i, (c, (_, words, _, _)) in enumerate(zip(counts, known)):
        weights = {term: (1 + math.log(n)) * idf[term] for term, n in c.items()}
        length = math.hypot(*weights.values())
        for term, w in weights.items():
            uses[term].append((i, w / length, int(term in words.split())))
    templates = [(i, name, least, len(set(words.split()))) for i, (name, words, _, least) in enumerate(known)]
    return templates, [(term, idf[term], uses[term]) for term in seen], math.log(len(known) + 1) + 1


def _similar(passages: DataFrame, notices: list[tuple[str, str, str]]) -> DataFrame:
    """passage, license and similarity of the known texts close to each of ``passages`` (passage, line, words)."""
    spark = passages.sparkSession
    templates, terms, rarest = _templates(notices)
    terms = spark.createDataFrame(terms, "term string, idf double, uses array<struct<template:int,v:double,named:int>>")
    templates = spark.createDataFrame(templates, "template int, license string, least double, needed int")

    at = F.filter(F.sequence(F.lit(1), F.size("terms")), lambda i: F.element_at("terms", i).rlike("licen[cs]e"))

    def stretches(before: int, after: int) -> Column:
        return F.transform(at, lambda i: F.slice("terms", F.greatest(i - before, F.lit(1)), F.least(i - 1, F.lit(before)) + after + 1))

    whole = F.array("terms")
    pieces = (
        passages.select("passage", "line", F.regexp_extract_all(F.lower("words"), F.lit(r"\p{L}+|\p{N}+"), F.lit(0)).alias("terms"))
        .where(F.size("terms") > 0)
        .select("passage", F.posexplode(F.when(F.col("line"), F.array_distinct(F.concat(whole, *(stretches(*s) for s in STRETCHES)))).otherwise(whole)).alias("piece", "terms"))
    )
    counts = pieces.select("passage", "piece", F.explode("terms").alias("term")).groupBy("passage", "piece", "term").agg(F.count(F.lit(1)).alias("tf"))
    weight = (1 + F.log("tf")) * F.coalesce("idf", F.lit(rarest))
    # Template -1 is the piece itself: its product is the squared length.
    itself = F.array(F.struct(F.lit(-1).alias("template"), F.col("w").alias("v"), F.lit(0).alias("named")))
    return (
        counts.join(F.broadcast(terms), "term", "left")
        .select("passage", "piece", weight.alias("w"), "uses")
        .select("passage", "piece", "w", F.explode(F.when(F.col("uses").isNull(), itself).otherwise(F.concat("uses", itself))).alias("use"))
        .groupBy("passage", "piece", "use.template")
        .agg(F.sum(F.col("w") * F.col("use.v")).alias("product"), F.sum("use.named").alias("named"))
        .groupBy("passage", "piece")
        .agg(F.sqrt(F.max(F.when(F.col("template") == -1, F.col("product")))).alias("length"), F.collect_list(F.struct("template", "product", "named")).alias("found"))
        .select("passage", "length", F.inline("found"))
        .join(F.broadcast(templates), "template")
        .select("passage", "license", F.round(F.col("product") / F.col("length"), 6).alias("similarity"), "least", "named", "needed")
        .where("similarity >= least and named = needed")
        .select("passage", "license", "similarity")
    )


def scan_licenses(files: DataFrame, notices: list[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """doc_id, path, license, similarity, license_from and identifier for every row of ``files`` (doc_id, path, text).

    license_from is the file's own path, or that of the licence file it inherits from; all are
    null where neither is found.  identifier is the SPDX identifier as it is written, which also
    tells GPL-3.0-only from GPL-3.0-or-later; it is null where the licence comes from other words.  An SPDX identifier or a licence file's whole text goes
    before single notices; of equally similar ones the first by name wins.  A licence file that
    is not recognised also ends the search above it.  Of several licence files in a directory
    the first recognised one by path counts.  Null texts have no notice.  A row with a null
    path has its own text's licence, with a null license_from, and inherits nothing.  Rows that repeat a path share the best notice of its texts.  Other columns are
    ignored; an empty table gives no rows.
    """
    # Files without a path are told apart by their text.
    file = F.coalesce(F.concat(F.lit("path "), "path"), F.concat(F.lit("text "), F.sha2("text", 256)))
    files = files.select("doc_id", "path", "text", file.alias("file"))
    is_licence = F.coalesce(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE), F.lit(False))

    def passages(texts: Column, line: bool, rank: int) -> Column:
        speaking = F.filter(texts, lambda t: t.rlike(NOTICE_LINE))
        return F.transform(speaking, lambda t: F.struct(F.lit(rank).alias("rank"), F.lit(line).alias("line"), t.alias("words")))

    speaking = files.where(F.col("text").rlike(NOTICE_LINE))
    blocks = F.array_distinct(F.concat(F.split("text", GAP), F.slice(F.split("text", AFTER_HEADER, 2), 1, 1)))
    whole = F.when(is_licence, F.array("text")).otherwise(F.array().cast("array<string>"))
    found = F.concat(passages(F.split("text", "\n"), True, 1), passages(blocks, False, 1), passages(whole, False, 0))
    own = speaking.select("file", F.inline(found)).withColumn("passage", F.sha2(F.concat(F.col("line").cast("string"), "words"), 256))
    # Equal passages are compared once, however many files carry them.
    distinct = own.groupBy("passage").agg(F.first("line").alias("line"), F.first("words").alias("words"))
    stated = speaking.select("file", F.lit(0).alias("rank"), F.regexp_extract("text", SPDX, 1).alias("identifier")).where("identifier <> ''")
    license_name = F.regexp_replace("identifier", r"(?i)-only\b|-or-later\b|\+", "")
    stated = stated.select("file", "rank", license_name.alias("license"), F.lit(1.0).alias("similarity"), "identifier")
    # A notice may stand in a third of all files, so its files are spread over several keys.
    share = F.pmod(F.xxhash64("file"), F.lit(NOTICE_SHARES)).cast("int").alias("share")
    known = _similar(distinct, notices).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(NOTICE_SHARES - 1))))
    noticed = own.select("file", "rank", "passage", share).join(known, ["passage", "share"])
    noticed = noticed.select("file", "rank", "license", "similarity", F.lit(None).cast("string").alias("identifier")).union(stated)
    noticed = noticed.groupBy("file").agg(F.min(F.struct("rank", (-F.col("similarity")).alias("s"), "license", "identifier")).alias("best"))
    noticed = noticed.select("file", "best.license", (-F.col("best.s")).alias("similarity"), "best.identifier")

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    licensed = files.where(is_licence).select("path", "file").distinct().join(noticed, "file", "left").groupBy(folder.alias("above"))
    licensed = licensed.agg(F.min(F.struct(F.col("license").isNull().alias("unknown"), "path", "license", "similarity", "identifier")).alias("given"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        files.where("path is not null")
        .select(folder.alias("folder"))
        .distinct()
        .select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .groupBy("folder")
        .agg(F.max_by("given", F.length("above")).alias("given"))
    )
    return (
        files.select("doc_id", "path", "file", folder.alias("folder"))
        .join(noticed, "file", "left")
        .join(inherited, "folder", "left")
        .select(
            "doc_id",
            "path",
            F.coalesce("license", "given.license").alias("license"),
            F.coalesce("similarity", "given.similarity").alias("similarity"),
            F.when(F.col("license").isNotNull(), F.col("path")).when(~F.col("given.unknown"), F.col("given.path")).alias("license_from"),
            F.when(F.col("license").isNotNull(), F.col("identifier")).otherwise(F.col("given.identifier")).alias("identifier"),
        )
    )
