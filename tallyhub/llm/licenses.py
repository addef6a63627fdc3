"""Finds the licence of each file: from its own text, or from the nearest directory above.

Whole texts, the comment that a text opens with, paragraphs, sentences and lines are
compared with licence texts, standard notices and short statements by TF-IDF cosine.
Document frequencies are counted over all files and for all words. SPDX tags are taken
as they stand. A file that states no licence gets that of the nearest ancestor
directory that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from tallyhub.llm.words import LOWER_ASCII, utf8
from tallyhub.sources.sinks import run_dir, write_table

#: What licences are called, by SPDX identifier. A GNU licence without a version is open to all.
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0"),
    "GPL-1.0-or-later": ("GNU General Public License", "GPL"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL 3", "GPLv3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL 2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL 3", "LGPLv3"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL 2.0"),
    **{f"CC-{kind}-4.0": (f"CC {kind} 4.0", f"Creative Commons {title} 4.0 International Public License",
                          f"Creative Commons {title} 4.0 International License", f"{title} 4.0 International")
       for kind, title in (
           ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
           ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
}
_FORMS = ("Licensed under the {}.", "Released under the {}.", "Distributed under the {}.", "License: {}",
          "This project is licensed under the {}.", "This software is licensed under the {}.",
          "This work is licensed under the {}.", "This file is subject to the terms of the {}.")
_GNU_NOTICE = ("This program is free software; you can redistribute it and/or modify it under the terms of the {} "
               "as published by the Free Software Foundation; either version {} of the License, or (at your "
               "option) any later version.")
#: Paragraphs that files open with.
NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
           "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
           "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
           "subject to the following conditions:",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                  "except in compliance with the License. You may obtain a copy of the License at",
    "GPL-2.0": _GNU_NOTICE.format("GNU General Public License", "2"),
    "GPL-3.0": _GNU_NOTICE.format("GNU General Public License", "3"),
    "LGPL-2.1": _GNU_NOTICE.format("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("GNU Lesser General Public License", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
               "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}
RESERVED = "proprietary"
#: Which evidence counts first: tags, then texts of so many words, short statements, reserved rights.
_TAG, _TEXT, _STATEMENT, _RESERVES = range(4)
_TEXT_WORDS = 100
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([^a-z].*)?$"
THRESHOLD = 0.8
#: Different words that a task counts before it passes them on.
_HELD_WORDS = 200_000

#: Keeps letters, digits and non-ASCII characters; line ends stay, the rest becomes blanks.
_TO_TERMS = bytes(10 if c == 10 else LOWER_ASCII[c] if c >= 128 or chr(c).isalnum() else 32
                  for c in range(256))


_PARAGRAPH_END = re.compile(rb"\n[^0-9A-Za-z\x80-\xff]*\n")
#: Not after single letters, as in "v. 2.0".
_SENTENCE_END = re.compile(rb"(?<=[^\s.][^\s.][.!?])\s+")
_OPENING_COMMENT = re.compile(
    rb"(?:\s*(?:/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|'''.*?'''|\(\*.*?\*\)|(?:#|//|--|;|%)[^\n]*))+", re.S)
_ID = rb"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
_SPDX = re.compile(rb"SPDX-License-Identifier:[ \t]*(?!NONE\b|NOASSERTION\b)(" + _ID
                   + rb"(?:[ \t]+(?:AND|OR|WITH)[ \t]+" + _ID + rb")*)")


def terms_of(data: bytes) -> list[bytes]:
    return data.translate(_TO_TERMS).split()


def parts_of(data: bytes) -> set[bytes]:
    """What may state a licence: the text, its opening comment, paragraphs, sentences and lines, as terms."""
    opening = _OPENING_COMMENT.match(data)
    paragraphs = _PARAGRAPH_END.split(data)
    parts = [data, *([opening[0]] if opening else []), *paragraphs, *data.split(b"\n"),
             *(sentence for p in paragraphs for sentence in _SENTENCE_END.split(p))]
    return {b" ".join(terms_of(part)) for part in parts}


@lru_cache(maxsize=1)
def standard_templates() -> dict[str, tuple[str, ...]]:
    """Full texts, notices and short statements by SPDX identifier."""
    found: dict[str, tuple[str, ...]] = {RESERVED: ("All rights reserved.",)}
    for name, called in NAMES.items():
        text = package_files("tallyhub.llm") / "license_texts" / f"{name}.txt"
        found[name] = (*(c for c in called if len(c.split()) > 1), *(f.format(c) for c in called for f in _FORMS),
                       *([NOTICES[name]] if name in NOTICES else []),
                       *([text.read_text("utf-8")] if text.is_file() else []))
    return found


class Statements:
    """Licence statements as sparse vectors, given how many of ``files`` hold each of their words."""

    def __init__(self, templates: dict[str, tuple[str, ...]], frequency: dict[bytes, int], files: int,
                 threshold: float):
        self.threshold = threshold
        self._idf = {t: math.log((files + 1) / (n + 1)) + 1 for t, n in frequency.items()}
        self.markers = {b"spdx"}
        self._templates: list[tuple[str, int, frozenset[bytes]]] = []
        self._uses: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        for name, texts in templates.items():
            called = [frozenset(terms_of(c.encode())) for c in NAMES.get(name, ())]
            for text in texts:
                counts = Counter(terms_of(text.encode()))
                long = counts.total() >= _TEXT_WORDS
                # However alike the rest is, a short statement is about the licence that it names.
                needed = frozenset() if long else max(
                    (c for c in called if c <= counts.keys()), key=len, default=frozenset())
                rank = _RESERVES if name == RESERVED else _TEXT if long else _STATEMENT
                vector = {t: n * self._idf[t] for t, n in counts.items()}
                norm = math.sqrt(sum(w * w for w in vector.values()))
                for term, weight in vector.items():
                    self._uses[term].append((len(self._templates), weight / norm))
                self._templates.append((name, rank, needed))
                # A part without these words can't reach the threshold with the others. Rare ones sift best.
                left = 1.0
                for term in sorted(vector, key=lambda t: (-vector[t] ** 2 / (frequency[t] + 1), t)):
                    if left < threshold * threshold:
                        break
                    self.markers.add(term)
                    left -= (vector[term] / norm) ** 2

    def candidates(self, data: bytes) -> list[dict]:
        """The parts of a text that may reach the threshold, each with the statement most like it.

        ``shared`` is the product with that statement, ``squares`` the squared length of the
        part's vector without the words that no statement uses; those are in ``others``. Their
        weights are still unknown, but at least 1 each.
        """
        if self.markers.isdisjoint(terms_of(data)):
            return []
        found = [{"rank": _TAG, "name": b" ".join(tag.split()).decode(), "shared": 1.0, "squares": 1.0, "others": []}
                 for tag in set(_SPDX.findall(data))]
        for part in parts_of(data):
            counts = Counter(part.split())
            if self.markers.isdisjoint(counts):
                continue
            products: dict[int, float] = defaultdict(float)
            squares, least = 0.0, 0
            for term, n in counts.items():
                if term in self._idf:
                    weight = n * self._idf[term]
                    squares += weight * weight
                    for k, w in self._uses[term]:
                        products[k] += w * weight
                else:
                    least += n * n
            enough = self.threshold * math.sqrt(squares + least)
            likely = [(-shared, self._templates[k][0], self._templates[k][1]) for k, shared in products.items()
                      if shared >= enough and self._templates[k][2] <= counts.keys()]
            if likely:
                shared, name, rank = min(likely)
                found.append({"rank": rank, "name": name, "shared": -shared, "squares": squares, "others": [
                    {"word": t, "times": n} for t, n in counts.items() if t not in self._idf]})
        return found


_OTHER = pa.struct([("word", pa.binary()), ("times", pa.int64())])
_CANDIDATE = pa.struct([("rank", pa.int32()), ("name", pa.string()), ("shared", pa.float64()),
                        ("squares", pa.float64()), ("others", pa.list_(_OTHER))])


def word_frequencies(files: DataFrame, text: str = "text") -> DataFrame:
    """In how many files each ``word`` occurs, as ``n``; the empty word stands for all files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for data in batch.column(0):
                counts.update({b"", *terms_of(data.as_py())})
                if len(counts) > _HELD_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return (files.select(utf8(text).alias("data")).mapInArrow(run, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _most_alike(candidates: DataFrame, frequency: DataFrame, files: int, threshold: float) -> DataFrame:
    """Per ``__row``, the ``__best`` of its ``__parts`` that reach the threshold: by rank, cosine and name."""
    parts = candidates.select("__row", F.posexplode("__parts").alias("at", "part")).select("__row", "at", "part.*")
    # Parts of known words only need no look-up, and would all meet under one empty key.
    known = parts.where(F.size("others") == 0).select("__row", "rank", "name", "shared", "squares")
    weight = F.col("other.times") * (F.log((F.lit(files) + 1) / (F.col("n") + 1)) + 1)
    looked_up = (parts.where(F.size("others") > 0)
                 .select("__row", "at", "rank", "name", "shared", "squares", F.explode("others").alias("other"))
                 .join(frequency, F.col("other.word") == F.col("word"))
                 .groupBy("__row", "at", "rank", "name", "shared", "squares").agg(F.sum(weight * weight).alias("more"))
                 .select("__row", "rank", "name", "shared", (F.col("squares") + F.col("more")).alias("squares")))
    cosine = F.col("shared") / F.sqrt("squares")
    return (known.unionByName(looked_up).where(cosine >= threshold)
            .groupBy("__row").agg(F.min(F.struct("rank", (-cosine).alias("less"), "name")).alias("__best")))


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text",
                  templates: dict[str, tuple[str, ...]] | None = None,
                  threshold: float = THRESHOLD) -> DataFrame:
    """``files`` without ``text``, and the columns ``own_license``, ``similarity``, ``license``,
    ``license_from``.

    ``license_from`` is ``file``, or the directory whose licence file decides, or
    NULL without a licence. Within a file and among the licence files of a directory,
    SPDX tags count before licence texts, those before short statements, and reserved
    rights last; then the most similar, then the first by name. A NULL path inherits
    nothing; NULL and empty texts state nothing. Repeated rows are judged each.
    """
    templates = templates or standard_templates()
    folder = run_dir(files.sparkSession, "licenses")
    frequency = write_table(word_frequencies(files, text), f"{folder}/words")
    words = {b"", *(t for texts in templates.values() for x in texts for t in terms_of(x.encode()))}
    used = files.sparkSession.createDataFrame([(w,) for w in sorted(words)], "word binary")
    counts = {bytes(r.word): r.n for r in frequency.join(used, "word", "left_semi").collect()}
    n_files = counts.pop(b"", 0)
    statements = Statements(templates, {w: counts.get(w, 0) for w in words if w}, n_files, threshold)
    made = ("own_license", "similarity", "license", "license_from")
    others = [c for c in files.columns if c != text and c not in made]
    narrow = files.select(*others, utf8(text).alias("__data"))
    schema = T.StructType([*narrow.schema.fields[:-1],
                           T.StructField("__parts", from_arrow_type(pa.list_(_CANDIDATE)))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statements.candidates(data.as_py()) for data in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.list_(_CANDIDATE))], names=schema.names)

    # Written, as the numbers of the rows must be the same each time they are read.
    judged = write_table(narrow.mapInArrow(run, schema).withColumn("__row", F.monotonically_increasing_id()),
                         f"{folder}/files")
    best = _most_alike(judged.where(F.size("__parts") > 0), frequency, n_files, threshold)
    own = judged.join(best, "__row", "left").select(
        *others, F.col("__best.rank").alias("__rank"), F.col("__best.name").alias("own_license"),
        F.least(F.lit(1.0), -F.col("__best.less")).alias("similarity"),
        F.regexp_extract(F.col(path), r"^(?s:(.*))/[^/]*$", 1).alias("__dir"))
    named = F.regexp_extract(F.col(path), r"([^/]*)$", 1)
    grants = (own.where(named.rlike(LICENSE_FILE) & F.col("own_license").isNotNull())
              .groupBy(F.col("__dir").alias("above"))
              .agg(F.min(F.struct("__rank", -F.col("similarity"), F.col(path), "own_license"))
                   .own_license.alias("granted")))
    parts = F.split("__dir", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)),
                            lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (own.select("__dir").where("__dir is not null").distinct()
               .select("__dir", F.explode(F.array_distinct(ancestors)).alias("above"))
               .join(grants, "above").groupBy(F.col("__dir").alias("__below"))
               .agg(F.max(F.struct(F.length("above"), "above", "granted")).alias("__near")))
    return own.join(nearest, F.col("__dir") == F.col("__below"), "left").select(
        *others, "own_license", "similarity", F.coalesce("own_license", "__near.granted").alias("license"),
        F.when(F.col("own_license").isNotNull(), "file").otherwise(F.col("__near.above")).alias("license_from"))
