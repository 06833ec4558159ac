"""Licence scans: a trained classifier of lines and wrapped passages, confirmed against notices of the licence it names."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.words import hash_words, mix, plain_words
from farelane.sources.tables import read_table

# Notices by which works name their licence: short ones, usual file headers and the paragraphs that grant it.
NOTICES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    "mit": (
        "Released under the MIT License.",
        "This software is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Distributed under the GPL v3 license.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ),
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "public-domain": (
        "Released under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
    "all-rights-reserved": ("All rights reserved.", "Copyright by the authors. All rights reserved.", "No part of this work may be reproduced without permission."),
}
UNKNOWN = "unknown"

# SPDX tags state their licences by identifier.
TAG = re.compile(
    rb"(?i)\bSPDX-License-Identifier:[ \t]*(\(*[a-z0-9][a-z0-9.+-]*\)*(?:[ \t]+(?-i:OR|AND|WITH)[ \t]+\(*[a-z0-9][a-z0-9.+-]*\)*)*)"
)
IDENTIFIERS = {
    "apache-2.0": r"apache-2\.0", "mit": r"mit(-0)?", "gpl": r"gpl-.*", "lgpl": r"lgpl-.*", "agpl": r"agpl-.*",
    "bsd": r"0bsd|bsd-.*", "mpl-2.0": r"mpl-2\.0.*", "cc-by": r"cc-by-\d.*", "cc-by-sa": r"cc-by-sa-\d.*",
    "cc-by-nc": r"cc-by-nc-\d.*", "public-domain": r"cc0-.*|unlicense|cc-pddc",
}

# Every notice holds one of these words; a passage reaches REACH words beyond them.
MARKS = frozenset(
    b"license licence licensed licenced copyright rights domain redistribute redistribution redistributions "
    b"permission permit gnu mozilla mpl cc cc0 reproduced software sublicense conditions disclaimer distribution".split()
)
# A name that goes on in the next line: "GNU / Lesser", "Attribution- / NonCommercial".
CUT_NAMES = frozenset((b"gnu", b"attribution"))
REACH = 12

# Hashed word n-grams of up to NGRAM words.
BUCKETS, NGRAM = 1 << 15, 3
# Paragraphs of the corpus that stand for text without a licence in training.
BACKGROUND = 1500
# Share of a notice's n-grams that a paragraph must hold to confirm a prediction.
CONFIRM = 0.6


def ngrams(words: list[bytes]) -> np.ndarray:
    """Distinct buckets of all runs of one to ``NGRAM`` words."""
    hashes = hash_words(words)
    runs = [hashes]
    for _ in range(1, NGRAM):
        if len(runs[-1]) > 1:
            runs.append(mix(runs[-1][:-1] ^ hashes[len(hashes) - len(runs[-1]) + 1 :]))
    return np.unique(np.concatenate(runs) % np.uint64(BUCKETS)).astype(np.int64)


class LicenceClassifier:
    """Multinomial logistic regression on sparse n-grams, with a class for everything else."""

    def __init__(self, classes: list[str], weights: np.ndarray, temperature: float):
        self.classes, self.weights, self.temperature = classes, weights, temperature
        self.notices = {family: [ngrams(plain_words(n.encode())) for n in notices] for family, notices in NOTICES.items()}

    def probabilities(self, rows: list[np.ndarray]) -> np.ndarray:
        return _softmax(_sums(self.weights, rows) / self.temperature)

    def classify(self, paragraphs: list[list[bytes]]) -> list[tuple[str, float] | None]:
        """(family, probability) of each paragraph, None for text without a licence.

        A licence that the classifier sees but that holds too little of any
        notice of its family comes back as ``unknown``.
        """
        rows = [ngrams(p) for p in paragraphs]
        found = []
        for paragraph, row, chances in zip(paragraphs, rows, self.probabilities(rows) if rows else ()):
            best = int(np.argmax(chances))
            family, chance = self.classes[best], float(chances[best])
            if family == UNKNOWN:
                found.append(None)
                continue
            if paragraph[-1] in CUT_NAMES:
                found.append((UNKNOWN, chance))
                continue
            held = max(np.isin(n, row, assume_unique=True).mean() for n in self.notices[family])
            # Little of any notice is prose that shares a word or two with one.
            found.append((family, chance) if held >= CONFIRM else (UNKNOWN, chance) if held >= CONFIRM / 2 and chance >= 0.5 else None)
        return found


def tagged_families(line: bytes) -> set[str]:
    """Families that a line's SPDX tags name; ``unknown`` for other identifiers."""
    families = set()
    for tag in TAG.findall(line):
        licences = re.sub(r"\bWITH\s+[^\s()]+|\b(OR|AND)\b|[()]", " ", tag.decode()).lower().split()
        for name in licences:
            families.add(next((f for f, pattern in IDENTIFIERS.items() if re.fullmatch(pattern, name)), UNKNOWN))
    return families


def marked_passages(lines: list[list[bytes]]) -> Iterator[tuple[int, range, list[bytes]]]:
    """(line of the first licence word, all lines, words) of what stands around licence words, read across line ends.

    A passage stays within its paragraph, which ends at a line without words.
    Lines that are a passage of their own are left out.
    """
    marked = [i for i, line in enumerate(lines) if not MARKS.isdisjoint(line)]
    end = 0
    for at in marked:
        if at < end:
            continue
        start = end = at
        while start and lines[start - 1]:
            start -= 1
        while end < len(lines) and lines[end]:
            end += 1
        words = [(word, i) for i in range(start, end) for word in lines[i]]
        marks = [k for k, (word, _) in enumerate(words) if word in MARKS]
        cuts = [0, *(k for k in range(1, len(marks)) if marks[k] - marks[k - 1] > 2 * REACH), len(marks)]
        for a, b in zip(cuts, cuts[1:]):
            first, last = marks[a], marks[b - 1]
            passage, owners = zip(*words[max(0, first - REACH) : last + REACH + 1])
            if list(passage) != lines[words[first][1]]:
                yield words[first][1], range(owners[0], owners[-1] + 1), list(passage)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _sums(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    """Weights of each row's n-grams, summed and scaled by the row's length; row 0 of the weights is the base."""
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    sums = np.add.reduceat(weights[np.concatenate(rows) + 1], np.cumsum(sizes) - sizes, axis=0)
    return weights[0] + sums / np.sqrt(sizes)[:, None]


def train_classifier(background: list[str], seed: int = 7) -> LicenceClassifier:
    """Fit on notices, whole and in variations, against paragraphs that name no licence.

    Variations leave out words, and put words of the background around a
    notice. A fifth of the rows is kept to set the temperature that makes
    probabilities match how often predictions are right.
    """
    random = np.random.default_rng(seed)
    classes = [*NOTICES, UNKNOWN]
    prose = [w for w in (plain_words(t.encode()) for t in background) if w]
    rows, labels = [], []
    for label, notices in enumerate(NOTICES.values()):
        for notice in notices:
            words = plain_words(notice.encode())
            for copy in range(240 // len(notices)):
                kept = [w for w in words if copy == 0 or random.random() > 0.08]
                extra = prose[random.integers(len(prose))] if prose and copy % 3 == 1 else []
                at, n = random.integers(len(extra) + 1), int(random.integers(1, 12))
                rows.append(ngrams([*extra[max(0, at - n) : at], *(kept or words), *extra[at : at + n]]))
                labels.append(label)
    rows += [ngrams(words) for words in prose]
    labels += [len(NOTICES)] * len(prose)
    y = np.eye(len(classes))[labels]
    order = random.permutation(len(rows))
    test, fit = order[: len(rows) // 5], order[len(rows) // 5 :]
    x = [rows[i] for i in fit]
    sizes = np.fromiter(map(len, x), np.int64, len(x))
    flat, scale = np.concatenate(x) + 1, np.repeat(1 / np.sqrt(sizes), sizes)
    owner = np.repeat(np.arange(len(x)), sizes)
    used, place = np.unique(flat, return_inverse=True)
    by_gram = np.argsort(place, kind="stable")
    starts = np.searchsorted(place[by_gram], np.arange(len(used)))
    weights = np.zeros((BUCKETS + 1, len(classes)))
    speed, size = np.zeros((len(used) + 1, len(classes))), np.zeros((len(used) + 1, len(classes)))
    at = np.append(0, used)
    for step in range(1, 61):  # Adam on all rows at once
        error = _softmax(_sums(weights, x)) - y[fit]
        slope = np.add.reduceat((error[owner] * scale[:, None])[by_gram], starts, axis=0)
        slope = np.vstack([error.sum(axis=0), slope]) / len(x) + 1e-5 * weights[at]
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        weights[at] -= 0.2 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    scores, truth = _sums(weights, [rows[i] for i in test]), y[test]
    loss = lambda t: -np.log((_softmax(scores / t) * truth).sum(axis=1) + 1e-12).mean()
    return LicenceClassifier(classes, weights.astype(np.float32), min(np.geomspace(0.25, 8, 31), key=loss))


def background_paragraphs(documents: DataFrame, limit: int = BACKGROUND, text_column: str = "text") -> list[str]:
    """Up to ``limit`` paragraphs, chosen by hash, that don't speak of licences or rights."""
    paragraphs = documents.select(F.explode(F.split(text_column, "\n")).alias("text")).where(
        "length(trim(text)) > 0 AND NOT text RLIKE '(?i)licen[sc]e|copyright|rights reserved|public domain|redistribut'"
    )
    return [r.text for r in paragraphs.orderBy(F.xxhash64("text"), "text").limit(limit).collect()]


def scan_licences(
    documents: DataFrame, classifier: LicenceClassifier, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, licences) per document; ``licences`` lists line, family and probability of each licence notice.

    Lines are judged alone, and so are passages around licence words: they find
    notices that are wrapped over lines or stand within long ones, and are
    listed by the line of their first licence word. SPDX tags are read as
    stated. A NULL, empty or blank text names no licence. Other columns are
    ignored and repeated rows are scanned again.
    """
    shared = documents.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64())]))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                places, paragraphs = [], []
                found: list[dict] = [{} for _ in range(part.num_rows)]
                for row, text in enumerate(part.column(1).cast(pa.binary()).to_pylist()):
                    contents = (text or b"").split(b"\n")
                    lines = [plain_words(content) for content in contents]
                    for line, words in enumerate(lines):
                        if b"spdx" in words:
                            found[row] |= {(line, family): 1.0 for family in tagged_families(contents[line])}
                            words = lines[line] = plain_words(TAG.sub(b" ", contents[line]))
                        if words:
                            places.append((row, line, None))
                            paragraphs.append(words)
                    for line, around, words in marked_passages(lines):
                        places.append((row, line, around))
                        paragraphs.append(words)
                for (row, line, around), licence in zip(places, shared.value.classify(paragraphs)):
                    if not licence or around and licence[0] == UNKNOWN:
                        continue
                    family, chance = licence
                    if around:  # it settles what its lines alone left unknown
                        for n in around:
                            if found[row].get((n, UNKNOWN), 1.0) < 1.0:
                                del found[row][n, UNKNOWN]
                        if any((n, family) in found[row] for n in around):
                            continue
                    found[row].setdefault((line, family), chance)
                listed = [[{"line": n, "family": f, "probability": p} for (n, f), p in sorted(x.items())] for x in found]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(listed, kind)], [id_column, "licences"])

    source = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return source.mapInArrow(run, f"`{id_column}` long, licences array<struct<line:int,family:string,probability:double>>")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences every document names, and in which lines."""
    documents = read_table(spark, tables_dir, "documents")
    classifier = train_classifier(background_paragraphs(documents))
    return scan_licences(documents, classifier).select(
        "doc_id",
        F.array_join(F.array_sort(F.array_distinct(F.transform("licences", lambda x: x["family"]))), ",").alias("families"),
        F.size("licences").alias("n_paragraphs"),
        "licences",
    )
