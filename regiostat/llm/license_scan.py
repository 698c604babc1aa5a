"""Which licence does each file stand under?

A file's own licence is found by comparing passages of it with known wording, by
the cosine of their TF-IDF weights. Licence files as a whole and blocks of comment
lines, such as headers, are compared with full licence texts and the usual header
blocks. Single paragraphs, lines and sentences that speak of a licence are compared
with short notices, titles and SPDX lines. A file without a licence of its own
inherits from the nearest directory above it that holds a licence file. All steps
are joins and aggregates of Spark.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.common import written

# Short notices of common licences, as they stand in file headers.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license. Redistribution and use in source and "
                    "binary forms, with or without modification, are permitted.",
    "CC-BY-4.0": "Licensed under CC BY 4.0, the Creative Commons Attribution license.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0.",
}
# Titles of licence texts and other usual forms of a single line.
LINES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["BSD 3-Clause License", "Licensed under the BSD 3-Clause License.",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "ISC": ["The ISC License", "Licensed under the ISC License."],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1."],
    "MIT": ["The MIT License (MIT)", "Licensed under the MIT License."],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
}
GNU_HEADER = ("you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software "
              "Foundation, either version {version} of the License, or (at your option) any later version.")
CC_TITLE = "Creative Commons Attribution{terms} 4.0 International Public License"
# Header blocks that point to a licence, without the copyright line, and titles that its text repeats.
HEADERS = {
    "AGPL-3.0": GNU_HEADER.format(name="Affero General Public License", version=3),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at",
    "CC-BY-4.0": CC_TITLE.format(terms=""),
    "CC-BY-NC-4.0": CC_TITLE.format(terms="-NonCommercial"),
    "CC-BY-NC-ND-4.0": CC_TITLE.format(terms="-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": CC_TITLE.format(terms="-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": CC_TITLE.format(terms="-NoDerivatives"),
    "CC-BY-SA-4.0": CC_TITLE.format(terms="-ShareAlike"),
    "GPL-2.0": GNU_HEADER.format(name="General Public License", version=2),
    "GPL-3.0": GNU_HEADER.format(name="General Public License", version=3),
    "LGPL-2.1": GNU_HEADER.format(name="Lesser General Public License", version=2.1),
    "LGPL-3.0": GNU_HEADER.format(name="Lesser General Public License", version=3),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
               "not distributed with this file, You can obtain one at",
}
# What the Affero licence has in place of the GPL's section on use with it.
AFFERO = ("if you modify the Program, your modified version must prominently offer all users interacting with it remotely "
          "through a computer network (if your version supports such interaction) an opportunity to receive the "
          "Corresponding Source of your version by providing access to the Corresponding Source from a network server")
TEXTS = Path(__file__).with_name("licences")
# Cosine from which a file or header counts as a known text; holders' names and left-out appendices differ.
WORDING = 0.75
SPEAKS_OF_LICENCE = r"(?i)licen[cs]e|copyright|copying"
GRANTS = SPEAKS_OF_LICENCE + "|unencumbered|redistribut|permission"
# Lines in a row that begin with a comment sign of a usual language.
COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/\*|\*|--|;|%|<!--)[^\n]*+\n?+)++"
LICENCE_FILE = r"(?i)^((un)?licen[cs]e|copying)([-._].*)?$"
TOKEN = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"


def full_texts() -> list[tuple[str, str]]:
    """Licence and wording of each full text and header block."""
    texts = [(path.stem, path.read_text()) for path in sorted(TEXTS.glob("*.txt"))]
    gpl = dict(texts)["GPL-3.0"]
    affero = re.sub(r"GNU\s+General", "GNU Affero General", re.sub("GENERAL PUBLIC", "AFFERO GENERAL PUBLIC", gpl))
    return [*texts, ("AGPL-3.0", affero + AFFERO), *HEADERS.items()]


def short_notices(notices: dict[str, str]) -> list[tuple[str, str]]:
    """Licence and text of each notice, with titles and SPDX lines for the licences known by name."""
    names = sorted({licence for licence, _ in full_texts()} | set(LINES) | set(notices))
    forms = lambda name: [name, f"{name}-only", f"{name}-or-later"] if "GPL" in name else [name]
    return [*notices.items(), *((licence, line) for licence, lines in LINES.items() for line in lines),
            *((name, f"SPDX-License-Identifier: {form}") for name in names for form in forms(name))]


def tokens(column):
    return F.regexp_extract_all(F.lower(column), F.lit(f"({TOKEN})"), 1)


def passages(files: DataFrame, parts, name: str) -> DataFrame:
    """``path``, ``passage`` and ``number`` of all texts in the array ``parts`` of each file, written once."""
    cut = files.select("path", F.explode(F.array_distinct(parts)).alias("passage"))
    return written(cut.withColumn("number", F.monotonically_increasing_id()), name)


def long_passages(files: DataFrame) -> DataFrame:
    """Licence files as a whole, and the comment blocks of all other files, where they could grant something."""
    blocks = F.regexp_extract_all("text", F.lit(COMMENT_BLOCK), F.lit(0))
    parts = F.when(is_licence_file(F.col("path")), F.array("text")).otherwise(blocks)
    return passages(files.where(F.col("text").rlike(GRANTS)), F.filter(parts, lambda p: p.rlike(GRANTS)), "licence-blocks")


def notices_of(files: DataFrame) -> DataFrame:
    """Paragraphs, lines and sentences that speak of a licence."""
    speaks = lambda part: part.rlike(SPEAKS_OF_LICENCE)
    lines = F.filter(F.split("text", "\n", -1), speaks)
    sentences = F.filter(F.flatten(F.transform(lines, lambda line: F.split(line, r"(?<=[.;!])\s+", -1))), speaks)
    paragraphs = F.filter(F.split("text", r"\n[ \t\r]*\n", -1), speaks)
    return passages(files.where(speaks(F.col("text"))), F.concat(lines, sentences, paragraphs), "licence-notices")


def most_similar(found: DataFrame, known: list[tuple[str, str]], similarity: float) -> DataFrame:
    """``path``, ``licence`` and ``similarity`` of the known text most like any passage of each file.

    Similarity is the cosine of TF-IDF weights, a word's count times
    ``ln((passages + 1) / (passages with it + 1)) + 1``. Document frequencies
    come from the passages of all files, so a word that all have counts little.
    """
    spark = found.sparkSession
    counted = written(found.select("path", "number", F.explode(tokens(F.col("passage"))).alias("word"))
                      .groupBy("path", "number", "word").agg(F.count("*").alias("tf")), "licence-words")
    wanted = [Counter(re.findall(TOKEN, text.lower())) for _, text in known]
    words = sorted(set().union(*wanted))
    total = found.count()
    spread = counted.groupBy("word").agg(F.count("*").alias("df"))
    # One row for each word of the known texts at most.
    df = {r.word: r.df for r in spread.join(F.broadcast(spark.createDataFrame([(w,) for w in words], "word string")), "word")
          .collect()}
    weight = {w: math.log((total + 1) / (df.get(w, 0) + 1)) + 1 for w in words}
    sizes = [math.sqrt(sum((n * weight[w]) ** 2 for w, n in held.items())) for held in wanted]
    units = spark.createDataFrame([(w, [held[w] * weight[w] / size for held, size in zip(wanted, sizes)])
                                   for w in words], "word string, unit array<double>")
    weights = spread.join(F.broadcast(units), "word", "left")
    # Words of one passage in a thousand or more number a thousand times those of a mean passage at most. They and the
    # known texts' words are sent to all tasks, so that no frequent word's rows meet in one; the others are shuffled.
    common = F.col("unit").isNotNull() | (F.col("df") * 1000 >= total)
    placed = counted.join(F.broadcast(weights.where(common)), "word", "left")
    weighted = placed.where("df IS NOT NULL").unionByName(
        placed.where("df IS NULL").drop("df", "unit").join(weights.where(~common), "word"))
    w = F.col("tf") * (F.log((total + 1) / (F.col("df") + 1)) + 1)
    shares = [F.sum(w * F.coalesce(F.col("unit")[i], F.lit(0.0))).alias(f"s{i}") for i in range(len(known))]
    scored = (weighted.groupBy("path", "number")
              .agg(F.sqrt(F.sum(w * w)).alias("size"), *shares))
    best = F.array_max(F.array(*[F.struct((F.col(f"s{i}") / F.col("size")).alias("similarity"), F.lit(licence).alias("licence"))
                                 for i, (licence, _) in enumerate(known)]))
    return (scored.select("path", best.alias("best")).where(F.col("best.similarity") >= similarity)
            .groupBy("path").agg(F.max("best").alias("best")).select("path", "best.*"))


def own_licences(files: DataFrame, notices: dict[str, str], similarity: float) -> DataFrame:
    """``path``, ``licence`` and ``similarity`` of files with a licence of their own; longer wording goes before notices."""
    texts = most_similar(long_passages(files), full_texts(), WORDING).withColumn("full", F.lit(True))
    lines = (most_similar(notices_of(files), [*short_notices(notices), *HEADERS.items()], similarity)
             .withColumn("full", F.lit(False)))
    best = F.max_by(F.struct("licence", "similarity"), "full")
    return texts.unionByName(lines).groupBy("path").agg(best.alias("best")).select("path", "best.*")


def directory(path):
    return F.regexp_replace(path, r"/?[^/]*$", "")


def is_licence_file(path):
    return F.coalesce(F.element_at(F.split(path, "/"), -1).rlike(LICENCE_FILE), F.lit(False))


def scan_licences(files: DataFrame, notices: dict[str, str] = NOTICES, similarity: float = 0.6) -> DataFrame:
    """``path``, ``licence``, ``basis`` (own, inherited or NULL), ``licence_directory`` and ``similarity`` of each file.

    ``files`` has ``path`` (parts joined by ``/``) and ``text``; whole texts
    are read. A licence file or header like a known text goes before single
    lines. Of several notices in a file, and of several licence files in a
    directory, the most similar counts, then the later name in the alphabet.
    NULL and empty texts have no notice. A NULL path has no directory and
    inherits nothing. Repeated paths share what any of them says and come back
    each; an empty table gives no rows; further columns are not read.
    """
    files = files.select("path", "text")
    own = written(own_licences(files, notices, similarity), "own-licences")
    grants = (own.where(is_licence_file(F.col("path")))
              .groupBy(directory(F.col("path")).alias("above"))
              .agg(F.max(F.struct("similarity", "licence")).alias("grant")))
    folders = files.where("path IS NOT NULL").select(directory(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    climbs = folders.select("folder", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))))).alias("above"))
    nearest = (climbs.join(grants, "above").groupBy("folder")
               .agg(F.max_by(F.struct("above", "grant.licence", "grant.similarity"), F.length("above")).alias("near")))
    placed = (files.select("path", directory(F.col("path")).alias("folder"))
              .join(own, "path", "left").join(nearest, "folder", "left"))
    has_own = F.col("licence").isNotNull()
    return placed.select(
        "path", F.coalesce("licence", "near.licence").alias("licence"),
        F.when(has_own, "own").when(F.col("near").isNotNull(), "inherited").alias("basis"),
        F.when(~has_own, F.col("near.above")).alias("licence_directory"),
        F.coalesce("similarity", "near.similarity").alias("similarity"))
