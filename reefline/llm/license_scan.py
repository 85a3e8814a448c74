"""Licences of files: from their own notices, or from the nearest licence file above them.

Notices stand anywhere in a text and run over line ends, so windows of words are compared with
templates. A window is as long as its template, and laid so that one of the template's anchors,
its two longest words, takes the same place; words without either are no notice. Windows and
templates are sparse vectors of words, weighted by how often a word occurs and how few
templates hold it; a window names a licence if the cosine to its template is high. Each
distinct window is weighed once, however many files repeat it. A file without a notice has the
licence of the nearest directory above it with a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.functions.skew import salted_join
from reefline.llm.staging import staged

_GNU = (("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"),
        ("LGPL-2.1", "Lesser General", "2.1", "February 1999"), ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
        ("AGPL-3.0", "Affero General", "3", "19 November 2007"))
#: Licence identifiers with customary notices: sentences, titles, file headers and tags.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright under CC0 1.0."),
    ("GPL-1.0-or-later", "GNU General Public License"),
    ("MIT", "MIT License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((name, f"GNU {kind} Public License Version {version}, {date}") for name, kind, version, date in _GNU),
    *((name, f"This work is licensed under the GNU {kind} Public License, version {version}.") for name, kind, version, _ in _GNU),
    *((name, f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by "
             f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
      for name, kind, version, _ in _GNU),
    *((name, f"SPDX-License-Identifier: {name}") for name in (
        "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "MIT", "MPL-2.0",
        *(gnu[0] for gnu in _GNU))),
)
LEAST_COSINE = 0.8
LICENSE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|notice)(?:[.\-_][^/]*)?$"
_WORD = r"[a-z0-9]+(?:\.[0-9]+)*"


def words_of(text: str) -> list[str]:
    return re.findall(_WORD, text.lower())


class Weights:
    """Template vectors, the weights of their words, and their anchors."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        split = [words_of(text) for _, text in templates]
        held = Counter(word for words in split for word in set(words))
        self.rarity = {word: 1 + math.log((1 + len(split)) / (1 + n)) for word, n in held.items()}
        self.unknown = 1 + math.log(1 + len(split))
        self.longest = max(map(len, split), default=0)
        #: ``license``, ``template`` and the length of its vector
        self.sizes: list[tuple[str, int, float]] = []
        #: ``template``, ``word`` and its share of the vector, which has length 1
        self.shares: list[tuple[int, str, float]] = []
        #: ``anchor``, ``template``, the anchor's place and the number of words
        self.anchors: list[tuple[str, int, int, int]] = []
        for number, ((name, _), words) in enumerate(zip(templates, split)):
            weight = {word: n * self.rarity[word] for word, n in Counter(words).items()}
            size = math.hypot(*weight.values())
            self.sizes.append((name, number, size))
            self.shares += [(number, word, value / size) for word, value in weight.items()]
            anchors = sorted(weight, key=lambda word: ("." in word or len(word) > 5, len(word), word))[-2:]
            long = [word for word in anchors if "." in word or len(word) > 5] or anchors[-1:]  # short words are in every text
            self.anchors += [(word, number, at, len(words)) for at, word in enumerate(words) if word in long]


def _spots(text: Column, weights: Weights) -> Column:
    """The anchors in a text, each with the words around it and its place among them."""
    anchors = sorted({anchor for anchor, *_ in weights.anchors})
    lower, reach = F.lower(text), weights.longest
    words = F.when(lower.rlike(rf"\b(?:{'|'.join(map(re.escape, anchors))})\b"), F.regexp_extract_all(lower, F.lit(_WORD), 0))

    def around(words: Column) -> Column:
        found = F.filter(F.transform(words, lambda word, at: F.struct(word.alias("anchor"), at.alias("at"))),
                         lambda spot: spot["anchor"].isin(anchors))
        return F.transform(found, lambda spot: F.struct(
            spot["anchor"].alias("anchor"), F.least(spot["at"], F.lit(reach)).alias("before"),
            F.slice(words, F.greatest(spot["at"] - reach, F.lit(0)) + 1, 2 * reach).alias("words")))

    return F.transform(F.array(words), around)[0]


def _match(windows: DataFrame, weights: Weights, least: float) -> DataFrame:
    """``key``, ``license``, ``cosine`` and ``weight`` of distinct windows (``key``, ``template``, ``words``) that come
    near their template. The weight is the length of the template's part in the window."""
    spark = windows.sparkSession
    counts = windows.select("key", "template", F.explode("words").alias("word")).groupBy("key", "template", "word").agg(
        F.count(F.lit(1)).alias("n"))
    rarity = spark.createDataFrame(list(weights.rarity.items()), "word string, rarity double")
    shares = spark.createDataFrame(weights.shares, "template int, word string, share double")
    sizes = spark.createDataFrame(weights.sizes, "license string, template int, size double")
    own = F.col("n") * F.coalesce("rarity", F.lit(weights.unknown))
    near = counts.join(F.broadcast(rarity), "word", "left").join(F.broadcast(shares), ["template", "word"], "left").groupBy(
        "key", "template").agg((F.sum(own * F.coalesce("share", F.lit(0.0))) / F.sqrt(F.sum(own * own))).alias("cosine"))
    return near.where(F.col("cosine") >= least).join(F.broadcast(sizes), "template").select(
        "key", "license", "cosine", (F.col("cosine") * F.col("size")).alias("weight"))


def _folders_above(path: Column) -> Column:
    """The folder of ``path`` and all above it; the top is empty."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def scan_licenses(files: DataFrame, id_col: str = "path", templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  least: float = LEAST_COSINE) -> DataFrame:
    """The licence of every file: ``id``, ``path``, ``license``, ``cosine`` and ``found_in``.

    ``files`` has ``path`` (folders parted by ``/``), ``text`` and ``id_col``. ``found_in`` is the path of the file
    that names the licence: the file itself or a licence file above it. All three are null where no licence
    applies. Of several notices the one with most of a template counts, so a whole header outweighs the name of a
    licence. Null and empty texts have no notice, and null paths inherit nothing. Repeated rows stay.
    """
    weights = Weights(templates)
    anchors = files.sparkSession.createDataFrame(weights.anchors, "anchor string, template int, place int, length int")
    is_license = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    rows = staged(files.select(F.col(id_col).alias("id"), "path", is_license.alias("is_license"), _spots(
        F.col("text"), weights).alias("spots"), F.monotonically_increasing_id().alias("row")), "notices")
    start = F.col("before") - F.col("place")
    windows = rows.select("row", F.inline("spots")).join(F.broadcast(anchors), "anchor").select(
        "row", "template", F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length") + F.least(start, F.lit(0))).alias("words"))
    notices = windows.withColumn("key", F.unhex(F.md5(F.concat_ws(" ", F.col("template").cast("string"), "words"))))
    distinct = notices.groupBy("key").agg(F.first("template").alias("template"), F.first("words").alias("words"))
    own = notices.select("row", "key").join(_match(distinct, weights, least), "key").groupBy("row").agg(
        F.max(F.struct("weight", "cosine", "license")).alias("own"))
    named = staged(rows.drop("spots").join(own, "row", "left"), "licensed")

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    by_folder = named.where(F.col("is_license") & F.col("own").isNotNull()).groupBy(folder.alias("given_to")).agg(
        F.max(F.struct("own", "path")).alias("given"))
    bare = named.where(F.col("own").isNull() & F.col("path").isNotNull()).select(folder.alias("folder")).distinct()
    above = bare.select("folder", F.explode(_folders_above(F.concat("folder", F.lit("/")))).alias("above"))
    # Every folder lies below the top one, so its licence meets them all.
    nearest = salted_join(above, by_folder, F.col("above"), "given_to", how="inner", salt_from="folder").groupBy("folder").agg(
        F.max_by("given", F.length("above")).alias("given"))
    found = named.join(nearest, F.col("own").isNull() & (folder == F.col("folder")), "left")
    license_ = F.coalesce("own", "given.own")
    return found.select("id", "path", license_["license"].alias("license"), license_["cosine"].alias("cosine"),
                        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("found_in"))
