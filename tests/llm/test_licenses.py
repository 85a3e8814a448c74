"""Licences named by files and inherited along folders."""

from __future__ import annotations

import math
import random
from collections import Counter

from reefline.llm.license_scan import LEAST_COSINE, TEMPLATES, Weights, scan_licenses, words_of
from tests.llm.samples import rows

SCHEMA = "path string, text string, license string, cosine string, `row` string, key string"


def scan(spark, files: list[tuple]) -> list[tuple]:
    table = spark.createDataFrame([(*file, *["clash"] * 4) for file in files], SCHEMA)
    return rows(scan_licenses(table), "path", "license", "found_in")


def test_files_inherit_from_the_nearest_folder_above(spark):
    (first, first_text), (second, second_text) = TEMPLATES[0], TEMPLATES[-1]
    files = [("LICENSE", first_text), ("a/code.py", "x = 1"), ("a/b/LICENSE.txt", second_text), ("a/b/c/d/code.py", None),
             ("a/b/c/d/code.py", None), ("a/bc/code.py", ""), ("a/b/own.py", f"x = 1\n{first_text}\ny = 2"), (None, "x"),
             (None, None), ("", "")]
    got = scan(spark, files)
    assert len(got) == len(files)
    assert set(got) >= {
        ("LICENSE", first, "LICENSE"), ("a/code.py", first, "LICENSE"), ("a/b/LICENSE.txt", second, "a/b/LICENSE.txt"),
        ("a/b/c/d/code.py", second, "a/b/LICENSE.txt"), ("a/bc/code.py", first, "LICENSE"),
        ("a/b/own.py", first, "a/b/own.py"), (None, None, None)}
    assert got.count(("a/b/c/d/code.py", second, "a/b/LICENSE.txt")) == 2


def test_no_files_and_no_licenses(spark):
    assert scan(spark, []) == []
    assert scan(spark, [("a/b", "plain text"), ("LICENSE", "nothing of the kind")]) == [
        ("LICENSE", None, None), ("a/b", None, None)]


def test_customary_notices(spark):
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General "
           "Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your "
           "option) any later version.\n")
    notices = {"SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
               "Copyright (c) 2020 Jane Doe. Released under the MIT License.": "MIT", "MIT License": "MIT", gpl: "GPL-3.0",
               gpl.replace("General", "Lesser General"): "LGPL-3.0", gpl.replace("version 3", "version 2"): "GPL-2.0",
               "GNU GENERAL PUBLIC LICENSE": "GPL-1.0-or-later", "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991": "GPL-2.0",
               "He came mit a license to drive": None, "the general public": None, "license": None}
    files = [(str(n), text) for n, text in enumerate(notices)]
    assert {int(path): name for path, name, _ in scan(spark, files)} == dict(enumerate(notices.values()))


def best_by_all_windows(text: str) -> str | None:
    """The licence by the cosine of every window that has a template's length and one of its anchors."""
    words, weights, found = words_of(text), Weights(TEMPLATES), []
    for number, (name, template) in enumerate(TEMPLATES):
        share = {word: value for of, word, value in weights.shares if of == number}
        length = len(words_of(template))
        for start in range(max(1, len(words) - length + 1)):
            own = {word: n * weights.rarity.get(word, weights.unknown) for word, n in Counter(words[start:start + length]).items()}
            cosine = sum(value * share.get(word, 0) for word, value in own.items()) / (math.hypot(*own.values()) or 1)
            if cosine >= LEAST_COSINE and any(anchor in own for anchor, of, *_ in weights.anchors if of == number):
                found.append((cosine * weights.sizes[number][2], name))
    return max(found)[1] if found else None


def test_changed_notices_equal_a_search_of_all_windows(spark):
    rng, texts = random.Random(3), [None, ""]
    for _, template in TEMPLATES * 2:
        words = template.split()
        for _ in range(rng.choice([0, 0, 1])):
            words[rng.randrange(len(words))] = "other"
        around = [rng.choices("it is a file of the code".split(), k=rng.randrange(6)) for _ in range(2)]
        texts.append(" ".join(around[0] + words + around[1]))
    found = {int(path): name for path, name, _ in scan(spark, [(str(n), text) for n, text in enumerate(texts)])}
    assert found == {n: best_by_all_windows(text or "") for n, text in enumerate(texts)}
    assert sum(name is not None for name in found.values()) > len(TEMPLATES)
