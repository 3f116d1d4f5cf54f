import random
from itertools import combinations

import pytest

from metricwatch.llm import license_scan

SCHEMA = "doc_id long, text string, id string, license string, start long"
GPL = "This work is licensed under the GNU General Public License, version 3."


def scan(spark, *texts):
    docs = spark.createDataFrame([(i, t, "x", "y", 0) for i, t in enumerate(texts)], SCHEMA)
    found = license_scan.license_notices(docs).orderBy("id", "start").collect()
    for r in found:
        assert texts[r["id"]][r["start"]:r["start"] + r["length"]] == r["notice"]
    return [(r["id"], r["license"]) for r in found]


def test_every_notice_is_found_as_itself(spark):
    texts = [f"Some words. {n.text.upper()} The end." for n in license_scan.NOTICES]
    assert scan(spark, *texts) == [(i, n.license) for i, n in enumerate(license_scan.NOTICES)]


def test_changed_layout_repeats_and_long_texts(spark, words):
    commented = GPL.replace(" ", "\n# ")
    filler = " ".join(words(50_000, 1))
    assert scan(spark, commented, GPL + GPL, f"{filler} {GPL} {filler} {GPL}", GPL.replace("is licensed", "is all licensed")) == [
        (0, "GPL-3.0"), (1, "GPL-3.0"), (1, "GPL-3.0"), (2, "GPL-3.0"), (2, "GPL-3.0"), (3, "GPL-3.0")]


def test_other_texts_have_no_notice(spark):
    texts = [None, "", " \n", "Released under the Sun License.", "Kommt mit der license zum Fest.",
             "The Apache river; a license to fish costs 2 crowns.", "Licensed under the Mozilla License, Version 2.0."]
    assert scan(spark, *texts) == []


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, GPL)] * 2, "doc_id long, text string")
    assert license_scan.license_notices(docs).count() == 2
    assert license_scan.license_notices(docs.where("doc_id < 0")).count() == 0


def test_longest_run_of_anchors():
    rng = random.Random(5)
    for _ in range(50):
        pairs = list(enumerate(rng.sample(range(9), 8)))
        best = max(n for n in range(1, 9) for c in combinations(pairs, n)
                   if all(x[1] < y[1] for x, y in zip(c, c[1:])))
        found = license_scan._in_order(pairs)
        assert len(found) == best and found == sorted(found) and [b for _, b in found] == sorted(b for _, b in found)


def test_gaps_are_aligned_again():
    a, b = "x the y the z".split(), "x q the y w the z".split()
    assert license_scan.align(a, b) == [(0, 0), (1, 2), (2, 3), (3, 5), (4, 6)]


def test_naming_words_must_be_in_the_text():
    with pytest.raises(ValueError):
        license_scan.Scanner((license_scan.Notice("X", ("absent",), "Some words"),), 0.8)


PROGRAM = """This program is free software{} you can redistribute it and/or modify
# it under the terms of the GNU {} Public License as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version."""
PUBLISHED = {
    "GPL-3.0": PROGRAM.format(":", "General", ",", "3"),
    "GPL-2.0": PROGRAM.format(";", "General", ";", "2"),
    "LGPL-3.0": PROGRAM.format(":", "Lesser General", ",", "3"),
    "LGPL-2.1": PROGRAM.format(";", "Lesser General", ";", "2.1"),
    "AGPL-3.0": PROGRAM.format(":", "Affero General", ",", "3"),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "Text is available under the Creative Commons Attribution-ShareAlike 4.0 International License",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE.""",
}


def test_published_wordings_are_found(spark):
    assert scan(spark, *PUBLISHED.values()) == list(enumerate(PUBLISHED))
