"""License notices in texts, found by patience alignment with the wording of known notices.

Every notice has naming words ("apache", "license"), which a text must repeat to
count as that license.  Each place where the first of them occurs is compared with
the notice: words that are unique on both sides anchor the alignment, the longest
run of anchors in the same order stays, and the gaps between them are aligned in
the same way.  The share of the notice's words found is its coverage, so changed
line breaks, comment marks, punctuation and a few other words do no harm.
"""

from __future__ import annotations

import pkgutil
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.tables import corpus_table

COVERAGE = 0.8
WORD = re.compile(r"[^\W_]+")
VERSION = re.compile(r"v(?=\d)")


class Notice(NamedTuple):
    license: str
    naming: tuple[str, ...]  # in lower case; the first one, which should be rare, starts a comparison
    text: str


MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
    files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
    modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
    shall be included in all copies or substantial portions of the Software."""
ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
    provided that the above copyright notice and this permission notice appear in all copies."""
WARRANTY = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
    LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
    SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
    PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
    OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""
BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
ADVERTISING = """
    3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This
    product includes software developed by the organization."""
ENDORSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
    derived from this software without specific prior written permission."""


def _gnu(license: str, name: str, version: str) -> tuple[Notice, ...]:
    """Notices by which a program refers to a GNU license."""
    full = f"GNU {name} Public License"
    naming = (*name.lower().split(), "public", *version.split("."))
    terms = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    later = f"""{terms} {full} as published by the Free Software Foundation, either version {version} of the License, or (at
        your option) any later version."""
    return (
        Notice(license, ("gnu", *naming), f"This work is licensed under the {full}, version {version}."),
        Notice(license, ("gnu", *naming), f"Licensed under the {full} v{version}"),
        Notice(license, ("gnu", *naming), f"{terms} {full} version {version} as published by the Free Software Foundation."),
        Notice(license, ("gnu", *naming), later),
        Notice(license, ("redistribute", "gnu", *naming), f"""{later}
            This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
            warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {full} for more details.
            You should have received a copy of the {full} along with this program. If not, see
            <https://www.gnu.org/licenses/>."""),
    )


def _creative_commons(kind: str, name: str) -> tuple[Notice, ...]:
    license, full = f"CC-{kind}-4.0", f"Creative Commons {name} 4.0 International"
    naming = ("commons", "creative", *name.lower().split("-"), "4")
    return (
        Notice(license, ("cc", *kind.lower().split("-"), "4"), f"Licensed under CC {kind} 4.0."),
        Notice(license, naming, full),
        Notice(license, naming, f"This work is licensed under a {full} License."),
    )


def _published(license: str, *naming: str) -> Notice:
    """The full text of a license."""
    return Notice(license, naming, pkgutil.get_data(__package__, f"licenses/{license}.txt").decode())


# Usual wordings of license notices and full texts, with SPDX license names.
NOTICES = (
    Notice("MIT", ("mit", "license"), "Released under the MIT License."),
    Notice("MIT", ("sublicense", "permission"), MIT),
    Notice("MIT", ("sublicense", "permission"), MIT + """
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
        COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    Notice("ISC", ("hereby", "permission", "fee"), ISC),
    Notice("ISC", ("hereby", "permission", "fee"), ISC + """
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
        ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
        THIS SOFTWARE."""),
    Notice("Apache-2.0", ("apache", "license", "2"), "Licensed under the Apache License, Version 2.0."),
    Notice("BSD-3-Clause", ("bsd", "3", "license"), "Released under the BSD 3-Clause License."),
    Notice("BSD-2-Clause", ("bsd", "2", "license"), "Released under the BSD 2-Clause License."),
    Notice("BSD-2-Clause", ("reproduce", "redistribution"), BSD + WARRANTY),
    Notice("BSD-3-Clause", ("endorse", "redistribution"), BSD + ENDORSE + WARRANTY),
    Notice("BSD-4-Clause", ("endorse", "redistribution", "advertising"), BSD + ADVERTISING + ENDORSE + WARRANTY),
    Notice("Apache-2.0", ("compliance", "apache", "2"), """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License."""),
    _published("Apache-2.0", "contributory", "apache"),
    *_gnu("GPL-3.0", "General", "3"),
    *_gnu("GPL-2.0", "General", "2"),
    *_gnu("LGPL-3.0", "Lesser General", "3"),
    *_gnu("LGPL-2.1", "Lesser General", "2.1"),
    *_gnu("LGPL-2.0", "Library General", "2"),
    *_gnu("AGPL-3.0", "Affero General", "3"),
    _published("GPL-3.0", "erroneously", "gnu"),  # the Affero license has most of this text, but not this word
    _published("GPL-2.0", "interactively", "gnu"),
    _published("LGPL-3.0", "relinking", "gnu"),
    _published("LGPL-2.1", "wherewithal", "gnu"),
    Notice("AGPL-3.0", ("cooperation", "affero"), """
        The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically
        designed to ensure cooperation with the community in the case of network server software."""),
    Notice("MPL-2.0", ("mozilla", "public", "2"),
           "This work is subject to the terms of the Mozilla Public License, version 2.0."),
    Notice("MPL-2.0", ("mozilla", "public", "2"),
           "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Notice("MPL-2.0", ("obtain", "mozilla", "public", "2"), """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    _published("MPL-2.0", "inaccuracies", "mozilla"),
    *_creative_commons("BY", "Attribution"),
    *_creative_commons("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)


def _plain(word: str) -> str:
    """A word as it is compared: in lower case, and a version number without its v."""
    return VERSION.sub("", word.lower(), count=1) if word[0] in "vV" else word.lower()


def words_of(text: str) -> list[str]:
    return [_plain(w) for w in WORD.findall(text)]


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence of ``pairs`` (sorted by the first value) whose second values rise."""
    ends, last, before = [], [], []
    for k, (_, b) in enumerate(pairs):
        pile = bisect_left(ends, b)
        before.append(last[pile - 1] if pile else None)
        ends[pile:pile + 1], last[pile:pile + 1] = [b], [k]
    chain, k = [], last[-1] if last else None
    while k is not None:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Positions (in ``a``, in ``b``) of equal words, rising on both sides."""
    matched, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        # Words next to an anchor belong to it even if they are not unique.
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        anchors = _in_order([(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place])
        if anchors:
            matched += anchors
            starts = [(a0, b0)] + [(i + 1, j + 1) for i, j in anchors]
            gaps += [(i, k, j, m) for (i, j), (k, m) in zip(starts, anchors + [(a1, b1)]) if i < k and j < m]
    return sorted(matched)


def _words_before(text: str, end: int, n: int) -> list[re.Match]:
    """The last ``n`` words that end before ``end``, without reading all of a long text."""
    width = 16 * (n + 1)
    while True:
        start = max(0, end - width)
        found = list(WORD.finditer(text, start, end))
        if start == 0 or len(found) > n:  # the first word may be cut, so one more is needed
            return found[max(0, len(found) - n):]
        width *= 2


def _words_from(text: str, start: int, n: int) -> list[re.Match]:
    found = []
    for word in WORD.finditer(text, start):
        if len(found) == n:
            break
        found.append(word)
    return found


class Scanner:
    """Finds the notices of one list in texts."""

    def __init__(self, notices: tuple[Notice, ...], coverage: float):
        self.coverage = coverage
        self.notices = {}
        for notice in notices:
            words = words_of(notice.text)
            if not set(notice.naming) <= set(words) or words.count(notice.naming[0]) != 1:
                raise ValueError(f"naming words of {notice.license} must be in its text, the first one once")
            self.notices.setdefault(notice.naming[0], []).append((notice, words))
        self.first = re.compile(rf"(?<![^\W_])(?:{'|'.join(map(re.escape, self.notices))})(?![^\W_])", re.IGNORECASE)

    def _compare(self, text: str, at: int, notice: Notice, words: list[str]):
        here, room = words.index(notice.naming[0]), 2 + len(words) // 4  # room for words put in between
        near = _words_before(text, at, here + room) + _words_from(text, at, len(words) - here + room)
        pairs = align([_plain(w.group()) for w in near], words)
        found = len(pairs) / len(words)
        if found < self.coverage or not set(notice.naming) <= {words[j] for _, j in pairs}:
            return None
        first, last = pairs[0][0], pairs[-1][0]
        # Words found, less those missing and those put in between: the closest wording wins.
        score = 3 * len(pairs) - len(words) - (last - first + 1)
        return -score, near[first].start(), near[last].end(), notice.license, found

    def scan(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """(license, start, end, coverage) of each notice in text order; places do not overlap."""
        found = set()
        for seed in self.first.finditer(text or ""):
            for notice, words in self.notices.get(seed.group().lower(), ()):
                found.add(self._compare(text, seed.start(), notice, words))
        kept = []
        for _, start, end, license, coverage in sorted(found - {None}):
            k = bisect_left(kept, (start,))
            if (k == 0 or kept[k - 1][1] <= start) and (k == len(kept) or kept[k][0] >= end):
                kept.insert(k, (start, end, license, coverage))
        return [(license, start, end, coverage) for start, end, license, coverage in kept]


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    notices: tuple[Notice, ...] = NOTICES, coverage: float = COVERAGE) -> DataFrame:
    """One row for each license notice in a text: id, license, start, length, coverage, notice.

    ``start`` (from 0) and ``length`` count characters; ``notice`` is the text found.
    Texts that are null, empty or without notices give no rows; repeated rows give
    theirs each time, and a notice that a text repeats is found each time.
    """
    lower = F.lower(F.col(text_col))
    rest: dict[str, set[tuple[str, ...]]] = {}
    for n in notices:
        rest.setdefault(n.naming[0], set()).add(n.naming[1:])

    def has(words: tuple[str, ...]) -> Column:
        return reduce(and_, [F.contains(lower, F.lit(w)) for w in words], F.lit(True))

    named = reduce(or_, [has((first,)) & reduce(or_, map(has, sorted(more))) for first, more in rest.items()])
    rows = docs.where(named).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    @F.pandas_udf("array<struct<license string, start long, length long, coverage double, notice string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(notices, coverage)
        for texts in batches:
            yield pd.Series([[{"license": name, "start": start, "length": end - start, "coverage": share,
                               "notice": text[start:end]} for name, start, end, share in scanner.scan(text)]
                             for text in texts])

    return rows.select("id", F.inline(scan("text")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(corpus_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
