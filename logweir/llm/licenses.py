"""Finding licence texts and notices in documents by alignment.

The words of a place are aligned with those of a template by patience: words that occur
once in both are anchors, the most anchors that rise in both are kept, and the gaps between
them are aligned in the same way.  Gaps without anchors, and places where anchors mislead,
are aligned so that the most words are equal.  Coverage is the share of the template's
words that are aligned.  Edited, reflowed and interrupted copies are found, and so is every
copy of several, up to twice as long as the template.

Only the surroundings of a template's rarest words are aligned, of as many words
as no copy can lack, so a long document costs little more than one pass.

Defined results: null and empty texts have no licences.  Repeated rows get equal
results.  Where several templates fit one place, the closest is returned.  Of equal
coverage, the first place comes first.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from importlib.resources import files
from math import ceil

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_COVERAGE = 0.8
FOUND = "array<struct<license:string,coverage:double,start:int,end:int>>"

# Notices and licence texts, as published.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC": "Licensed under CC BY-NC 4.0",
    "CC-BY": "Licensed under the Creative Commons Attribution 4.0 International License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT (full text)": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "ISC (full text)": """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies.""",
    "BSD-2-Clause (full text)": """Redistribution and use in source and binary forms, with or without modification,
        are permitted provided that the following conditions are met: Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form
        must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
}

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
    TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
    AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
    TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
    SOFTWARE."""
_ISC_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
    INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
    SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
    PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
    WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
    LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
    OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_3 = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_GNU_HEADER = """This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU
    {name} General Public License as published by the Free Software Foundation, either version {version} of the License,
    or (at your option) any later version. This {what} is distributed in the hope that it will be useful, but WITHOUT
    ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
    {name} General Public License for more details."""

# Licences often stand without their disclaimer, so the beginnings above stay.
for _name, _rest in {"MIT": _AS_IS, "ISC": _ISC_AS_IS, "BSD-2-Clause": _BSD_AS_IS}.items():
    TEMPLATES[f"{_name} (with disclaimer)"] = TEMPLATES[f"{_name} (full text)"] + " " + _rest
TEMPLATES["BSD-3-Clause (full text)"] = f"{TEMPLATES['BSD-2-Clause (full text)']} {_BSD_3}"
TEMPLATES["BSD-3-Clause (with disclaimer)"] = f"{TEMPLATES['BSD-3-Clause (full text)']} {_BSD_AS_IS}"
for _code, _name, _version in (("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Lesser", "2.1"), ("LGPL", "Lesser", "3"),
                               ("AGPL", "Affero", "3")):
    TEMPLATES[f"{_code}-{_version} (header)"] = _GNU_HEADER.format(
        what="library" if _name == "Lesser" else "program", name=_name, version=_version)
TEMPLATES["Apache-2.0 (header)"] = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
    file except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
    distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
    either express or implied. See the License for the specific language governing permissions and limitations under
    the License."""
TEMPLATES["MPL-2.0 (header)"] = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
    a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
for _code, _name in {"BY": "", "BY-SA": "-ShareAlike", "BY-ND": "-NoDerivatives", "BY-NC": "-NonCommercial",
                     "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}.items():
    for _key, _notice in ((f"CC-{_code}", f"Licensed under CC {_code} 4.0"), (
            f"CC-{_code} (by name)",
            f"Licensed under the Creative Commons Attribution{_name} 4.0 International License")):
        if _notice not in TEMPLATES.values():
            TEMPLATES[_key if _key not in TEMPLATES else f"{_key} (by code)"] = _notice


def whole_texts() -> dict[str, str]:
    """The long licences, as published, from the files beside this module."""
    return {f"{file.name.removesuffix('.txt')} (full text)": file.read_text("utf-8")
            for file in files("logweir.llm").joinpath("license_texts").iterdir()}


_WORD = re.compile(r"[^\W_]+")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _masks(template: list[str]) -> dict[str, int]:
    """For each word, one bit for each of its places in the template."""
    masks: dict[str, int] = {}
    for i, word in enumerate(template):
        masks[word] = masks.get(word, 0) | 1 << i
    return masks


def _rows(text: Iterable[str], masks: dict[str, int], size: int) -> Iterator[int]:
    """After each word of the text, the template's bits; a zero is a word gained."""
    full = row = (1 << size) - 1
    for word in text:
        if hit := row & masks.get(word, 0):
            row = (row + hit | row - hit) & full
        yield row


def longest(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """The most pairs of positions with equal words that rise in both lists."""
    rows = list(_rows(text, _masks(template), len(template)))
    pairs, a, b = [], len(text), len(template)
    while a and b:
        if rows[a - 1] >> (b - 1) & 1:
            b -= 1
            continue
        a -= 1
        if not a or rows[a - 1] >> (b - 1) & 1:
            b -= 1
            pairs.append((a, b))
    return pairs[::-1]


def _once(words: list[str]) -> dict[str, int]:
    """The place of each word that occurs once."""
    counts = Counter(words)
    return {word: i for i, word in enumerate(words) if counts[word] == 1}


def _most_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The most of ``pairs``, which rise in the first place, that also rise in the second."""
    lowest, ends, before = [], [], {}  # by length, the lowest last value and its pair
    for pair in pairs:
        length = bisect_left(lowest, pair[1])
        lowest[length:length + 1], ends[length:length + 1] = [pair[1]], [pair]
        before[pair] = ends[length - 1] if length else None
    chain, pair = [], ends[-1] if ends else None
    while pair:
        chain.append(pair)
        pair = before[pair]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions with equal words that rise in both lists, by patience."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        own, other = text[a:a_end], template[b:b_end]
        places = _once(other)
        anchors = _most_rising([(a + i, b + places[word]) for word, i in _once(own).items() if word in places])
        if not anchors:
            pairs += [(a + i, b + j) for i, j in longest(own, other)]
            continue
        pairs += anchors
        for i, j in [*anchors, (a_end, b_end)]:
            if a < i and b < j:
                gaps.append((a, i, b, j))
            a, b = i + 1, j + 1
    return sorted(pairs)


class Template:
    """A licence text, prepared for the search."""

    def __init__(self, name: str, words: list[str], min_coverage: float) -> None:
        self.name, self.words, self.size = name, words, len(words)
        self.need = max(1, ceil(min_coverage * self.size - 1e-9))
        self.counts = Counter(words)
        self.own = frozenset(words)
        self.forward, self.backward = _masks(words), _masks(words[::-1])

    def slack(self, present: set[str]) -> int:
        """How many words a place may still lack, given the words of the text."""
        return self.size - self.need - sum(self.counts[w] for w in self.own - present)

    def regions(self, words: list[str], slack: int) -> Iterator[tuple[int, int]]:
        """Parts of the text that hold every place.  A place can't lack all of the
        chosen words, as together they are more than it may lack."""
        many, chosen = Counter(w for w in words if w in self.own), set()
        for word in sorted(many, key=lambda w: (many[w], w)):
            chosen.add(word)
            slack -= self.counts[word]
            if slack < 0:
                break
        start = end = 0
        for at in (i for i, w in enumerate(words) if w in chosen):
            if at - 2 * self.size > end:
                yield start, end
                start = at - 2 * self.size
            end = min(len(words), at + 2 * self.size)
        yield start, end

    def gained(self, words: Iterable[str], masks: dict[str, int]) -> Iterator[int]:
        return (self.size - row.bit_count() for row in _rows(words, masks, self.size))

    def reach(self, words: Iterable[str], masks: dict[str, int]) -> int | None:
        """How many words it takes to cover enough of the template."""
        return next((i for i, n in enumerate(self.gained(words, masks), 1) if n >= self.need), None)

    def closest(self, words: Iterable[str], masks: dict[str, int]) -> int:
        """The number of words that cover enough at which the gain outweighs the length most."""
        enough = ((i, n) for i, n in enumerate(self.gained(words, masks), 1) if n >= self.need)
        return max(enough, key=lambda x: (2 * x[1] - x[0], -x[0]))[0]

    def places(self, words: list[str], start: int, stop: int) -> Iterator[dict]:
        """Every place between ``start`` and ``stop``; places don't overlap."""
        most = 2 * self.size  # words of a place
        while start < stop:
            ahead = words[start:min(stop, start + 2 * most)]
            taken = self.reach(ahead, self.forward)
            if taken is None:
                start += most + 1 if start + len(ahead) < stop else len(ahead)
                continue
            end = start + taken
            first = end - self.reach(reversed(words[start:end]), self.backward)
            if end - first > most:
                start = end + 1 - most  # too scattered, as is all that starts before
                continue
            end = first + self.closest(words[first:min(stop, first + most)], self.forward)
            low = max(start, end - most)
            first = end - self.closest(reversed(words[low:end]), self.backward)
            pairs = align(words[first:end], self.words)
            if len(pairs) < self.need:
                pairs = longest(words[first:end], self.words)
            yield {"license": self.name, "coverage": len(pairs) / self.size,
                   "start": first + pairs[0][0], "end": first + pairs[-1][0] + 1}
            start = end


def prepare(templates: dict[str, list[str]], min_coverage: float) -> list[Template]:
    return [Template(name, words, min_coverage) for name, words in sorted(templates.items()) if words]


def search(text: str | None, templates: list[Template]) -> list[dict]:
    """Every place that covers a template well enough, with the closest template."""
    words = _words(text or "")
    present, found = set(words), []
    for template in templates:
        if len(words) >= template.need and (slack := template.slack(present)) >= 0:
            for start, end in template.regions(words, slack):
                found += [(place, template.size) for place in template.places(words, start, end)]

    def distance(place: dict, size: int) -> float:
        """Words that differ, less those that are equal."""
        return size + place["end"] - place["start"] - 3 * place["coverage"] * size

    kept, taken = [], []
    for place, _ in sorted(found, key=lambda f: distance(*f)):
        at = bisect_left(taken, (place["end"],))
        if not at or taken[at - 1][1] <= place["start"]:
            taken.insert(at, (place["start"], place["end"]))
            kept.append(place)
    return sorted(kept, key=lambda f: (-f["coverage"], f["start"]))


def find_licenses(text: str | None, templates: dict[str, list[str]], min_coverage: float) -> list[dict]:
    """The licences of one text, best first."""
    return search(text, prepare(templates, min_coverage))


def licenses_in(text: Column, templates: dict[str, str] | None = None,
                min_coverage: float = MIN_COVERAGE) -> Column:
    """Licences of each whole text, with coverage and place in words, best first."""
    words = {name: _words(words) for name, words in (templates or TEMPLATES | whole_texts()).items()}

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = prepare(words, min_coverage)
        for texts in batches:
            yield pd.Series([search(t, known) for t in texts], dtype=object)

    return scan(text)
