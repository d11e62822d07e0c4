"""Find licence notices in texts by patience alignment with templates.

A template is aligned with a stretch of text by anchors: words that occur once
in both.  The longest run of anchors in the same order on both sides is kept,
and the gaps between them are aligned in the same way, after matching equal
words at their ends.  The share of template words matched is the coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from potluck.llm.license_texts import GNU, standard_texts
from potluck.llm.workers import built_once, text_session

WORD = re.compile(r"[vV](?=\d)|\w+")

# Notices as they are commonly written, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
# The same sentences for other licences, variants and versions.  "BSD License" alone doesn't say which variant is meant.
RELATED = [
    *[(f"Apache-{v}", f"Licensed under the Apache License, Version {v}.") for v in ("1.0", "1.1")],
    *[(f"MPL-{v}", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {v}.") for v in ("1.0", "1.1")],
    *[(name, f"This work is licensed under the {title}, version {v}.") for name, (title, v) in GNU.items() if name != "GPL-3.0"],
    *[(name, f"This work is licensed under the General Public License, version {v}.") for name, (_, v) in GNU.items() if name.startswith("GPL")],
    ("LGPL-2.0", "This work is licensed under the GNU Lesser General Public License, version 2."),
    *[(f"CC-{kind}-{v}", f"Licensed under CC {kind} {v}.") for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
      for v in ("1.0", "2.0", "2.5", "3.0", "4.0") if f"CC-{kind}-{v}" not in NOTICES],
    ("LicenseRef-BSD", "Released under the BSD License."),
    ("ISC", "Released under the ISC License."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
]
TEMPLATES = [*NOTICES.items(), *RELATED, *standard_texts()]


# What tells a licence apart from others with nearly the same words: name, variant, version, or a clause of its own.
TELLING = {
    "MIT": ["MIT", "shall be included in all"],
    "ISC": ["ISC", "appear in all copies"],
    "LicenseRef-BSD": ["BSD"],
    "BSD-3-Clause": ["BSD", "endorse or promote"],
    "BSD-4-Clause": ["advertising materials", "endorse or promote"],
    **{f"Apache-{v}": ["Apache", v] for v in ("1.0", "1.1", "2.0")},
    **{f"MPL-{v}": ["Mozilla Public License", v] for v in ("1.0", "1.1", "2.0")},
    **{name: [title.removeprefix("GNU "), v] for name, (title, v) in GNU.items()},
    **{name: [title, "under the General Public License", v] for name, (title, v) in GNU.items() if name.startswith("GPL")},
    "LGPL-2.0": ["Library General Public License", "Lesser General Public License", "2"],
    **{name: [name.replace("-", " ")] for name, _ in [*NOTICES.items(), *RELATED] if name.startswith("CC-")},
}


def words(text: str) -> list[str]:
    """The words of a text in lower case; v3 and v. 3 are version 3."""
    lower = " ".join(WORD.findall(text)).lower()
    return ["version" if w == "v" else w for w in lower.split(" ")] if lower else []


def places(phrase: list[str], template: list[str]) -> list[int]:
    """Where a phrase begins in a template."""
    return [i for i in range(len(template) - len(phrase) + 1) if template[i : i + len(phrase)] == phrase]


def longest_rising(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence, by patience sorting."""
    tops, piles, below = [], [], [-1] * len(values)
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        below[i] = piles[pile - 1] if pile else -1
        tops[pile : pile + 1] = [value]
        piles[pile : pile + 1] = [i]
    chain, at = [], piles[-1] if piles else -1
    while at >= 0:
        chain.append(at)
        at = below[at]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matched (text position, template position), rising on both sides."""
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once = _once(text, a, a_end)
        anchors = sorted((i, once[w]) for w, i in _once(template, b, b_end).items() if w in once)
        kept = [anchors[i] for i in longest_rising([at for _, at in anchors])]
        found += [(at, i) for i, at in kept]
        if kept:
            edges = [(b - 1, a - 1), *kept, (b_end, a_end)]
            gaps += [(i + 1, j, k + 1, m) for (k, i), (m, j) in zip(edges, edges[1:])]
    return sorted(found)


def _once(sequence: list[str], start: int, end: int) -> dict[str, int]:
    """Words that occur once between two positions, and where."""
    seen: dict[str, int] = {}
    for i in range(start, end):
        seen[sequence[i]] = -1 if sequence[i] in seen else i
    return {w: i for w, i in seen.items() if i >= 0}


def compact(matched: list[tuple[int, int]], need: float) -> list[tuple[int, int]]:
    """The matched words without stray ones before and after the notice, if still at least `need` are left.

    A word at either end is worth up to ten skipped words of the text.
    """
    best, total, start, cut = 0.0, 0.0, 0, (0, 0)
    for i, (at, _) in enumerate(matched):
        total -= 0.1 * (at - matched[i - 1][0] - 1) if i else 0
        if total <= 0:
            total, start = 0.0, i
        total += 1
        if total > best:
            best, cut = total, (start, i + 1)
    return matched[slice(*cut)] if cut[1] - cut[0] >= need else matched


def tells(text: list[str], matched: list[tuple[int, int]], phrase: list[str], begins: list[int]) -> bool:
    """Whether the text has a phrase, unbroken, where the template has it.

    A version must not follow on another number that the template doesn't have.
    """
    at = dict((b, a) for a, b in matched)
    for begin in begins:
        for i in range(len(phrase)):
            first = at.get(begin + i, -1) - i
            if first >= 0 and text[first : first + len(phrase)] == phrase:
                before = max((a for a, b in matched if b < begin), default=first)
                if not (phrase[0].isdigit() and any(w.isdigit() for w in text[before + 1 : first])):
                    return True
    return False


class Scanner:
    """Templates, as pairs of a licence and a text, prepared for scanning many texts."""

    def __init__(self, templates: Iterable[tuple[str, str]], coverage: float):
        self.templates = [(name, words(text)) for name, text in templates]
        self.telling = []
        for name, template in self.templates:
            phrases = [(phrase, places(phrase, template)) for phrase in map(words, TELLING.get(name, ()))]
            self.telling.append([(phrase, begins) for phrase, begins in phrases if begins])
        self.need = np.array([coverage * len(template) for _, template in self.templates])
        self.numbers: dict[str, int] = {}
        for _, template in self.templates:
            for w in template:
                self.numbers.setdefault(w, len(self.numbers))
        # How often each template has each word; the last row stands for words that no template has.
        self.counts = np.zeros((len(self.numbers) + 1, len(self.templates)), np.int32)
        for t, (_, template) in enumerate(self.templates):
            np.add.at(self.counts[:, t], [self.numbers[w] for w in template], 1)

    def shared(self, numbers: np.ndarray, templates: int | slice = slice(None)) -> np.ndarray:
        """The most words that a stretch of text could have matched with the templates, in any order."""
        said = np.bincount(numbers)
        present = np.flatnonzero(said)
        counts = self.counts[present, templates]
        return np.minimum(counts, said[present].reshape(-1, *[1] * (counts.ndim - 1))).sum(axis=0)

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, coverage, first character, end) of each notice in `text`, in order.

        A template is aligned with every window of twice its length, in steps of
        half its length, that has enough of its words.  Of overlapping finds the
        one with the most matched words counts, or else the one that misses the
        fewest words.
        """
        heard = words(text)
        numbers = np.array([self.numbers.get(w, len(self.numbers)) for w in heard], np.int64)
        found, likely = [], np.flatnonzero(self.shared(numbers) >= self.need)
        spans = [m.span() for m in WORD.finditer(text)] if len(likely) else []
        for t in likely:
            (name, template), need = self.templates[t], self.need[t]
            size = len(template)
            starts = np.arange(-(size // 2), len(heard), max(1, size // 2))
            hits = np.concatenate([[0], np.cumsum(self.counts[numbers, t] > 0)])
            hits = hits[np.minimum(starts + 2 * size, len(heard))] - hits[np.maximum(starts, 0)]
            for start in starts[hits >= need]:
                first, end = max(0, int(start)), int(start) + 2 * size
                if self.shared(numbers[first:end], t) < need:
                    continue
                window = heard[first:end]
                matched = align(window, template)
                if len(matched) >= need and all(tells(window, matched, *telling) for telling in self.telling[t]):
                    matched = compact(matched, need)
                    begin, end = spans[first + matched[0][0]][0], spans[first + matched[-1][0]][1]
                    found.append((-len(matched), size, end - begin, begin, end, name))
        kept: list[tuple[str, float, int, int]] = []
        for fewer, size, _, begin, end, name in sorted(found):
            if all(end <= b or begin >= e for _, _, b, e in kept):
                kept.append((name, -fewer / size, begin, end))
        return sorted(kept, key=lambda f: f[2])


def scan_licenses(df: DataFrame, templates: Iterable[tuple[str, str]] = TEMPLATES, coverage: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per notice found: `key`, `license`, `coverage`, `start`, `end` (characters) and the `notice` itself.

    `templates` are pairs of a licence and a text; a licence may have several.
    A notice is found where at least `coverage` of a template's words are
    matched in order, among them those that tell the licence apart (`TELLING`).
    Texts without one, null and empty texts have no row.
    """
    shared = text_session(df).sparkContext.broadcast({"templates": list(templates)})

    @F.arrow_udf("array<struct<license:string,coverage:double,start:bigint,end:bigint,notice:string>>")
    def notices(texts: pa.Array) -> pa.Array:
        scanner = built_once(shared, "scanner", lambda data: Scanner(data["templates"], coverage))
        kind = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64()), ("notice", pa.string())])
        rows = [[{"license": n, "coverage": c, "start": a, "end": b, "notice": t[a:b]} for n, c, a, b in scanner.scan(t or "")] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(kind))

    return df.select(F.col(key), F.explode(notices(F.col(text))).alias("found")).select(key, "found.*")
