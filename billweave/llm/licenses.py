"""Finds license notices in documents by conditional compression.

A line that shares a run of three words with a license template is a candidate.
It is compressed once by itself and once with each template as a raw zstandard
dictionary. The more the template's wording recurs in the line, the more bytes
it saves, so the templates are ranked by that reduction. The best ones are then
compared with the line word by word; the closest is reported if it differs in
at most `MOST_CHANGED` of the line's words.

Other lines may hold a notice among other words. There, the stretches that share
runs with templates are compared, and only changes inside the best matching
stretch count. It must be a whole notice or at least `PIECE_WORDS` words of a
longer text. A line with several notices is reported once for each license.

Long license texts are recognised line by line, however they are wrapped.

Defined results for odd rows: null and empty texts hold no license; repeated
rows are reported each; a very long line is compared whole; an empty table or no
template gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.llm.words import IS_PUNCTUATION, LOWER, blocks, hash_shingles, hash_words, text_bytes

SHARED_WORDS = 3
MOST_CHANGED = 0.2
LEAST_REDUCTION = 0.2
COMPARED_TEMPLATES = 3
PIECE_WORDS = 8
# Texts of more words hold everyday phrases, so even a line of its own must have PIECE_WORDS of them.
LONG_TEXT = 300
# Runs this many words apart belong to one stretch.
STRETCH_GAP = 8
# A changed word outweighs this many equal ones.
CHANGE_PRICE = (1 - MOST_CHANGED) / MOST_CHANGED

# License notices as their authors word them: SPDX-style name, text.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
        ' THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
        "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
        "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission. "
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
        "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
        "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
        "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
        "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
        "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
        "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
        "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
        "PERFORMANCE OF THIS SOFTWARE.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    # Licenses of many pages, in full.
    *((name, (files("billweave.llm") / "license_texts" / f"{name}.txt").read_text("utf-8")) for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "MPL-2.0")),
)


def plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def wording_differences(line: list[str], template: list[str]) -> tuple[int, str]:
    """How many words of the line the template doesn't have in that order, and which; and words skipped between them."""
    matches = SequenceMatcher(None, template, line, autojunk=False).get_matching_blocks()[:-1]
    if not matches:
        return len(line), " ".join(f"+{w}" for w in line)
    changes, at_template, at_line = [], matches[0].a, 0
    for m in matches:
        changes += [f"+{w}" for w in line[at_line : m.b]] + [f"-{w}" for w in template[at_template : m.a]]
        at_template, at_line = m.a + m.size, m.b + m.size
    changes += [f"+{w}" for w in line[at_line:]]
    return len(changes), " ".join(changes)


def best_stretch(line: list[str], template: list[str]) -> tuple[float, int, int, int, int]:
    """Where a line matches a template best: equal words less the price of changed ones, bounds in the line and in the template."""
    best = (0.0, 0, 0, 0, 0)
    score, from_line, from_template, at_line, at_template = 0.0, 0, 0, 0, 0
    for m in SequenceMatcher(None, template, line, autojunk=False).get_matching_blocks()[:-1]:
        score -= CHANGE_PRICE * (m.b - at_line + m.a - at_template)
        if score <= 0:
            score, from_line, from_template = 0.0, m.b, m.a
        at_line, at_template = m.b + m.size, m.a + m.size
        score += m.size
        best = max(best, (score, from_line, at_line, from_template, at_template))
    return best


class TemplateRanker:
    """Compressors for all templates; made once per task."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        import zstandard

        self.alone = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False)
        self.templates = []
        self.runs, self.notice_runs = set(), set()
        for name, text in templates:
            dictionary = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=3)
            given = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False, write_checksum=False)
            words = plain_words(text)
            self.templates.append((name, words, given))
            runs = set(zip(*(words[i:] for i in range(SHARED_WORDS))))
            self.runs |= runs
            if len(words) <= 2 * PIECE_WORDS:
                self.notice_runs |= runs

    def ranked(self, text: str, words: list[str]) -> list[tuple[float, int]]:
        """Share of bytes that each template saves, and its negative number; the highest first."""
        raw = text.encode()
        alone = len(self.alone.compress(raw))
        return sorted(
            (
                (1 - len(given.compress(raw)) / alone, -i)
                for i, (_, template, given) in enumerate(self.templates)
                if len(template) <= LONG_TEXT or len(words) >= PIECE_WORDS
            ),
            reverse=True,
        )

    def found(self, line: str) -> list[dict]:
        """The license a line is worded like, or else those of the notices among its words."""
        if whole := self.best(line):
            return [whole]
        by_name: dict[str, dict] = {}
        words = [(m[0].lower(), m.start(), m.end()) for m in re.finditer(r"[^\W_]+", line)]
        runs = list(zip(*([w for w, _, _ in words[i:]] for i in range(SHARED_WORDS))))
        shared = [i for i, run in enumerate(runs) if run in self.runs]
        cuts = [0, *(i for i in range(1, len(shared)) if shared[i] - shared[i - 1] > STRETCH_GAP), len(shared)]
        open_stretches = [(shared[a], shared[b - 1] + SHARED_WORDS) for a, b in zip(cuts, cuts[1:]) if b > a]
        while open_stretches:
            first, end = open_stretches.pop()
            if end - first < PIECE_WORDS and self.notice_runs.isdisjoint(runs[first : max(end - SHARED_WORDS + 1, first)]):
                continue
            if notice := self.best_notice(line[words[first][1] : words[end - 1][2]], [w for w, _, _ in words[first:end]]):
                a, b, row = notice
                if row["license"] not in by_name or row["changed_words"] < by_name[row["license"]]["changed_words"]:
                    by_name[row["license"]] = row
                open_stretches += [(first, first + a), (first + b, end)]
        return [by_name[name] for name in sorted(by_name)]

    def best_notice(self, text: str, words: list[str]) -> tuple[int, int, dict] | None:
        """The best matching notice or piece of a license inside a stretch: its bounds and what is reported."""
        ranked, best = self.ranked(text, words), None
        for reduction, i in ranked:
            if reduction < ranked[:COMPARED_TEMPLATES][-1][0]:
                break
            name, template, _ = self.templates[-i]
            score, first, end, from_template, to_template = best_stretch(words, template)
            left_out = len(template) - (to_template - from_template)
            if score >= PIECE_WORDS or score > CHANGE_PRICE * left_out and left_out <= MOST_CHANGED * len(template):
                if best is None or score > best[0]:
                    best = score, first, end, name, reduction, template[from_template:to_template]
        if best is None:
            return None
        _, first, end, name, reduction, part = best
        changed, wording = wording_differences(words[first:end], part)
        return first, end, {"license": name, "reduction": reduction, "changed_words": changed, "changes": wording}

    def best(self, line: str) -> dict | None:
        """The template a line is worded like, or None."""
        words, closest = plain_words(line), None
        ranked = self.ranked(line, words)
        if not ranked:
            return None
        # Templates that save as much as the last one compared are compared too.
        least = max(LEAST_REDUCTION, ranked[:COMPARED_TEMPLATES][-1][0])
        for reduction, i in ranked:
            if reduction < least:
                break
            name, template, _ = self.templates[-i]
            changed, wording = wording_differences(words, template)
            if changed <= MOST_CHANGED * len(words) and (closest is None or changed < closest["changed_words"]):
                closest = {"license": name, "reduction": reduction, "changed_words": changed, "changes": wording}
        return closest


def license_lines(documents: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """Every license line of `documents` (doc_id, text), once for each license it names.

    Returns doc_id, line_number (from 1), license, reduction (share of bytes the
    template saves), changed_words, changes (added +words and missing -words) and line.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, offsets = text_bytes(pa.array([text for _, text in templates], pa.string()))
        known = np.unique(hash_shingles(*hash_words(LOWER[data], offsets, IS_PUNCTUATION), SHARED_WORDS)[0])
        ranker = TemplateRanker(templates) if templates else None
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            rows = []
            for first, last in blocks(offsets) if templates else ():
                part = LOWER[data[offsets[first] : offsets[last]]]
                runs, ends = hash_shingles(*hash_words(part, offsets[first : last + 1] - offsets[first], IS_PUNCTUATION), SHARED_WORDS)
                place = np.minimum(np.searchsorted(known, runs), len(known) - 1)
                hits = np.add.reduceat(np.append(known[place] == runs, False), ends[:-1]) * (np.diff(ends) > 0)
                for i in np.flatnonzero(hits) + first:
                    doc_id = batch.column("doc_id")[int(i)].as_py()
                    for number, line in enumerate(batch.column("text")[int(i)].as_py().splitlines(), 1):
                        if len(line) < 8 or not shares_run(line, known):
                            continue
                        rows += [{"doc_id": doc_id, "line_number": number, **found, "line": line} for found in ranker.found(line)]
            yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, line_number int, license string, reduction double, changed_words int, changes string, line string"
    )


SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("line_number", pa.int32()),
        ("license", pa.string()),
        ("reduction", pa.float64()),
        ("changed_words", pa.int32()),
        ("changes", pa.string()),
        ("line", pa.string()),
    ]
)


def shares_run(line: str, known: np.ndarray) -> bool:
    """Whether a line holds a run of SHARED_WORDS words of a template."""
    data = np.frombuffer(line.encode(), dtype=np.uint8)
    words, bounds = hash_words(LOWER[data], np.array([0, len(data)]), IS_PUNCTUATION)
    if len(words) < SHARED_WORDS:
        return False
    runs = hash_shingles(words, bounds, SHARED_WORDS)[0]
    return bool((known[np.minimum(np.searchsorted(known, runs), len(known) - 1)] == runs).any())
