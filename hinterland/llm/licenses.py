"""Licence notices in texts, found by conditional compression.

Words such as "license" or "copyright" show where a notice may be. There the
text's words are laid beside each template's, across line breaks and comment
marks, and a template counts if few words differ and no number does. Where
several templates fit the same words, the one that saves most bytes as the
compressor's dictionary names the licence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: {}Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. {}Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""
_BSD_THIRD = """ {}Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""


def _gnu(name: str, spdx: str, version: str) -> list[str]:
    return [
        f"This work is licensed under the GNU {name}, version {version}.",
        f"GNU {name} version {version}",
        f"GNU {name} v{version}",
        _GNU.format(name, version),
        *([] if "." in version else [f"GNU {name} v{version}.0"]),
        *[f"SPDX-License-Identifier: {spdx}{end}" for end in ("", "-only", "-or-later")],
    ]


def _creative(name: str, long_name: str) -> list[str]:
    return [
        f"Licensed under CC {name} 4.0.",
        f"This work is licensed under a Creative Commons {long_name} 4.0 International License.",
        f"Creative Commons {long_name} 4.0 International Public License",
        f"SPDX-License-Identifier: CC-{name}-4.0",
    ]


#: Common notices, headings and full texts by SPDX identifier.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "MIT License",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required
by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    ],
    "GPL-2.0": _gnu("General Public License", "GPL-2.0", "2"),
    "GPL-3.0": _gnu("General Public License", "GPL-3.0", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "LGPL-2.0", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL-2.1", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL-3.0", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL-3.0", "3"),
    "BSD-2-Clause": [
        "Released under the BSD 2-Clause License.",
        "BSD 2-Clause License",
        "SPDX-License-Identifier: BSD-2-Clause",
        _BSD.format("", "") + _DISCLAIMER,
        _BSD.format("1. ", "2. ") + _DISCLAIMER,
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        _BSD.format("", "") + _BSD_THIRD.format("") + _DISCLAIMER,
        _BSD.format("1. ", "2. ") + _BSD_THIRD.format("3. ") + _DISCLAIMER,
    ],
    "MPL-2.0": [
        "This work is subject to the terms of the Mozilla Public License, version 2.0.",
        "Mozilla Public License Version 2.0",
        "Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ],
    "CC-BY-4.0": _creative("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative("BY-NC", "Attribution-NonCommercial"),
}
TRIGGER = re.compile(r"licen[cs]e|copyright", re.IGNORECASE)
WORDS = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
MAX_DIFFERENCE = 0.25


class Template:
    """One wording of a licence's notice."""

    def __init__(self, license_id: str, text: str):
        self.license = license_id
        self.words = _words(text)
        self.counts = Counter(self.words)
        self.triggers = [i for i, word in enumerate(self.words) if TRIGGER.search(word)]
        self.most = int(MAX_DIFFERENCE * len(self.words))
        wording = zstandard.ZstdCompressionDict(
            " ".join(self.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.primed = zstandard.ZstdCompressor(level=19, dict_data=wording)

    def match(self, words: list[str]) -> tuple[int, int, list[str]] | None:
        """First and last word that the template covers, and the words that differ; None if too many do."""
        if (self.counts - Counter(words)).total() > self.most:
            return None
        steps = SequenceMatcher(None, self.words, words, autojunk=False).get_opcodes()
        if steps[0][0] == "insert":
            steps = steps[1:]
        if steps[-1][0] == "insert":
            steps = steps[:-1]
        # A changed word at either end does not reach for words beyond the notice.
        kind, a, b, c, d = steps[0]
        steps[0] = kind, a, b, max(c, d - (b - a)), d
        kind, a, b, c, d = steps[-1]
        steps[-1] = kind, a, b, c, min(d, c + b - a)
        changed = [w for kind, a, b, c, d in steps if kind != "equal" for w in [*self.words[a:b], *words[c:d]]]
        if len(changed) > self.most or any(any(c.isdigit() for c in w) for w in changed):
            return None
        return steps[0][3], steps[-1][4] - 1, changed


class NoticeFinder:
    """Names the licence notices in a text."""

    def __init__(self, templates: dict[str, str | list[str]]):
        self.templates = [
            Template(name, text)
            for name, texts in templates.items()
            for text in ([texts] if isinstance(texts, str) else texts)
        ]
        self.plain = zstandard.ZstdCompressor(level=19)

    def find(self, passage: str) -> tuple[str, int, str] | None:
        """(licence, bytes saved, differing words) of the notice that saves most, or None."""
        return max((found[1:4] for found in self.notices(passage)), key=lambda n: n[1], default=None)

    def notices(self, text: str) -> list[tuple[int, str, int, str, str]]:
        """(start, licence, bytes saved, differing words, passage) of every notice, in order."""
        places = list(WORDS.finditer(text))
        words = [place.group().lower() for place in places]
        fits = {}
        for at in (i for i, word in enumerate(words) if TRIGGER.search(word)):
            for number, template in enumerate(self.templates):
                for trigger in template.triggers:
                    low = max(0, at - trigger - template.most)
                    near = words[low : at - trigger + len(template.words) + template.most]
                    if found := template.match(near):
                        first, last, changed = found
                        fits[number, low + first, low + last] = changed
        ranked = []
        for (number, first, last), changed in fits.items():
            template, raw = self.templates[number], " ".join(words[first : last + 1]).encode()
            saved = len(self.plain.compress(raw)) - len(template.primed.compress(raw))
            ranked.append((-saved, len(changed), template.license, first, last, " ".join(changed)))
        taken, notices = set(), []
        for saved, _, name, first, last, changed in sorted(ranked):
            if taken.isdisjoint(range(first, last + 1)):
                taken.update(range(first, last + 1))
                start = places[first].start()
                notices.append((start, name, -saved, changed, text[start : places[last].end()]))
        return sorted(notices)


def _words(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def license_notices(docs: DataFrame, templates: dict[str, str | list[str]] | None = None) -> DataFrame:
    """Every licence notice in the texts of `docs` (doc_id, text).

    Returns doc_id, start (character offset of the passage), license,
    saved_bytes, changed_words (words that differ from the template) and
    passage. Texts without a notice, NULL ones included, give no row. Repeated
    rows give their notices each; other columns are not read.
    """
    templates = TEMPLATES if templates is None else templates

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(templates)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                rows += [(doc_id, *notice) for notice in finder.notices(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "license", "saved_bytes", "changed_words", "passage"])

    likely = docs.select("doc_id", "text").where(F.col("text").rlike("(?i)licen[cs]e|copyright"))
    return likely.mapInPandas(
        scan, "doc_id long, start long, license string, saved_bytes long, changed_words string, passage string"
    )
