"""Licences in a corpus, found by digests of canonical texts.

A text is brought to a canonical form: lower case, without copyright lines and
punctuation, with one spelling for words that licences spell in several ways.
The digest of the entire text is then looked up among those of known licences.
Notices are mostly one line of a longer document, so every line is looked up as
a text of its own too.
"""

from __future__ import annotations

import hashlib
import re
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import plain_words, text_bytes

# Lines that name the holder, but not lines of running text that happen to start with "copyright".
_COPYRIGHT = re.compile(
    rb"^\W*(?:(?i:copyright):?[ \t]+(?:(?i:\(c\))|[\xc2<\[{\d]|by\b|the\b|(?!(?i:holder|owner|notice|licen[cs]e|law|act|treaty|and|or|statement))[A-Z])"
    rb"|(?i:\(c\))\s*(?:\d{4}|(?i:copyright))|\xc2\xa9|(?i:all rights reserved)).*$", re.MULTILINE)

# Spellings that licence texts use interchangeably.
SPELLINGS = {b"licence": b"license", b"licences": b"licenses", b"licenced": b"licensed", b"sublicence": b"sublicense",
             b"organisation": b"organization", b"favour": b"favor", b"merchantibility": b"merchantability",
             b"noninfringement": b"non infringement", b"https": b"http", b"v2": b"version 2", b"v3": b"version 3"}

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
{_WARRANTY}"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} General Public License
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} General Public License for more details.
You should have received a copy of the GNU {name} General Public License along with this {work}. If not, see <https://www.gnu.org/licenses/>."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_TERMS_END = "END OF TERMS AND CONDITIONS"
_TITLES = {"BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License", "Zlib": "zlib License"}


def _whole_licenses() -> list[tuple[str, str]]:
    """Full texts, whose files are named by SPDX identifier and, after a plus sign, edition; also as they are often shortened or titled."""
    found = []
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt").split("+")[0], file.read_text("utf-8")
        texts = [text]
        if _TERMS_END in text:  # instructions for authors follow
            terms = text[:text.index(_TERMS_END)]
            texts += [terms, terms + _TERMS_END]
        if name in _TITLES:
            texts.append(re.sub(r"^\s*\d\.\s", "", text, flags=re.MULTILINE))  # with bullets instead of numbers
            texts += [f"{_TITLES[name]}\n\n{t}" for t in texts]
        found += [(name, t) for t in texts]
    return found


# Known texts: SPDX identifier, whole licences and headers first, then usual one-line notices.
KNOWN_TEXTS = [
    ("MIT", _MIT),
    ("MIT", f"MIT License\n{_MIT}"),
    ("MIT", f"The MIT License (MIT)\n{_MIT}"),
    ("ISC", _ISC),
    ("ISC", f"ISC License\n{_ISC}"),
    ("Apache-2.0", _APACHE),
    *_whole_licenses(),
    *((f"{short}-{version}.0-or-later", _GNU_HEADER.format(work=work, name=name, version=version))
      for short, name, version in (("GPL", "", 2), ("GPL", "", 3), ("LGPL", "Lesser", 3), ("AGPL", "Affero", 3)) for work in ("program", "library")),
    ("MPL-2.0", _MPL_HEADER),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def canonical_digest(text: bytes) -> bytes | None:
    """SHA-256 of a text's canonical form; null if nothing is left of it."""
    words = plain_words(_COPYRIGHT.sub(b"", text) if b"\n" in text.strip() else text)
    return hashlib.sha256(b" ".join(SPELLINGS.get(w, w) for w in words)).digest() if words else None


def text_digests(text: Column | str) -> Column:
    """Digests of the entire text and, with ``whole`` false, of its distinct lines."""
    @F.arrow_udf("array<struct<digest: binary, whole: boolean>>")
    def digests(texts: pa.Array) -> pa.Array:
        out = []
        for text in text_bytes(texts):
            lines = {canonical_digest(line) for line in set(text.split(b"\n"))} if b"\n" in text else set()
            found = [(canonical_digest(text), True), *((d, False) for d in lines)]
            out.append([{"digest": d, "whole": w} for d, w in found if d])
        return pa.array(out, pa.list_(pa.struct([("digest", pa.binary()), ("whole", pa.bool_())])))

    return digests(text)


def license_scan(docs: DataFrame, known: list[tuple[str, str]] = KNOWN_TEXTS, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per distinct document id: ``doc_id, licenses, text_license``.

    ``licenses`` are the identifiers of all known texts found as the whole text
    or a line of it, sorted; ``text_license`` is that of the whole text, or null.
    Null and empty texts have none, and rows that repeat an id are taken together.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(sorted({(canonical_digest(t.encode()), name) for name, t in known}), "digest binary, license string")
    found = (docs.select(F.col(doc_id).alias("doc_id"), F.explode_outer(text_digests(text)).alias("t"))
             .select("doc_id", "t.digest", "t.whole").join(F.broadcast(table), "digest", "left"))  # as long as ``known``
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_set("license")).alias("licenses"),
                                       F.min(F.when(F.col("whole"), F.col("license"))).alias("text_license")).withColumnRenamed("doc_id", doc_id)
