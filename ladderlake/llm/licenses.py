"""Finding known licence texts and notices in documents by the digest of their canonical form.

Two texts have the same canonical form when they differ only in case,
punctuation, white space, copyright lines and equivalent spellings.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in a licence, each with the one that is kept.
SPELLINGS = {"licence": "license", "sub-license": "sublicense", "non-commercial": "noncommercial", "organisation": "organization", "whilst": "while", "https": "http"}
VERSION = r"\bv(ersion)? ?(?=\d)"  # "version 2", "v 2" and "v2" mean the same

_PERMISSION = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF '
    "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
    "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR "
    "IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)

# Whole texts of the short licences; TEXTS has those of the others.
KNOWN = [
    (
        "MIT",
        "MIT License\n"
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n"
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n"
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, '
        "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
        "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
        "IN THE SOFTWARE.",
    ),
    ("ISC", f"ISC License\n{_PERMISSION}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_WARRANTY}"),
    ("ISC", f"ISC License\n{_PERMISSION.replace('and/or', 'and')}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_WARRANTY}"),
    ("0BSD", f"Zero-Clause BSD\n{_PERMISSION}.\n{_ISC_WARRANTY}"),
]

# What one-line notices call each licence.
NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL version 3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", 'Apache License, Version 2.0 (the "License")'],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL version 2", "GPL version 2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL version 3", "GPL version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL version 3"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
}
OPENINGS = ["", *(f"This {thing} is " for thing in ("work", "project", "software", "program", "library", "package", "file", "code", "document"))]
GRANTS = ["licensed", "released", "distributed", "available", "made available", "published"]


def notices() -> list[tuple[str, str]]:
    """One-line notices with their licence: every opening and grant with each name, and the identifiers in file headers."""
    lines = [(name, f"{opening}{grant} under {the}{called}.") for name, all_names in NAMES.items() for called in all_names for the in ("the ", "") for opening in OPENINGS for grant in GRANTS]
    lines += [(name, f"SPDX-License-Identifier: {name}{more}") for name in NAMES for more in ("", "-only")]
    return lines + [("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.")]


TEXTS = Path(__file__).with_name("license_texts")  # one file a licence, headed by a paragraph with its title

# Other titles that stand above the same text.
TITLES = {
    "MIT": ["The MIT License (MIT)", "The MIT License", "MIT License (MIT)"],
    "ISC": ["The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": ["The BSD 2-Clause License", "Simplified BSD License", "BSD License", "The BSD License"],
    "BSD-3-Clause": ["The BSD 3-Clause License", "New BSD License", "Modified BSD License", "BSD License", "The BSD License"],
}
ADDRESS = r"51 Franklin St(reet)?,\s+Fifth\s+Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA"
OLD_ADDRESS = "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"
END = "END OF TERMS AND CONDITIONS"  # what follows tells how to apply the licence and is often left out


def whole_text_forms(name: str, title: str, body: str) -> set[str]:
    """The forms in which a licence is handed on: under any title or none, without list numbers, and without what follows its terms."""
    bodies = {body, re.sub(ADDRESS, OLD_ADDRESS, body), re.sub(r"(?m)^\s*\d\.\s+", "", body)}
    bodies |= {b[: b.index(END)] + end for b in bodies if END in b for end in ("", END)}
    return {f"{t}\n{b}" for t in ("", title, title.strip().split("\n")[0], *TITLES.get(name, [])) for b in bodies}


def canonical(text: Column) -> Column:
    """The canonical form of one line or text; empty for a copyright line."""
    text = F.lower(text)
    for spelling, kept in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(kept))
    plain = F.regexp_replace(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), VERSION, "v ")
    return F.when(plain.rlike(r"^(c )?copyright |^c \d{4} |^all rights reserved"), F.lit("")).otherwise(plain)


def known_licenses(spark: SparkSession) -> DataFrame:
    """All ``notices``, and the whole texts in ``KNOWN`` and ``TEXTS`` in all their forms."""
    whole = [(name, *text.split("\n", 1)) for name, text in KNOWN]
    whole += [(path.stem, *path.read_text("utf-8").lstrip().split("\n\n", 1)) for path in sorted(TEXTS.glob("*.txt"))]
    rows = notices() + [(name, text) for name, title, body in whole for text in sorted(whole_text_forms(name, title, body))]
    return spark.createDataFrame(rows, "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Documents that are, or have a line that is, one of the ``known(license, text)``.

    ``docs`` needs ``doc_id`` and ``text``. One row per finding: ``doc_id``,
    ``license`` and ``line`` (from 0), or -1 where the whole text is the licence.
    Null and blank texts, and texts of copyright lines alone, match nothing.
    Repeated rows are all reported; without documents or licences the result is empty.
    """
    lines = lambda text: F.transform(F.split(text, "\r?\n"), canonical)
    whole = lambda lines: F.array_join(F.filter(lines, lambda x: x != ""), " ")
    digests = known.select("license", F.sha2(whole(lines(F.col("text"))), 256).alias("digest")).distinct()
    units = docs.select("doc_id", F.explode(F.array(lines(F.col("text")))).alias("lines")).where("lines is not null")
    units = units.select("doc_id", F.posexplode(F.concat(F.array(F.when(F.size("lines") > 1, whole("lines"))), "lines")).alias("place", "unit"))
    units = units.where("unit != ''").select("doc_id", (F.col("place") - 1).alias("line"), F.sha2("unit", 256).alias("digest"))
    return units.join(digests, "digest").select("doc_id", "license", "line")
