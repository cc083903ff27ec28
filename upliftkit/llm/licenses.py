"""License notices in documents: MinHash over sliding windows, then exact containment.

A notice is a few words in the middle of a text, so whole texts cannot be
compared with it. For each template length, every window of as many shingles
is given a MinHash signature. One changed word spoils as many shingles as a
shingle has words, so those of short notices are narrower than the five words
that whole license texts have. Bands of signature rows retrieve
templates: with ``BANDS`` bands of ``ROWS`` rows, a window that shares 80% of
its shingles with a template (Jaccard) is retrieved with a probability of
1 - (1 - 0.8 ** ROWS) ** BANDS = 0.9999. A retrieved template counts when the
window really holds at least ``CONTAINED`` of its shingles.

A notice of up to five words is one shingle as wide as itself.

Minima over windows of any length come from minima over lengths that double,
so a text is passed over a few times for each signature row, whatever the
number of templates.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upliftkit.config import table_path
from upliftkit.llm.words import hash_all, mix, roll

#: Words of a shingle, by the least words of the templates that have it.
SHINGLES = {40: 5, 16: 3, 6: 2}
BANDS = 9
ROWS = 2
CONTAINED = 0.8

#: Licenses whose machine-readable notice, "SPDX-License-Identifier: MIT", is looked for.
IDENTIFIERS = (
    "Apache-2.0 MIT BSD-2-Clause BSD-3-Clause ISC Unlicense GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 AGPL-3.0 MPL-2.0 EPL-2.0"
    " CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0"
).split()

#: Notices, and whole texts of the short licenses, by the SPDX identifier of their license.
TEMPLATES = [
    *((name, f"SPDX-License-Identifier: {name}") for name in IDENTIFIERS),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License 2.0"),
    ("Apache-2.0", "Released under the Apache License 2.0"),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
        " files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy,"
        " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software"
        " is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be"
        " included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY"
        " KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND"
        " NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,"
        " WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR"
        " OTHER DEALINGS IN THE SOFTWARE.",
    ),
    ("MIT", "This project is licensed under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Released under the MIT License"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided"
        " that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("ISC", "Licensed under the ISC License"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile,"
        " sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or"
        " non-commercial, and by any means.",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-2-Clause", "Licensed under the Simplified BSD License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0"),
    ("GPL-2.0", "Licensed under the GNU General Public License v2.0"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License v3.0"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License v2.1"),
    (
        "LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License v3.0"),
    ("GPL-3.0", "either version 3 of the License, or (at your option) any later version"),
    ("GPL-2.0", "either version 2 of the License, or (at your option) any later version"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("Proprietary", "All rights reserved. No part of this publication may be reproduced without permission"),
    ("Proprietary", "All rights reserved"),
]

FOUND = "array<struct<license: string, template: int, start: int, words: int, contained: double>>"

_TOKEN = re.compile(rb"[^\W_]+")

#: Shingles that are worked on at once, which fit a processor's cache.
_PART = 100_000


def _tokens(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits in lower case; other letters break a run, in templates and texts alike."""
    return _TOKEN.findall(text.lower().encode("utf-8", "replace"))


class TemplateIndex:
    """Finds ``templates`` (license, text) in texts."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.templates: list[tuple[str, int, np.ndarray]] = []
        # For each shingle width, the template lengths in shingles.
        self.lengths: dict[int, list[int]] = {}
        # For each width, length and band, the templates by band value, and a table that most other values fail.
        self.bands: dict[tuple[int, int, int], tuple[np.ndarray, dict[int, list[int]]]] = {}
        for n, (name, text) in enumerate(templates):
            hashes = hash_all(_tokens(text))
            if not len(hashes):
                raise ValueError("A template needs at least one word.")
            width = next((w for least, w in SHINGLES.items() if len(hashes) >= least), len(hashes))
            shingles = roll(hashes, width)
            self.templates.append((name, width, shingles))
            self.lengths[width] = sorted({len(shingles), *self.lengths.get(width, ())})
            for band in range(BANDS):
                value = sum(int(mix(shingles, band * ROWS + r).min()) * (2 * r + 1) for r in range(ROWS)) % 2**64
                quick, exact = self.bands.setdefault((width, len(shingles), band), (np.zeros(1 << 16, dtype=bool), {}))
                quick[value & 0xFFFF] = True
                exact.setdefault(value, []).append(n)

    def find(self, texts: list[str | None]) -> list[list[dict]]:
        """Templates in each text with their place; of overlapping hits of one template the fullest.

        A notice inside a longer one of the same license is part of that one.
        Texts are laid end to end, so that short ones share each pass.
        """
        hashes = [hash_all(_tokens(t)) if t else np.zeros(0, np.uint64) for t in texts]
        best: list[dict[tuple[int, int], dict]] = [{} for _ in texts]
        for width in self.lengths:
            self._find_by_width(width, [roll(h, width) for h in hashes], best)
        return [_outermost(list(found.values())) for found in best]

    def _find_by_width(self, width: int, shingles: list[np.ndarray], best: list[dict[tuple[int, int], dict]]) -> None:
        ends = np.cumsum([len(s) for s in shingles])
        line = np.concatenate([*shingles, np.zeros(0, np.uint64)])
        for at in range(0, len(line), _PART):
            # Parts overlap by the longest template, so none is cut.
            for n, start in sorted(self._retrieve(width, line[at : at + _PART + self.lengths[width][-1]])):
                name, _, template = self.templates[n]
                start += at
                of = int(np.searchsorted(ends, start, side="right"))
                contained = float(np.isin(template, line[start : min(start + len(template), ends[of])]).mean())
                if contained < CONTAINED:
                    continue
                start -= int(ends[of]) - len(shingles[of])
                near = next((k for k in best[of] if k[0] == n and start - k[1] < len(template)), (n, start))
                if near not in best[of] or best[of][near]["contained"] < contained:
                    words = len(template) + width - 1
                    best[of][near] = {"license": name, "template": n, "start": start, "words": words, "contained": contained}

    def _retrieve(self, width: int, shingles: np.ndarray) -> set[tuple[int, int]]:
        found = set()
        lengths = self.lengths[width]
        # Windows of one shingle are equal or share nothing, so one band tells.
        for band in range(BANDS if lengths[-1] > 1 else 1):
            values: dict[int, np.ndarray] = {}
            for r in range(ROWS):
                low, size = mix(shingles, band * ROWS + r), 1
                for length in lengths:
                    while 2 * size <= length and len(low) > size:
                        low = np.minimum(low[:-size], low[size:])
                        size *= 2
                    ends = len(shingles) - length + 1
                    if ends > 0:
                        least = np.minimum(low[:ends], low[length - size : length - size + ends]) * np.uint64(2 * r + 1)
                        values[length] = values[length] + least if length in values else least
            for length, value in values.items():
                quick, exact = self.bands[width, length, band]
                for start in np.flatnonzero(quick[(value & np.uint64(0xFFFF)).astype(np.int64)]).tolist():
                    found.update((n, start) for n in exact.get(int(value[start]), ()))
        return found


def _outermost(found: list[dict]) -> list[dict]:
    """``found`` in order of place, without notices that lie inside another of their license."""
    kept, reach = [], {}
    for f in sorted(found, key=lambda f: (f["start"], -f["words"], f["template"])):
        end = f["start"] + f["words"]
        if end > reach.get(f["license"], 0):
            reach[f["license"]] = end
            kept.append(f)
    return sorted(kept, key=lambda f: (f["start"], f["template"]))


@lru_cache(maxsize=1)
def _index(templates: tuple[tuple[str, str], ...]) -> TemplateIndex:
    return TemplateIndex(list(templates))


def find_licenses(text: Column, templates: list[tuple[str, str]] | None = None) -> Column:
    """License notices in a column of texts, with their place and extent in words; none for a null or empty text."""
    sent = tuple(templates or TEMPLATES)

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series(_index(sent).find(texts.tolist()), dtype=object)

    return find(text.cast("string"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice found in a document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return docs.select("doc_id", find_licenses(F.col("text")).alias("found")).select("doc_id", F.expr("inline(found)"))
