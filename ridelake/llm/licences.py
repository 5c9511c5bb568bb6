"""Licence notices inside documents, found by MinHash over overlapping windows.

A notice is its set of five-word shingles; a shorter one is a single shingle of
all its words. Notices of similar length form a class. Texts are cut into blocks of half the
class's longest notice, and a window is as many blocks as a notice can touch,
so each copy lies within one that is mostly notice. A window whose least hash
equals a notice's under any of several hash functions, each a band of its own,
proposes this notice; a class has as many bands as a copy needs to be proposed
with a probability of 0.9999. The exact share of the notice's shingles in the
window then decides.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import Runs, columns, map_batches, stream, text_slices

SHINGLE_WORDS = 5
MISSED = 1e-4

# The BSD licences share their first words and two conditions; the longer one adds a third.
BSD_PERMISSION = ("Redistribution and use in source and binary forms, with or without modification, are "
                  "permitted provided that the following conditions are met: ")
BSD_CONDITIONS = ("1. Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
                  "notice, this list of conditions and the following disclaimer in the documentation and/or other "
                  "materials provided with the distribution. ")
BSD_ENDORSEMENT = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                   "endorse or promote products derived from this software without specific prior written permission.")

# Standard notices by SPDX licence identifier; reserved rights have none, so theirs is a LicenseRef.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("BSD-2-Clause", BSD_PERMISSION),
    ("BSD-3-Clause", BSD_PERMISSION),
    ("BSD-2-Clause", BSD_PERMISSION + BSD_CONDITIONS),
    ("BSD-3-Clause", BSD_PERMISSION + BSD_CONDITIONS + BSD_ENDORSEMENT),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms "
                         "of the GNU General Public License as published by the Free Software Foundation, either "
                         "version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms "
                         "of the GNU General Public License as published by the Free Software Foundation; either "
                         "version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms "
                          "of the GNU Lesser General Public License as published by the Free Software Foundation, "
                          "either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms "
                          "of the GNU Lesser General Public License as published by the Free Software Foundation; "
                          "either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms "
                          "of the GNU Affero General Public License as published by the Free Software Foundation, "
                          "either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright to the public domain."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

# Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
_BREAK = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])


class NoticeClass:
    """Notices of similar length in shingles of ``words`` words, with their least hashes in each band."""

    def __init__(self, words: int, notices: list[tuple[int, np.ndarray]], share: float):
        self.words, self.notices = words, notices
        longest, shortest = (f(len(s) for _, s in notices) for f in (max, min))
        self.block = max(1, longest // 2)
        self.reach = ceil((longest - 1) / self.block) + 1
        window = self.reach * self.block
        similarity = min(0.9999, share * shortest / (window + (1 - share) * shortest))
        bands = ceil(log(MISSED) / log(1 - similarity))
        self.factors, self.shifts = stream(21, bands), stream(22, bands)
        self.least = np.array([[self.hash(k, s).min() for _, s in notices] for k in range(bands)])

    def hash(self, band: int, shingles: np.ndarray) -> np.ndarray:
        return (shingles ^ self.shifts[band]) * self.factors[band]

    def proposals(self, shingles: np.ndarray) -> set[tuple[int, int, int]]:
        """(first shingle, end, notice's place) of windows that may hold a notice."""
        found = set()
        heads = np.arange(0, len(shingles), self.block)
        for band, wanted in enumerate(self.least):
            blocks = np.minimum.reduceat(self.hash(band, shingles), heads)
            window = blocks.copy()
            for k in range(1, min(self.reach, len(blocks))):
                window[:-k] = np.minimum(window[:-k], blocks[k:])
            for at in np.flatnonzero(np.isin(window, wanted)):
                found |= {(int(heads[at]), int(heads[at]) + self.reach * self.block, int(n))
                          for n in np.flatnonzero(wanted == window[at])}
        return found


def _shingles(data: np.ndarray, bounds: np.ndarray, sizes: set[int]) -> tuple[Runs, dict]:
    """The words of texts, and (first word, hash) of their shingles for each size."""
    words = Runs(data, bounds, _BREAK)
    hashes = words.hashes()
    return words, {size: words.windows(hashes, size) for size in sizes}


def notice_classes(notices: list[tuple[str, str]], share: float) -> list[NoticeClass]:
    """Notices by class; a notice must have a word."""
    classes: dict[tuple, list] = {}
    (_, texts), = text_slices(pa.array([text for _, text in notices]), lower=True, size=1 << 40)
    words, shingles = _shingles(texts.data, texts.bounds, set(range(1, SHINGLE_WORDS + 1)))
    for number, (name, _) in enumerate(notices):
        size = min(SHINGLE_WORDS, int(words.counts[number]))
        if not size:
            raise ValueError(f"a notice of {name} has no words")
        at, hashes = shingles[size]
        own = np.unique(hashes[words.owner[at] == number])
        classes.setdefault((size, len(own).bit_length()), []).append((number, own))
    return [NoticeClass(size, c, share) for (size, _), c in classes.items()]


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, share: float = 0.8,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, licences, notices) of every row's whole text.

    ``notices`` lists each place that holds at least ``share`` of a notice's
    shingles, as licence, first_word, n_words and share. Of overlapping ones that
    with the most words in common stays, then the fullest; equally good ones all
    stay. ``licences`` has their distinct names in order. A NULL text has none. Ids are passed
    through, whether NULL or repeated.
    """
    classes = notice_classes(notices, share)
    sizes = {group.words for group in classes}

    def scan(batch):
        for rows, texts in text_slices(batch.column("text"), lower=True):
            words, by_size = _shingles(texts.data, texts.bounds, sizes)
            places: list[list] = [[] for _ in texts.counts]
            for group in classes:
                at, shingles = by_size[group.words]
                if not len(at):
                    continue
                owner = words.owner[at]
                for start, stop, n in group.proposals(shingles):
                    number, own = group.notices[n]
                    hit = start + np.flatnonzero(np.isin(shingles[start:stop], own))
                    for doc in np.unique(owner[hit]):
                        mine = hit[owner[hit] == doc]
                        common = len(np.unique(shingles[mine]))
                        if common >= share * len(own):
                            first = int(at[mine[0]] - words.first[doc])
                            places[doc].append((-common - group.words, -common / len(own), notices[number][0], first,
                                                int(at[mine[-1]] - at[mine[0]]) + group.words))
            found = [_fullest(p) for p in places]
            yield pa.RecordBatch.from_arrays(
                [columns(batch, rows, ["id"])["id"],
                 pa.array([sorted({p["licence"] for p in f}) for f in found], pa.list_(pa.string())),
                 pa.array(found, pa.list_(_PLACE))], names=["id", "licences", "notices"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return map_batches(source, scan, f"id {source.schema['id'].dataType.simpleString()}, licences array<string>, "
                       "notices array<struct<licence string, first_word long, n_words long, share double>>") \
        .withColumnRenamed("id", id_column)


_PLACE = pa.struct([("licence", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                    ("share", pa.float64())])


def _fullest(places: list[tuple]) -> list[dict]:
    """The places that no better one overlaps, in text order; of one licence, no two that overlap."""
    chosen: list[tuple] = []
    for place in sorted(set(places)):
        *rank, name, first, n = place
        if all(first >= c[3] + c[4] or first + n <= c[3] or (rank == [*c[:2]] and name != c[2]) for c in chosen):
            chosen.append(place)
    return [{"licence": name, "first_word": first, "n_words": n, "share": -part}
            for _, part, name, first, n in sorted(chosen, key=lambda c: (c[3], c[2]))]
