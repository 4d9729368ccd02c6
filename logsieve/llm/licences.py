"""Licence scans by word bigrams.

Each line of a text, each block of lines between blank ones, and each run of
words that seems to hold a notice is compared with the notices below by the
Dice coefficient of their sets of word bigrams, in lower case.  A notice is
passed over when the whole text has too few of its bigrams.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame

# Notices by which texts declare their licence, under the SPDX name where there is one.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "Licensed under the MIT License.",
    ),
    "GPL-3.0-only": ("This work is licensed under the GNU General Public License, version 3.",),
    "GPL-2.0-only": ("This work is licensed under the GNU General Public License, version 2.",),
    "LGPL-3.0-only": ("This work is licensed under the GNU Lesser General Public License, version 3.",),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.",),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.",),
    # The sentence with which both begin doesn't tell them apart; their full texts do.
    "BSD-2-Clause OR BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC0-1.0": ("Released into the public domain under CC0 1.0.",),
    "all-rights-reserved": ("All rights reserved.",),
}


def _gnu_headers() -> dict[str, tuple[str, ...]]:
    """The headers that the GNU licences recommend for source files."""
    out = {}
    for short, kind, versions in (("GPL", "", "23"), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", "3")):
        for version in versions:
            start = (
                "This {} is free software: you can redistribute it and/or modify it under the terms of the "
                f"GNU {kind}General Public License as published by the Free Software Foundation, "
            )
            name = f"{short}-{float(version)}"
            for end, text in (("only", f"version {version} of the License."), ("or-later", f"either version {version} of the License, or (at your option) any later version.")):
                out[f"{name}-{end}"] = tuple(start.format(work) + text for work in ("program", "library"))
    return out


def _whole_texts() -> dict[str, tuple[str, ...]]:
    """The full licence texts beside this module, by the names of their files."""
    files = resources.files(__package__).joinpath("licence_texts").iterdir()
    return {x.name.removesuffix(".txt"): (x.read_text("utf-8"),) for x in files if x.name.endswith(".txt")}


for _more in (_gnu_headers(), _whole_texts()):
    NOTICES |= {name: NOTICES.get(name, ()) + texts for name, texts in _more.items()}

# The tag by which source files name their licence.
for _name in [name for name in NOTICES if " " not in name and name != "all-rights-reserved"]:
    NOTICES[_name] = (*NOTICES[_name][:-1], f"SPDX-License-Identifier: {_name}", NOTICES[_name][-1])

LEAST_DICE = 0.8

_WORDS = re.compile(r"[^\W_]+")


def bigrams(words: list[str]) -> frozenset[tuple[str, str]]:
    """Pairs of neighbouring words; an only word is paired with nothing."""
    return frozenset(zip(words, words[1:])) if len(words) != 1 else frozenset({(words[0], "")})


class Scanner:
    """Finds the passages of a text that are like a notice."""

    def __init__(self, notices: dict[str, tuple[str, ...]], least: float):
        self.least = least
        self.ratio = least / (2 - least)  # of the sizes of two sets that can reach the threshold
        worded = [(name, _WORDS.findall(text.lower())) for name, texts in notices.items() for text in texts]
        self.notices = [(name, words, bigrams(words)) for name, words in worded if words]

    def windows(self, words: list[str], notice: list[str]) -> set[tuple[int, int]]:
        """Runs of words from where the notice seems to start to where it seems to end.

        Every shared pair of words tells where the notice would start if nothing
        was added or left out before it, and where it would end if nothing was after it.
        """
        if len(notice) == 1:
            return {(i, i + 1) for i, word in enumerate(words) if word == notice[0]}
        places = {pair: i for i, pair in reversed(list(enumerate(zip(notice, notice[1:]))))}
        votes = Counter(i - places[pair] for i, pair in enumerate(zip(words, words[1:])) if pair in places)
        starts = sorted(start for start, n in votes.items() if 8 * n >= len(places))
        size, out = len(notice), set()
        for start in starts:
            near = starts[bisect_left(starts, start - size * (1 - self.ratio)) : bisect_right(starts, start + size * (1 / self.ratio - 1))]
            out |= {(max(start, 0), min(other + size, len(words))) for other in near}
        return out

    def scan(self, text: str | None) -> list[tuple[int, str, float]]:
        """(line, licence, coefficient) of every notice; of passages that overlap, the one with most in common counts."""
        text = (text or "").lower()
        words = _WORDS.findall(text)
        own = frozenset(zip(words, words[1:])) | ({(w, "") for w in words} if any(len(n) == 1 for _, n, _ in self.notices) else set())
        # A passage can only be like a notice if it has this share of its pairs.
        likely = [x for x in self.notices if len(own) >= self.ratio * len(x[2]) - 1e-9 and len(own & x[2]) >= self.ratio * len(x[2]) - 1e-9]
        if not likely:
            return []
        line_of, whole, start = [], set(), 0
        for at, line in enumerate([*text.split("\n"), ""]):
            before = len(line_of)
            line_of += [at] * len(_WORDS.findall(line))
            whole.add((before, len(line_of)))
            if not line.strip():
                whole.add((start, before))
                start = before
        passages = {(a, b): bigrams(words[a:b]) for a, b in whole if a < b}
        found = []
        for name, notice, pairs in likely:
            fresh = {(a, b): bigrams(words[a:b]) for a, b in self.windows(words, notice) if a < b}
            for (a, b), other in (passages | fresh).items():
                both = len(other & pairs)
                if (score := 2 * both / (len(other) + len(pairs))) >= self.least:
                    found.append((len(other) + len(pairs) - 3 * both, name, a, b, score))
        out, taken = [], bytearray(len(words))
        for _, name, a, b, score in sorted(found):
            if not any(taken[a:b]):
                taken[a:b] = b"\1" * (b - a)
                out.append((line_of[a], name, score))
        return sorted(out)


def scan_licences(
    df: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, least: float = LEAST_DICE, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, line, licence, dice): every licence notice in every whole text, by the number of its line from 0.

    Texts without a notice, null and empty ones give no row; repeated rows
    give their notices again, and a null key stays null.
    """
    schema = df.select(key).schema.add("line", "long").add("licence", "string").add("dice", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices, least)
        for batch in batches:
            found = [(i, *x) for i, value in enumerate(batch.column(text)) for x in scanner.scan(value.as_py())]
            rows = pa.array([x[0] for x in found], pa.int64())
            columns = [pa.array([x[k] for x in found], kind) for k, kind in ((1, pa.int64()), (2, pa.string()), (3, pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(key).take(rows), *columns], names=schema.names)

    return df.select(key, text).mapInArrow(run, schema)
