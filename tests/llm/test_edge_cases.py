"""Edge cases of the text operators; all texts are made up but for the licence wordings."""

from __future__ import annotations

from importlib import resources

from logsieve.llm.licences import LEAST_DICE, NOTICES, Scanner
from logsieve.llm.line_spread import remove_widespread_lines
from logsieve.llm.near_texts import keep_one_of_each_group
from logsieve.llm.winnowing import edited_fingerprints


def test_fingerprints_of_an_empty_table(spark):
    assert edited_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_line_ends_do_not_make_lines_differ(spark):
    rows = [(i, f"Page {i} has its own words.{end}\nPrivacy policy{end}", f"site{i}") for i, end in enumerate(["", "\r"] * 6)]
    out = remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.removed_lines for r in out} == {i: int(i > 0) for i in range(12)}


def test_one_of_identical_rows_stays(spark):
    long = " ".join(f"word{i}" for i in range(40))
    rows = [(1, long), (1, long), (2, long + " more"), (3, "Something else entirely."), (3, "Another text under one id."), (None, None), (None, None)]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [rows[0], *rows[3:]]))


def test_licences_are_told_apart():
    scanner = Scanner(NOTICES, LEAST_DICE)
    named = lambda text: {name for _, name, _ in scanner.scan(text)}
    texts = resources.files("logsieve.llm").joinpath("licence_texts")
    for name in ("BSD-2-Clause", "BSD-3-Clause"):
        assert named("Copyright 2020 Acme\n\n" + texts.joinpath(f"{name}.txt").read_text()) == {name}
    assert named("Licensed under the MIT license.") == {"MIT"}
    for name in ("MIT", "GPL-3.0-or-later", "GPL-2.0-only", "CC-BY-4.0"):
        assert named(f"# SPDX-License-Identifier: {name}\nimport os") == {name}
    grant = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    assert named(grant + ".") == {"0BSD"}
    assert named(grant + ", provided that the above copyright notice and this permission notice appear in all copies.") == {"ISC"}
