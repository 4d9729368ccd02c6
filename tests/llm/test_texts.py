"""Text operators against brute force, exact round trips and held-out rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from logsieve.llm import byte_pairs, language, licences, line_spread, near_texts, packing, quality, toxicity, winnowing
from logsieve.llm.labelled import labelled_sample
from pyspark.sql import functions as F

ODD = [None, "", " ", "\n\n", "a", "one two", "x" * 40_000, "naïve café — 日本語   b", "word " * 9_000, "1 2  3\t\r\n 4"]


def _docs(spark, texts, **more):
    """Documents with clashing extra columns and ids in no order."""
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for name in ("score", "n_tokens", "part", "id", "label"):
        df = df.withColumn(name, F.lit("extra"))
    return df, dict(rows)


def _words(n, seed, size=300):
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return folder


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, tokenizers):
    path = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as f:
        ranks = byte_pairs.read_ranks(f.read())
    own = tiktoken.Encoding("t", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    signs = [" ", "\n", "a", "b", "'s", "7", "é", ".", " ", "　", "語", "\x1c"]
    df, texts = _docs(spark, ODD + ["".join(rng.choices(signs, k=12)) for _ in range(300)])
    got = byte_pairs.encode_and_decode(df, path).collect()
    assert len(got) == df.count()
    for r in got:
        text = texts[r.doc_id] or ""
        ids = own.encode_ordinary(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_pairs.encode_and_decode(df.limit(0), path).count() == 0


def test_packing_loses_no_token_and_needs_no_padding(spark, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as f:
        ranks = byte_pairs.read_ranks(f.read())
    own = tiktoken.Encoding("t", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    df, texts = _docs(spark, ODD + [" ".join(_words(n * 9, n)) for n in range(60)])
    pieces = packing.pack_texts(df, path, end_id=1, capacity=256).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.token_bytes) == 4 * p.length > 0
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc_id, text in texts.items():
        parts = sorted(documents[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.token_bytes for p in parts), "<u4").tolist()
        assert ids == own.encode_ordinary(text or "") + [1]
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        lengths = [p.length for p in parts]
        assert [p.offset for p in parts] == np.cumsum([0, *lengths])[:-1].tolist()
        assert sum(lengths) <= 256 and sum(lengths).bit_count() == 1


def _groups_by_brute_force(texts, words):
    sets = {}
    for key, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, min(len(found), 1)))}
    root = {k: k for k in sets}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return {k: (len(s), top(k)) for k, s in sets.items()}


@pytest.mark.parametrize("words, region", [(2, 256), (2, 6), (5, 256)])
def test_near_duplicate_groups_equal_all_pairs(spark, words, region):
    rng = random.Random(9)
    texts = list(ODD) + ["Same Text here again", "same text HERE again", "one two"]
    for group in range(6):  # a text and copies with a few changed words: a star, not a clique
        base = _words(150, 100 + group, 5_000)
        for _ in range(18):
            copy = list(base)
            for _ in range(rng.randrange(1, 9)):
                copy[rng.randrange(150)] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
        texts.append(" ".join(base))
    df, by_id = _docs(spark, texts)
    got = near_texts.near_duplicate_groups(df, words=words, region=region).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups_by_brute_force(by_id, words)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_repeated_null_keyed_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (5, "a b c")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_texts.near_duplicate_groups(df).collect()), key=str)
    assert got == [(1, 1, True), (1, 1, True), (5, 1, False), (None, None, True)]
    assert near_texts.near_duplicate_groups(df.limit(0)).count() == 0


def test_shared_passage_is_always_in_both_fingerprints():
    rng = random.Random(2)
    passage = "".join(rng.choices("abcdefgh ", k=winnowing.GRAM + winnowing.WINDOW - 1))
    texts = ["".join(rng.choices("ijklmnop ", k=rng.randrange(400))) + passage + "q" * rng.randrange(300) for _ in range(40)]
    codes = np.array([ord(c) for t in texts for c in t], np.uint32)
    offsets = np.cumsum([0, *map(len, texts)])
    hashes, positions, bounds = winnowing.winnow(codes, offsets)
    kept = [set(hashes[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
    assert all(kept[0] & other for other in kept)
    assert (positions[bounds[:-1]] < winnowing.WINDOW).all()


def test_edited_texts_follow_descending_keys(spark):
    df, texts = _docs(spark, ODD + [" ".join(_words(n, n)) for n in range(0, 400, 9)])
    got = {r.doc_id: r for r in winnowing.edited_fingerprints(df).collect()}
    keys = sorted(texts, reverse=True)
    assert sorted(got, reverse=True) == keys
    for key, following in zip(keys, keys[1:] + keys[:1]):
        own, new = texts[key] or "", texts[following] or ""
        edited = own[: len(own) - len(own) // 3] + new[: len(own) // 3]
        assert got[key].n_chars == len(own)
        assert got[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[key].near_next <= 1
        if own == edited:
            assert got[key].near_edited == 1 and got[key].fingerprint == got[key].edited_fingerprint


def test_short_texts_stay_alike_when_a_third_is_replaced(spark):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=60))) for i in range(200)]
    got = winnowing.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.near_edited > r.near_next for r in got) >= 190
    assert any(0 < r.near_edited < 1 for r in got)


def test_toxicity_is_learnt_and_sees_through_disguise(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):  # "grubble" stands for an insult
        words = _words(rng.randrange(5, 80), i)
        rows.append((i, " ".join(words + ["grubble"] * (i % 4 == 0)), int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(labelled_sample(df.drop("toxic"), df.drop("text"), "toxic", F.col("doc_id") < 300))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(df, lexicon).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows)
    odd, texts = _docs(spark, ODD + ["what a GRuBB1E you are", "grubbIe".replace("I", "l")])
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(odd, lexicon).collect()}
    assert {k for k, v in found.items() if v >= 0.5} == {k for k, t in texts.items() if t and "grubb" in toxicity.fold(t)[:20]}


def test_disguised_words_are_folded_and_numbers_are_not_words():
    disguised = ["gr\u200bubble", "gr\u00fcbble", "gru\u0301bble", "\uff47\uff52\uff55\uff42\uff42\uff4c\uff45", "GRUBBL3"]
    assert {toxicity.fold(word).strip() for word in disguised} == {"grubble"}
    assert toxicity.fold("455 $500 1-3").strip() == ""


def test_short_words_and_writing_without_spaces_are_learnt(spark):
    rng = random.Random(6)
    signs = [chr(0x4E00 + i) for i in range(200)]
    rows = []
    for i in range(400):  # "zog" and the signs U+5F00 U+5F01 stand for insults
        spaced, toxic = i % 2 == 0, i % 4 < 2
        parts = _words(40, i) if spaced else rng.choices(signs, k=60)
        if toxic:
            parts.insert(rng.randrange(len(parts)), "zog" if spaced else "\u5f00\u5f01")
        rows.append((i, (" " if spaced else "").join(parts), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(labelled_sample(df.drop("toxic"), df.drop("text"), "toxic", F.col("doc_id") < 300))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(df, lexicon).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows)


def test_exception_phrases_do_not_count():
    machine = toxicity.Lexicon({"trash": 4.0}, ("trash can",), (0, 0, 0)).automaton()
    assert toxicity.matched_weight(machine, toxicity.fold("the trash can")) == 0
    assert toxicity.matched_weight(machine, toxicity.fold("you TR4SH, take the trash can")) == 4.0


def test_language_of_pure_mixed_and_odd_texts(spark):
    a = [" ".join("".join(random.Random(i).choices(["ka", "to", "mi"], k=4)) for _ in range(30)) for i in range(60)]
    b = [" ".join("".join(random.Random(i).choices(["bru", "schen", "ald"], k=3)) for _ in range(30)) for i in range(60)]
    df = spark.createDataFrame([(i, t, "aa" if i < 60 else "bb") for i, t in enumerate(a + b)], "doc_id long, text string, lang string")
    model = language.learn_languages(df.filter("doc_id % 4 <> 0"))
    got = {r.doc_id: r for r in language.identify_languages(df, model).collect()}
    assert all(got[i].lang_pred == ("aa" if i < 60 else "bb") for i in got)
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 !"), (3, a[0] + " " + a[1] + " " + b[0])], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify_languages(odd, model).collect()}
    assert [got[i].lang_pred for i in range(3)] == ["und"] * 3
    assert set(got[3].languages) == {"aa", "bb"}
    other = spark.createDataFrame([(0, a[0]), (1, "zyx wvu qqp rrs fgh jjx"), (2, "\U00031350\U00031351\U00031352" * 9), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify_languages(other, model).collect()}
    assert got[0].evidence > 100 and got[1].evidence < 0 and got[2].evidence < 0 and got[3].evidence == 0
    assert got[2].lang_pred != "und"  # these are letters, though of no learnt language


def test_quality_of_held_out_texts(spark):
    good = [" ".join(_words(random.Random(i).randrange(20, 300), i)) for i in range(200)]
    bad = [t[: len(t) // 2] + " | # | # |" * 40 for t in good]  # only some passages are junk
    rows = [(i, t, int(i < 200)) for i, t in enumerate(good + bad)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(labelled_sample(df.drop("quality"), df.drop("text"), "quality", F.col("doc_id") % 4 != 0))
    scores = {r.doc_id: r.score for r in quality.score_quality(df, model).collect()}
    held = [i for i in scores if i % 4 == 0]
    assert np.mean([(scores[i] >= 0.5) == (i < 200) for i in held]) > 0.95
    odd, texts = _docs(spark, ODD)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())


def test_licence_notices_are_found_whole_and_alone(spark):
    grant = licences.NOTICES["MIT"][1]
    texts = ODD + ["Some text.\nReleased under the MIT License.\nMore.", "Intro\n\n" + grant[:150] + "\n" + grant[150:] + "\n\nend", "a license"]
    df, by_id = _docs(spark, texts)
    got = {(by_id[r.doc_id], r.line, r.licence) for r in licences.scan_licences(df).collect()}
    assert got == {(texts[-3], 1, "MIT"), (texts[-2], 2, "MIT")}


def test_widespread_lines_go_and_copies_stay(spark):
    notice, own = "Read our terms before you go on.", "This very line is repeated here."
    rows = [(i, f"body {i} " + "x" * 90 + f"\n{notice}", f"site{i % 12}") for i in range(60)]
    rows += [(100 + i, f"start {i} " + "y" * 90 + f"\n{own}", f"site{i % 9}") for i in range(60)]
    rows += [(200 + i, "A whole text that was copied to all sites.", f"site{i % 12}") for i in range(30)]
    rows += [(300, None, None), (301, "", "site1"), (None, notice + "z" * 200 + f"\n{notice}", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("line", F.lit(1))
    got = line_spread.remove_widespread_lines(df)
    assert got.columns == [*df.columns, "removed_lines"]
    texts = {r.doc_id: r.text for r in got.collect()}
    assert len(texts) == len(rows)
    for key, text, _ in rows:
        assert texts[key] == (text.removesuffix(f"\n{notice}") if key and key < 60 else text)


def test_short_widespread_lines_go_and_blank_ones_stay(spark):
    rows = [(i, f"Privacy policy\n\t\nbody {i} " + "x" * 90, f"site{i % 12}") for i in range(24)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_spread.remove_widespread_lines(df).collect()}
    assert got == {i: text if i == 0 else text.removeprefix("Privacy policy\n") for i, text, _ in rows}


def test_short_text_loses_a_long_notice_unless_it_is_a_copy(spark):
    notice = "Read our terms before you go on. " * 9
    rows = [(i, f"page {i}\n{notice}", f"site{i % 12}") for i in range(24)]
    rows += [(100 + i, f"copied\n{notice}", f"site{i}") for i in range(2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_spread.remove_widespread_lines(df).collect()}
    assert got == {i: f"page {i}" if 0 < i < 100 else text for i, text, _ in rows}


def test_licence_notices_inside_longer_text_are_found():
    scan = licences.Scanner(licences.NOTICES, licences.LEAST_DICE).scan
    mit = licences.NOTICES["MIT"][1]
    header = f"/*\n * Copyright 2020 Acme.\n * All rights reserved.\n *\n * {mit[:200]}\n * {mit[200:]}\n */\nint x;"
    assert [x[:2] for x in scan("Copyright 2020 Acme. All rights reserved.")] == [(0, "all-rights-reserved")]
    assert [x[:2] for x in scan(header)] == [(2, "all-rights-reserved"), (4, "MIT")]
    assert [x[:2] for x in scan("word " * 90 + "Released under the MIT License. " + "more " * 90)] == [(0, "MIT")]


def test_licence_headers_and_full_texts_are_told_apart():
    scan = licences.Scanner(licences.NOTICES, licences.LEAST_DICE).scan
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    for kind, version, name in (("", 2, "GPL-2.0"), ("", 3, "GPL-3.0"), ("Lesser ", 3, "LGPL-3.0"), ("Affero ", 3, "AGPL-3.0")):
        assert [x[:2] for x in scan("import os\n" + header.format(kind, version))] == [(1, f"{name}-or-later")]
    for name in ("Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"):
        assert [x[1] for x in scan("Our licence follows.\n\n" + licences.NOTICES[name][-1])] == [name]


def test_text_that_mixes_five_languages_names_them_all(spark):
    rng = random.Random(6)
    alphabets = {"aa": "abcd", "bb": "efgh", "cc": "ijkl", "dd": "mnop", "ee": "qrst", "ff": "uvwx"}
    texts = {name: " ".join("".join(rng.choices(signs, k=5)) for _ in range(200)) for name, signs in alphabets.items()}
    model = language.learn_languages(spark.createDataFrame(list(texts.items()), "lang string, text string"))
    mixed = spark.createDataFrame([(1, " ".join(list(texts.values())[:5]))], "doc_id long, text string")
    (got,) = language.identify_languages(mixed, model).collect()
    assert sorted(got.languages) == list(texts)[:5]
    assert got.score < 0.25
