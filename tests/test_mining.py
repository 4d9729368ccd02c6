"""Content mining jobs against plain-Python versions on small stores."""

from __future__ import annotations

import pytest

from logsieve import open_store
from logsieve.plans import mining

from . import bruteforce

STORES = ["small_store_dir", "odd_store_dir"]


def _text_objects(base):
    regs = bruteforce.loaders(base)
    tags = bruteforce.tags(base)
    keys = {o["object_id"]: o["key"] for o in bruteforce.table(base, "store_objects")}
    out = set()
    for oid, tag in tags.items():
        spec = regs.get(tag) if tag is not None else None
        read_type = spec["read_type"] if spec else ("parquet" if keys[oid].endswith(".parquet") else "text")
        if read_type == "text":
            out.add(oid)
    return out


@pytest.mark.parametrize("store_fixture", STORES)
def test_duplicate_groups_match_union_find(spark, request, store_fixture):
    base = request.getfixturevalue(store_fixture)
    objects = bruteforce.table(base, "store_objects")
    parent = {o["object_id"]: o["object_id"] for o in objects}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_holder = {}
    for o in objects:
        key = ("etag", o["etag"])
        if key in first_holder:
            union(o["object_id"], first_holder[key])
        first_holder.setdefault(key, o["object_id"])
    lines = bruteforce.kept_lines(base)
    for oid in _text_objects(base):
        for line in lines.get(oid, []):
            if line == mining.COMMA_LOG_HEADER:
                continue
            key = ("line", line)
            if key in first_holder:
                union(oid, first_holder[key])
            first_holder.setdefault(key, oid)
    members = {}
    for oid in parent:
        members.setdefault(find(oid), []).append(oid)
    expected = {
        oid: (min(group), len(group)) for group in members.values() if len(group) >= 2 for oid in group
    }
    rows = mining.duplicate_object_groups(open_store(spark, base)).collect()
    assert {r["object_id"]: (r["group_id"], r["group_size"]) for r in rows} == expected


def test_connected_components_on_a_chain(spark):
    # A chain 5-4-3-2-1 needs several passes; 10-11 is its own group.
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (2, 1), (10, 11)], "src bigint, dst bigint")
    got = {r["object_id"]: r["group_id"] for r in mining.connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10}


@pytest.mark.parametrize("store_fixture", STORES)
def test_sniff_matches_plain_decoder(spark, request, store_fixture):
    base = request.getfixturevalue(store_fixture)
    regs = bruteforce.loaders(base)
    tags = bruteforce.tags(base)
    lines = bruteforce.kept_lines(base)
    text_specs = [s for s in regs.values() if s["read_type"] == "text"]
    expected = {}
    for oid in _text_objects(base):
        recs = lines.get(oid, [])
        if not recs:
            continue
        shares = {}
        for spec in text_specs:
            use = recs[1:] if spec["has_header"] else recs
            if not use:
                continue
            parse = bruteforce._json if spec["json_fields"] is not None else bruteforce._delimited
            valid = sum(1 for line in use if not bruteforce._typed(parse(spec, line))[1])
            shares[spec["loader"]] = valid / len(use)
        top = max(shares.values())
        best = min(n for n, v in shares.items() if v == top)
        best_loader = best if top >= mining.SNIFF_MIN_SHARE else None
        expected[oid] = (tags[oid], best_loader, pytest.approx(top), best_loader is not None and best_loader == tags[oid])
    rows = mining.sniff_object_format(open_store(spark, base)).collect()
    got = {r["object_id"]: (r["tag"], r["best_loader"], r["best_share"], r["tag_agrees"]) for r in rows}
    assert got == expected


@pytest.mark.parametrize("store_fixture", STORES)
def test_suggestions_agree_with_sniffing(spark, request, store_fixture):
    base = request.getfixturevalue(store_fixture)
    store = open_store(spark, base)
    suggestions = {r["object_id"]: r for r in mining.suggest_loader_for_untagged(store).collect()}
    untagged = {oid for oid, tag in bruteforce.tags(base).items() if tag is None}
    assert set(suggestions) == untagged
    shares = mining.loader_shares(store).collect()
    best = {}
    for r in shares:
        cur = best.get(r["object_id"])
        if cur is None or (r["valid_share"], -ord(r["loader"][0])) > (cur[0], -ord(cur[1][0])):
            best[r["object_id"]] = (r["valid_share"], r["loader"])
    footers = {r["object_id"] for r in bruteforce.table(base, "parquet_footers")}
    checked = agree = 0
    for oid, row in suggestions.items():
        assert 0.0 <= row["confidence"] <= 1.0
        want = "parquet_log" if oid in footers else (best[oid][1] if oid in best else None)
        if want is None:
            assert row["confidence"] <= 0.5
            continue
        checked += 1
        agree += row["suggested_loader"] == want
    assert checked == 0 or agree / checked >= 0.95


def test_templates_mask_the_variable_parts_of_descriptions(spark):
    made_up = {
        "mail a.b+c@mail.example.org now": "mail <EMAIL> now",
        "from 10.0.0.7:80 to v1.2": "from <IP>:<NUM> to v1.<NUM>",
        "id abcdefab-abcd-abcd-abcd-abcdefabcdef": "id <UUID>",
        "at 0xFF and 12ab, not abc": "at <HEX> and <HEX>, not abc",
        "say \"fast path\" or 'slow'": "say <STR> or <STR>",
        "took -5 of 1,000.5 s": "took <NUM> of <NUM> s",
        " a \t b\r\nc  d\fe ": "a b c d e",
        "": "",
    }
    rows = mining.with_template(spark.createDataFrame([(text,) for text in made_up], "Description string")).collect()
    assert {r.Description: r.template for r in rows} == made_up
