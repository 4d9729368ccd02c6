"""Decoding every format, checked record by record against a plain-Python decoder."""

from __future__ import annotations

import pytest

from logsieve import open_store
from logsieve.plans import ingest

from . import bruteforce

STORES = ["small_store_dir", "odd_store_dir"]


def _decoded_by_spark(spark, base):
    rows = ingest.conform_schema(open_store(spark, base)).collect()
    return {
        (r["object_id"], r["row_index"]): (
            [r["Date"], r["Time"], r["Action"], r["Role"], r["ActionID"], r["Description"]],
            r["malformed"],
        )
        for r in rows
    }


@pytest.mark.parametrize("store_fixture", STORES)
def test_conform_schema_matches_plain_decoder(spark, request, store_fixture):
    base = request.getfixturevalue(store_fixture)
    expected = bruteforce.decode(base)
    got = _decoded_by_spark(spark, base)
    assert set(got) == set(expected)
    diffs = [k for k in expected if expected[k] != got[k]]
    assert not diffs, [(k, expected[k], got[k]) for k in diffs[:5]]


@pytest.mark.parametrize("store_fixture", STORES)
def test_truncation_matches_plain_decoder(spark, request, store_fixture):
    base = request.getfixturevalue(store_fixture)
    expected = bruteforce.truncation(bruteforce.decode(base))
    rows = ingest.truncate_on_malformed(open_store(spark, base)).collect()
    got = {r["object_id"]: (r["records"], r["kept"], r["first_bad_row"]) for r in rows}
    assert got == expected


@pytest.mark.parametrize("store_fixture", STORES)
def test_ingested_log_is_truncated_records(spark, request, store_fixture):
    base = request.getfixturevalue(store_fixture)
    decoded = bruteforce.decode(base)
    trunc = bruteforce.truncation(decoded)
    expected = {k: v[0] for k, v in decoded.items() if k[1] < _kept_row_limit(decoded, trunc, k[0])}
    rows = ingest.ingest_store_logs(open_store(spark, base)).collect()
    got = {(r["object_id"], r["row_index"]): [r["Date"], r["Time"], r["Action"], r["Role"], r["ActionID"], r["Description"]] for r in rows}
    assert len(rows) == len(got)
    assert got == expected


@pytest.mark.parametrize("store_fixture", STORES)
def test_written_ingestion_matches_plain_decoder(spark, request, store_fixture, scratch):
    base = request.getfixturevalue(store_fixture)
    decoded = bruteforce.decode(base)
    trunc = bruteforce.truncation(decoded)
    expected = {k: v[0] for k, v in decoded.items() if k[1] < _kept_row_limit(decoded, trunc, k[0])}
    out = f"{scratch}/written_ingest_{store_fixture}"
    rows = ingest.ingest_store_logs(open_store(spark, base), out).collect()
    got = {(r["object_id"], r["row_index"]): [r["Date"], r["Time"], r["Action"], r["Role"], r["ActionID"], r["Description"]] for r in rows}
    assert len(rows) == len(got)
    assert got == expected
    report = spark.read.parquet(f"{out}/truncation").collect()
    assert {r["object_id"]: (r["records"], r["dropped"]) for r in report} == {
        oid: (n, n - kept) for oid, (n, kept, _) in trunc.items()
    }


def _kept_row_limit(decoded, trunc, oid):
    first_bad = trunc[oid][2]
    return float("inf") if first_bad is None else first_bad


@pytest.mark.parametrize("store_fixture", STORES)
def test_union_is_all_valid_records(spark, request, store_fixture):
    base = request.getfixturevalue(store_fixture)
    decoded = bruteforce.decode(base)
    expected = {k for k, (_, bad) in decoded.items() if not bad}
    rows = ingest.union_sources(open_store(spark, base)).select("object_id", "row_index").collect()
    assert len(rows) == len(expected)
    assert {(r[0], r[1]) for r in rows} == expected
