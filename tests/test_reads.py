"""Reads: ordered list reads, previews, requests and plan shape."""

from __future__ import annotations

from collections import Counter

import pytest

from logsieve import open_store
from logsieve.operators.catalog import validate_objects
from logsieve.plans import ingest

from . import bruteforce


def test_union_plan_stays_in_the_jvm_and_prunes_columns(spark, small_store_dir):
    df = ingest.union_sources(open_store(spark, small_store_dir)).select("Date", "Role")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<object_id:bigint,line_no:bigint,line:string>" in plan


@pytest.mark.parametrize("store_fixture", ["small_store_dir", "odd_store_dir"])
def test_every_entry_and_selected_object_gets_a_status(spark, request, store_fixture):
    base = request.getfixturevalue(store_fixture)
    store = open_store(spark, base)
    buckets, loaders = ({r[column] for r in bruteforce.table(base, name)} for name, column in (("buckets", "bucket"), ("loaders", "loader")))
    tags = bruteforce.tags(base)
    keys = {(o["bucket"], o["key"]): tags[o["object_id"]] for o in bruteforce.table(base, "store_objects")}

    def status(bucket, key, absent):
        if bucket not in buckets:
            return "missing_bucket"
        if (bucket, key) not in keys:
            return absent
        tag = keys[bucket, key]
        return "untagged" if tag is None else "ok" if tag in loaders else "unknown_loader"

    want = []
    for r in store.read_requests.collect():
        if r.read_mode == "specific":
            for i, entry in enumerate(r.path.split(",")):
                bucket, _, key = entry.strip(" ").partition("/")
                want.append((r.request_id, i, bucket, key, status(bucket, key, "missing_object")))
        else:
            bucket, _, prefix = r.path.partition("/")
            hits = [k for b, k in keys if b == bucket and k.startswith(prefix)] or [prefix]
            want += [(r.request_id, None, bucket, k, status(bucket, k, "no_match") if (bucket, k) in keys or bucket not in buckets else "no_match") for k in hits]
    assert Counter(map(tuple, validate_objects(store).collect())) == Counter(want)


def exchanged_rows(df) -> int:
    """Rows that a query, which has run, sent between its tasks."""
    counters = {"ShuffleExchangeExec": "shuffleRecordsWritten", "BroadcastExchangeExec": "numOutputRows"}
    wrapped = {"AdaptiveSparkPlanExec": "executedPlan", "ShuffleQueryStageExec": "plan", "BroadcastQueryStageExec": "plan", "ResultQueryStageExec": "plan"}

    def count(node) -> int:
        kind = node.getClass().getSimpleName()
        below = [getattr(node, wrapped[kind])()] if kind in wrapped else [node.children().apply(i) for i in range(node.children().size())]
        return sum(map(count, below)) + (node.metrics().apply(counters[kind]).value() if kind in counters else 0)

    return count(df._jdf.queryExecution().executedPlan())
