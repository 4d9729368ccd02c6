"""Stored results that new objects and events bring up to date: reruns, failures, late events. All events are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from logsieve import open_store
from logsieve.functions.columns import event_ts
from logsieve.plans import daily_report, ingest, reports
from logsieve.plans.history import object_version_history
from logsieve.plans.retag import retag_dry_run
from logsieve.sources.store import StoreOptions
from logsieve.streaming.alerts import untagged_upload_alerts, watch_untagged_uploads
from logsieve.streaming.windows import action_count_windows

from . import bruteforce

MARK = dt.datetime(2026, 4, 1)
EVENT = (
    "event_seq bigint, event_time timestamp_ntz, received_at timestamp_ntz, event_name string, "
    "bucket string, key string, size_bytes bigint, etag string, tag string"
)


def _events(n: int, keys: int, seed: int) -> list[tuple]:
    """Events of few keys, half of them of one key, with ties, removals and redeliveries."""
    dice = random.Random(seed)
    start = dt.datetime(2026, 5, 1)
    out = []
    for seq in range(n):
        at = start + dt.timedelta(minutes=15 * dice.randrange(n))
        key = "hot" if dice.random() < 0.5 else f"k{dice.randrange(keys)}"
        name = dice.choice(["s3:ObjectCreated:Put", "s3:ObjectCreated:Copy", "s3:ObjectRemoved:Delete"])
        out.append((seq, at, at, name, "b", key, seq, f"e{seq}", dice.choice([None, None, "", "space_log"])))
    return out + out[: n // 10]


def _followers(events: list[tuple]) -> list[tuple]:
    """(event, the next event of its key or None) in order."""
    rows = sorted(set(events), key=lambda e: (e[4], e[5], e[1], e[0]))
    return [(a, b if b and a[4:6] == b[4:6] else None) for a, b in zip(rows, [*rows[1:], None])]


def test_versions_of_a_key_that_has_most_events(spark):
    events = _events(600, 20, 1)
    want, counts = set(), {}
    for e, after in _followers(events):
        if e[3].startswith("s3:ObjectCreated:"):
            counts[e[5]] = counts.get(e[5], 0) + 1
            want.add((e[0], *e[4:6], counts[e[5]], *e[6:], e[1], after and after[1], after and after[3]))
    got = object_version_history(spark.createDataFrame(events, EVENT)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert object_version_history(spark.createDataFrame([], EVENT)).count() == 0


def test_alerts_are_withdrawn_by_late_events_and_survive_a_restart(spark, tmp_path):
    events = _events(500, 30, 2)
    random.Random(3).shuffle(events)  # so that most events arrive late
    source, folder = tmp_path / "events", str(tmp_path / "alerts")
    os.makedirs(source)
    for run in range(2):
        for batch in range(3 * run, 3 * run + 3):
            part = events[batch * len(events) // 6 : (batch + 1) * len(events) // 6]
            pq.write_table(spark.createDataFrame(part, EVENT).toArrow(), source / f"{batch}.parquet")
        got = watch_untagged_uploads(spark, str(source), folder, files_per_batch=1).collect()
        arrived = events[: (run + 1) * len(events) // 2]
        late = dt.timedelta(hours=1)
        want = {
            (e[0], e[1], e[4], e[5], e[7])
            for e, after in _followers(arrived)
            if e[3].startswith("s3:ObjectCreated:") and e[8] is None and (after is None or after[1] - e[1] > late)
        }
        assert len(got) == len(want) > 0 and set(map(tuple, got)) == want
    now = dt.datetime(2026, 5, 3)
    assert {r.event_seq for r in untagged_upload_alerts(spark, folder, now).collect()} == {w[0] for w in want if w[1] + late < now}


def _report(store) -> dict:
    return {tuple(r)[:3]: r.actions for r in reports.daily_role_action_counts(store).collect()}


def test_daily_report_counts_each_object_once(spark, small_store_dir, tmp_path, monkeypatch):
    store, folder = open_store(spark, small_store_dir), str(tmp_path / "report")
    whole = _report(store)
    added = {}
    for r in ingest.ingest_new_objects_since(store, MARK).select("Date", "Role", F.upper("Action")).collect():
        added[tuple(r)] = added.get(tuple(r), 0) + 1

    def fail(*args):
        raise RuntimeError("stopped before the commit")

    commit = daily_report._commit
    daily_report.refresh_daily_report(store, folder, dt.datetime(2026, 2, 1))
    other = str(tmp_path / "failed")
    monkeypatch.setattr(daily_report, "_commit", lambda *a: commit(*a) if a[2] == 0 else fail())
    with pytest.raises(RuntimeError):
        daily_report.refresh_daily_report(store, other, MARK)
    monkeypatch.setattr(daily_report, "_commit", commit)
    changed = daily_report.refresh_daily_report(store, other, MARK).collect()
    assert {tuple(r) for r in changed} == {(*k, whole[k] - n, whole[k]) for k, n in added.items()}
    for place in (folder, other):
        assert daily_report.refresh_daily_report(store, place, MARK).count() == 0
        assert {tuple(r)[:3]: r.actions for r in daily_report.report(store, place).collect()} == whole


@pytest.mark.parametrize("store_fixture", ["small_store_dir", "odd_store_dir"])
def test_retagging_preview_counts_what_a_loader_would_give(spark, request, store_fixture):
    base = request.getfixturevalue(store_fixture)
    rows = retag_dry_run(open_store(spark, base)).collect()
    assert rows
    for r in rows:
        for tag, records in ((r.stored_tag, r.current_records), (r.rule_loader, r.new_records)):
            decoded = bruteforce.decode(base, {r.object_id: tag}) if tag else {}
            assert records == sum(not malformed for _, malformed in decoded.values()), r
        assert r.effect == {-1: "loses", 0: "same", 1: "gains"}[(r.new_records > r.current_records) - (r.new_records < r.current_records)]


def test_batch_and_stream_reads_carry_the_store_options(spark, small_store_dir, tmp_path, monkeypatch):
    seen = []
    for reader in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(reader, "options", lambda self, _kind=reader, **given: seen.append((_kind, given)) or self)
    options = StoreOptions("http://localhost:1", "made-up", "made-up")
    open_store(spark, small_store_dir, options).objects.count()
    source = f"{small_store_dir}/store_notifications.parquet"
    assert watch_untagged_uploads(spark, source, str(tmp_path), options=options).columns
    assert {kind for kind, _ in seen} == {DataFrameReader, DataStreamReader}
    assert all(given["fs.s3a.endpoint"] == options.endpoint and given["fs.s3a.secret.key"] == "made-up" for _, given in seen)


def test_an_object_listed_again_is_counted_once(spark, small_store_dir, tmp_path):
    store = open_store(spark, small_store_dir)
    want = {tuple(r) for r in action_count_windows(store, str(tmp_path / "once")).collect()}
    os.makedirs(tmp_path / "again/store_objects.parquet")
    listing = pq.read_table(f"{small_store_dir}/store_objects.parquet")
    for i, rows in enumerate((listing, listing.slice(0, 20))):
        pq.write_table(rows, tmp_path / f"again/store_objects.parquet/{i}.parquet")
    for name in ("object_lines", "parquet_rows", "parquet_footers", "loaders"):
        os.symlink(f"{small_store_dir}/{name}.parquet", tmp_path / f"again/{name}.parquet")
    again = action_count_windows(open_store(spark, str(tmp_path / "again")), str(tmp_path / "state"), files_per_batch=1)
    assert want and {tuple(r) for r in again.collect()} == want


@pytest.mark.parametrize("store_fixture", ["small_store_dir", "odd_store_dir"])
def test_hourly_counts_are_those_of_the_log_and_decode_it_once(spark, request, store_fixture, tmp_path):
    store = open_store(spark, request.getfixturevalue(store_fixture))
    want = {}
    for r in ingest.ingest_store_logs(store).withColumn("_hour", F.date_trunc("hour", event_ts())).filter("_hour is not null").collect():
        records, roles = want.setdefault((r["_hour"], None if r.Action is None else r.Action.upper()), ([], set()))
        records.append(r.row_index)
        roles |= {r.Role} - {None}
    lines, read = store.lines, spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    store.lines = lines.mapInArrow(counted, lines.schema)
    got = {(r.window_start, r.Action): (r.records, r.distinct_roles) for r in action_count_windows(store, str(tmp_path)).collect()}
    assert got == {k: (len(records), len(roles)) for k, (records, roles) in want.items()}
    assert 0 < read.value <= 2 * lines.count()  # once for positions, once for content
