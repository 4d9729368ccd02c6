"""Accounts of what was read, merged, recovered or lost, each against the plain decoder."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logsieve import open_store
from logsieve.plans import  recovery, timeline
from logsieve.streaming.growing import growing_log, ingest_growing_logs

from . import bruteforce


def _ts(values):
    date, time = values[0], values[1]
    if date is None or time is None or not re.fullmatch("[0-9]{2}:[0-9]{2}:[0-9]{2}", time):
        return None
    h, m, s = map(int, time.split(":"))
    return dt.datetime(date.year, date.month, date.day, h, m, s) if h < 24 and m < 60 and s < 60 else None


def test_merged_log_is_in_time_order_in_every_file(spark, small_store_dir, tmp_path):
    tags = bruteforce.tags(small_store_dir)
    valid = [(_ts(v), *k, v) for k, (v, bad) in bruteforce.decode(small_store_dir).items() if not bad]
    valid.sort(key=lambda r: (r[0] is None, r[0] or dt.datetime.min, r[1], r[2]))
    want = [(n, ts, oid, tags[oid], row, *values) for n, (ts, oid, row, values) in enumerate(valid)]
    out = str(tmp_path / "merged")
    assert [tuple(r) for r in timeline.merge_logs_by_time(open_store(spark, small_store_dir), out).orderBy("position").collect()] == want
    files = [pq.read_table(f).column("position").to_pylist() for f in (tmp_path / "merged").glob("*.parquet")]
    assert len([f for f in files if f]) > 1 and all(f == list(range(f[0], f[0] + len(f))) for f in files if f)


def _sessions(users):
    out = set()
    for user, records in users.items():
        records.sort()
        session = []
        for record, after in zip(records, [*records[1:], None]):
            session.append(record)
            if after is None or after[0] - record[0] > dt.timedelta(minutes=30):
                out.add((user, session[0][0], session[-1][0], len(session), len({a for _, a, _ in session}), len({o for *_, o in session})))
                session = []
    return out


def test_sessions_of_the_users_in_comma_logs(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    tags, lines = bruteforce.tags(base), bruteforce.kept_lines(base)
    users = defaultdict(list)
    for (oid, row), (values, bad) in bruteforce.decode(base).items():
        if tags[oid] == "comma_log" and not bad and _ts(values):
            user = lines[oid][row + 1].split(",", 8)[3].lower()
            if user:
                users[user].append((_ts(values), values[2].upper(), oid))
    want = _sessions(users)
    got = [tuple(r) for r in timeline.user_sessions(open_store(spark, base)).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_sessions_end_after_more_than_half_an_hour(spark):
    dice = random.Random(5)
    users = defaultdict(list)  # made-up activity in steps of ten minutes, so many pauses last exactly half an hour
    for _ in range(600):
        at = dt.datetime(2026, 3, 1, 0, 0, 7) + dt.timedelta(minutes=10 * dice.randrange(2000))
        users[dice.choice("aaab")].append((at, dice.choice(["GET", "LOGIN"]), dice.randrange(3)))
    rows = [(user, *r) for user, records in users.items() for r in records]
    got = [tuple(r) for r in timeline.sessions(spark.createDataFrame(rows, "user string, ts timestamp_ntz, action string, object_id long")).collect()]
    assert len(got) == len(_sessions(users)) and set(got) == _sessions(users)
    assert max(r[3] for r in got) > 5


def test_unread_objects_are_decoded_by_the_loader_that_fits(spark, small_store_dir, tmp_path):
    base = small_store_dir
    tags, specs = bruteforce.tags(base), bruteforce.loaders(base)
    listing = bruteforce.table(base, "store_objects")
    read = {o["etag"] for o in listing if tags[o["object_id"]] in specs}
    smallest = {}
    for o in sorted(listing, key=lambda o: -o["object_id"]):
        if tags[o["object_id"]] not in specs and o["etag"] not in read:
            smallest[o["etag"]] = o["object_id"]
    best = {}
    for loader in sorted(specs):
        valid = defaultdict(list)
        for (oid, row), (values, bad) in bruteforce.decode(base, dict.fromkeys(smallest.values(), loader)).items():
            if not bad:
                valid[oid].append((oid, loader, row, *values))
        for oid, rows in valid.items():
            if len(rows) > len(best.get(oid, ())):
                best[oid] = rows
    want = {row for rows in best.values() for row in rows}
    for _ in range(2):
        got = [tuple(r) for r in recovery.recover_unread_logs(open_store(spark, base), str(tmp_path)).collect()]
        assert want and len(got) == len(want) and set(got) == want
    assert spark.read.parquet(f"{tmp_path}/log").count() == len(want)
    unfit = {r.object_id for r in spark.read.parquet(f"{tmp_path}/unfit_objects").collect()}
    assert unfit == set(smallest.values()) - set(best)


@pytest.mark.parametrize("order", ["line_no", "-line_no"])
def test_growing_logs_are_the_same_in_any_order_and_after_a_restart(spark, small_store_dir, tmp_path, order):
    tags, specs = bruteforce.tags(small_store_dir), bruteforce.loaders(small_store_dir)
    numbers = defaultdict(list)
    for r in bruteforce.table(small_store_dir, "object_lines"):
        if r["line"] not in ("", "\r"):
            numbers[r["object_id"]].append(r["line_no"])
    want = set()
    for (oid, row), (values, bad) in bruteforce.decode(small_store_dir).items():
        spec = specs[tags[oid]]
        if not bad and spec["read_type"] == "text":
            want.add((oid, tags[oid], sorted(numbers[oid])[row + spec["has_header"]], *values))

    store = open_store(spark, small_store_dir)
    growing = open_store(spark, str(tmp_path))
    growing.objects, growing.loaders = store.objects, store.loaders
    lines, path = store.lines.withColumn("_part", F.ntile(4).over(timeline.Window.orderBy(F.expr(order)))).checkpoint(), f"{tmp_path}/object_lines.parquet"
    for part in range(1, 5):
        lines.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(path)
        if part != 2:  # the third part arrives together with the second
            ingest_growing_logs(growing, f"{tmp_path}/log", 1)
    got = [tuple(r) for r in growing_log(growing, f"{tmp_path}/log").collect()]
    assert len(got) == len(want) and set(got) == want
