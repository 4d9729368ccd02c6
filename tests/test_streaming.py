"""Streaming jobs: several micro-batches, late and redelivered events, restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from logsieve.streaming.windows import object_event_windows

SCHEMA = (
    "event_seq bigint, event_time timestamp_ntz, received_at timestamp_ntz, event_name string, "
    "bucket string, key string, size_bytes bigint, etag string, tag string"
)
PUT = "s3:ObjectCreated:Put"
COPY = "s3:ObjectCreated:Copy"
DEL = "s3:ObjectRemoved:Delete"


def _t(h, m=0):
    return dt.datetime(2026, 3, 1, h, m)


# Made-up notifications: an overwrite, a tag set by copy, a put then delete,
# a redelivery, and a create that arrives after a newer removal of its key.
EVENTS = [
    [(1, _t(1), _t(1), PUT, "b", "a.log", 10, "e1", None), (2, _t(2), _t(2), COPY, "b", "a.log", 10, "e1", "space_log")],
    [(3, _t(3), _t(3), PUT, "b", "c.csv", 5, "e2", "comma_log"), (3, _t(3), _t(3), PUT, "b", "c.csv", 5, "e2", "comma_log")],
    [(4, _t(4), _t(4), PUT, "b", "tmp.txt", 1, "e3", None), (5, _t(5), _t(5), DEL, "b", "tmp.txt", None, None, None)],
    [(6, _t(2, 30), _t(6), PUT, "b", "tmp.txt", 2, "e4", None), (7, _t(7), _t(7), PUT, "b", "a.log", 12, "e5", "space_log")],
]


def _write_batches(spark, folder, batches):
    """One Parquet file per batch, straight in the folder the stream reads."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        path = f"{folder}/batch-{i:03d}.parquet"
        if not os.path.exists(path):
            table = spark.createDataFrame(rows, SCHEMA).toArrow()
            pq.write_table(table, path)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_object_event_windows_count_each_event_once(spark, scratch):
    src = f"{scratch}/notifications_windows"
    _write_batches(spark, src, EVENTS)
    got = object_event_windows(spark, src, f"{scratch}/windows_state", files_per_batch=1)
    rows = {(r["window_start"], r["bucket"]): (r["created"], r["removed"], r["bytes_created"]) for r in got.collect()}
    assert rows == {
        (_t(1), "b"): (1, 0, 10),
        (_t(2), "b"): (2, 0, 12),
        (_t(3), "b"): (1, 0, 5),
        (_t(4), "b"): (1, 0, 1),
        (_t(5), "b"): (0, 1, 0),
        (_t(7), "b"): (1, 0, 12),
    }


def test_events_received_weeks_apart_all_count(spark, scratch):
    src, day = f"{scratch}/late_stream", dt.timedelta(days=1)
    # Made-up events in four batches; the last two arrive long after the others, one of them redelivered.
    late = [(n, _t(1) + day * d, _t(2) + day * r, PUT, "b", f"k{n}", 1, "e", None) for n, d, r in ((1, 0, 0), (2, 40, 40), (3, 0, 1), (4, 1, 2))]
    _write_batches(spark, src, [[late[0]], [late[1]], [late[2]], [late[3], late[0]]])
    got = object_event_windows(spark, src, f"{scratch}/late_state", files_per_batch=1)
    assert sum(r["created"] for r in got.collect()) == 4
