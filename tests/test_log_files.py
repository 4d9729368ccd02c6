"""Logs read from real files and archives; all files and their content are made up."""

from __future__ import annotations

import gzip
import io
import os
import tarfile
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logsieve.plans import ingest
from logsieve.sources import access, log_files
from logsieve.sources.log_files import open_log_archives, open_log_files, register_archive, unregister_archive
from logsieve.sources.store import StoreOptions

LOADERS = [
    ("space_log", "text", " ", 6, [0, 1, 3, 2, 5], False, None),
    ("comma_log", "text", ",", 8, [1, 4, 7, 2, 5], True, None),
    ("parquet_log", "parquet", None, 6, [0, 1, 2, 3, 4, 5], False, None),
    ("json_log", "text", None, None, None, False, ["d", "t", "act", "who", "id", "msg"]),
]
LOADER_SCHEMA = (
    "loader string, read_type string, separator string, fixed_fields int, positions array<int>, has_header boolean, json_fields array<string>"
)
HEADER = "no,date,role,email,time,actionid,level,action,description"


def space_lines(n: int, start: int = 0) -> str:
    return "".join(f"2026-01-0{1 + i % 9} 10:00:0{i % 10} user GET info {start + i} seen  page {i}\n" for i in range(n))


def comma_lines(n: int) -> str:
    return HEADER + "\n" + "".join(f'{i},2026-02-03,admin,a@b.example,11:00:00,{70 + i},warn,PUT,a "quoted", text\n' for i in range(n))


@pytest.fixture
def loaders(spark):
    return spark.createDataFrame(LOADERS, LOADER_SCHEMA)


def options_for(folder) -> StoreOptions:
    return StoreOptions(endpoint=f"file://{folder}", accesskey="made-up", secretkey="made-up")


def put(folder, path: str, content: bytes) -> None:
    os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
    with open(f"{folder}/{path}", "wb") as file:
        file.write(content)


def stored(spark, folder, loaders, tags: dict) -> log_files.LogFiles:
    manifest = spark.createDataFrame([(*path.split("/", 1), tag) for path, tag in tags.items()], "bucket string, key string, tag string")
    return open_log_files(spark, manifest, loaders, options_for(folder))


def test_parts_of_a_file_return_each_line_once(monkeypatch):
    content = "﻿one\r\n\n\ntwo\x0b\x85three\n" + "x" * 50 + "\nlast é"
    data = content.encode()
    want, at = [], 0
    for line in data.split(b"\n"):
        want.append((at, line))
        at += len(line) + 1
    for piece in (1, 3, 7, 1000):
        monkeypatch.setattr(access, "PIECE", piece)
        for step in (1, 4, 13, 500):
            got = []
            for start in range(0, len(data), step):
                for begins, lines in access.lines_between(io.BytesIO(data), start, min(len(data), start + step)):
                    got += zip(begins.tolist(), lines.to_pylist())
            assert got == want, (piece, step)
    assert list(access.lines_between(io.BytesIO(b""), 0)) == []


def test_five_files_of_three_formats_give_24_rows(spark, tmp_path, loaders):
    for name in ("a1.log", "a2.log"):
        put(tmp_path, f"weblogs/app/{name}", space_lines(5).encode())
    for name in ("b1.csv", "b2.csv"):
        put(tmp_path, f"weblogs/app/{name}", comma_lines(5).encode())
    names = ["d", "t", "a", "r", "i", "x"]
    columns = [pa.array(["2026-03-04"] * 4), pa.array(["1"] * 4), pa.array(["GET"] * 4), pa.array(["user"] * 4), pa.array([1, 2, 3, 4]), pa.array(["", None, "b", "c"])]
    pq.write_table(pa.table(columns, names=names), tmp_path / "weblogs/app/c.parquet", row_group_size=3)
    tags = {f"weblogs/app/{k}": v for k, v in {"a1.log": "space_log", "a2.log": "space_log", "b1.csv": "comma_log", "b2.csv": "comma_log", "c.parquet": "parquet_log"}.items()}
    log = ingest.ingest_log_files(stored(spark, tmp_path, loaders, tags), str(tmp_path / "out"))
    assert log.count() == 24
    assert [(r.ActionID, r.Description) for r in log.filter("key = 'app/c.parquet'").orderBy("row_index").collect()] == [(1, ""), (2, None), (3, "b"), (4, "c")]
    assert {r.Description for r in log.filter("key like '%csv'").collect()} == {'a "quoted", text'}


def test_keys_are_taken_verbatim_and_splits_keep_positions(spark, tmp_path, loaders, monkeypatch):
    monkeypatch.setattr(log_files, "SPLIT", 100)
    odd = ["_tmp/a.log", ".staging-b.log", "with space.log", "100%25.log", "[x]*?.log", "ü中.log", "comma.parquet", "packed.gz"]
    tags = {f"b/{key}": "space_log" for key in odd} | {"b/empty.log": "space_log", "b/untagged.log": None, "b/head.txt": "comma_log"}
    for i, key in enumerate(odd):
        put(tmp_path, f"b/{key}", space_lines(20, 100 * i).encode())
    put(tmp_path, "b/empty.log", b"")
    put(tmp_path, "b/untagged.log", space_lines(3).encode())
    put(tmp_path, "b/head.txt", HEADER.encode())
    log = ingest.ingest_log_files(stored(spark, tmp_path, loaders, tags), str(tmp_path / "out"))
    got = {(r.key, r.row_index): (r.ActionID, r.Description) for r in log.collect()}
    assert got == {(key, i): (100 * k + i, f"seen  page {i}") for k, key in enumerate(odd) for i in range(20)}


def test_reads_without_options_or_file_are_refused(spark, tmp_path, loaders):
    manifest = spark.createDataFrame([("b", "gone.log", "space_log")], "bucket string, key string, tag string")
    with pytest.raises(ValueError, match="endpoint"):
        open_log_files(spark, manifest, loaders, None)
    with pytest.raises(Exception, match="gone.log"):
        open_log_files(spark, manifest, loaders, options_for(tmp_path)).objects.count()
    with pytest.raises(ValueError, match="must begin with"):
        access.filesystem(StoreOptions("ftp://x", "a", "b"))
    _, (settings,) = access.filesystem(StoreOptions("http://localhost:1/", "an-id", "a-secret")).__reduce__()
    assert [settings[x] for x in ("endpoint_override", "scheme", "access_key", "secret_key")] == ["localhost:1", "http", "an-id", "a-secret"]


def test_archives_are_opened_as_streams(spark, tmp_path, loaders):
    inside = {"x/one.log": space_lines(7), "two.log": "", "three.log": "broken\n" + space_lines(3)}
    os.makedirs(tmp_path / "b")
    with tarfile.open(tmp_path / "b/_day.tar.gz", "w:gz") as archive:
        for name, text in inside.items():
            entry = tarfile.TarInfo(name)
            entry.size = len(text)
            archive.addfile(entry, io.BytesIO(text.encode()))
    with zipfile.ZipFile(tmp_path / "b/day.zip", "w") as archive:
        archive.writestr("one.csv", comma_lines(2))
        archive.writestr("two.csv", comma_lines(3))
    put(tmp_path, "b/many.lines.gz", gzip.compress(space_lines(9).encode()))

    def line_per_file(stream):
        """Every line is a file of its own."""
        with gzip.open(stream) as lines:
            for i, line in enumerate(lines):
                yield f"{i}.log", io.BytesIO(line)

    manifest = spark.createDataFrame(
        [("b", "_day.tar.gz", "space_log"), ("b", "day.zip", "comma_log"), ("b", "many.lines.gz", "space_log")], "bucket string, key string, tag string"
    )
    with pytest.raises(Exception, match="no kind of archive"):
        open_log_archives(spark, manifest, loaders, options_for(tmp_path), str(tmp_path / "failed"))
    register_archive(".lines.gz", line_per_file)
    try:
        store = open_log_archives(spark, manifest, loaders, options_for(tmp_path), str(tmp_path / "work"))
    finally:
        unregister_archive(".lines.gz")
    assert store.lines.inputFiles() and not store.objects.inputFiles()  # the listing is not read from the stored lines
    records = ingest.union_sources(store).join(store.objects.select("object_id", "key"), "object_id")
    per_file = records.groupBy("key").agg(F.count("*").alias("rows"), F.min("row_index").alias("least"))
    counts = {r.key: (r.rows, r.least) for r in per_file.collect()}
    want = {"_day.tar.gz/x/one.log": (7, 0), "_day.tar.gz/three.log": (3, 1), "day.zip/one.csv": (2, 0), "day.zip/two.csv": (3, 0)}
    assert counts == want | {f"many.lines.gz/{i}.log": (1, 0) for i in range(9)}


def test_only_the_own_id_of_a_json_record_must_be_whole(spark, tmp_path, loaders):
    ids = {'"id":5,"ctx":{"id":1.5}': 5, '"ctx":[{"id":2e3}],"id": 6': 6, '"id":7.0': None, '"id":8,"msg":"\\"id\\":1.5"': 8, '"id":9.5,"ctx":{"id":9}': None}
    put(tmp_path, "b/x.jsonl", "".join(f'{{"d":"2026-01-02",{line}}}\n' for line in ids).encode())
    rows = ingest.conform_schema(stored(spark, tmp_path, loaders, {"b/x.jsonl": "json_log"})).orderBy("row_index").collect()
    assert [(r.ActionID, r.malformed) for r in rows] == [(i, i is None) for i in ids.values()]
