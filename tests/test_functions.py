"""Scalar expressions: ids, dates, carriage returns, tags and timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logsieve import open_store
from logsieve.functions import columns, event_ts, parse_action_id, parse_log_date, strip_one_cr, tag_of_meta
from logsieve.operators.loaders import load_registry, text_field_exprs, text_split_exprs
from logsieve.operators.positions import rank_by_sort


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_action_id_rules(spark):
    values = ["5", "+5", "-12", "007", "x", "5.0", "", " 5", "2147483647", "2147483648", "-2147483648", None]
    got = _one_col(spark, values, parse_action_id)
    assert got == [5, 5, -12, 7, None, None, None, None, 2147483647, None, -2147483648, None]


def test_log_date_rules(spark):
    values = ["2026-03-04", "2026-3-4", "2026-02-30", "2026/03/04", "2026", "2026-03-04 x", "﻿2026-03-04", None]
    got = _one_col(spark, values, parse_log_date)
    assert got == [dt.date(2026, 3, 4), dt.date(2026, 3, 4), None, None, None, None, None, None]


def test_strip_one_cr_only(spark):
    got = _one_col(spark, ["a\r", "a\r\r", "a", "\r", " a "], strip_one_cr)
    assert got == ["a", "a\r", "a", "", " a "]


def test_first_tag_entry_counts(spark):
    rows = [
        (1, [("X-Amz-Meta-User.datasourceclass", "space_log"), ("X-Amz-Meta-User.datasourceclass", "comma_log")]),
        (2, [("x-amz-meta-user.datasourceclass", "space_log")]),
        (3, []),
        (4, None),
        (5, [("Content-Type", "text/plain"), ("X-Amz-Meta-User.datasourceclass", "EmptyLoader")]),
    ]
    df = spark.createDataFrame(rows, "id int, meta array<struct<name:string,value:string>>")
    got = {r["id"]: r["tag"] for r in df.select("id", tag_of_meta("meta").alias("tag")).collect()}
    assert got == {1: "space_log", 2: None, 3: None, 4: None, 5: "EmptyLoader"}


def test_event_timestamp(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 1, 2), "03:04:05"), (dt.date(2026, 1, 2), "24:00:00"), (None, "01:00:00"), (dt.date(2026, 1, 2), "1:00")],
        "Date date, Time string",
    )
    got = [r[0] for r in df.select(event_ts("Date", "Time")).collect()]
    assert got == [dt.datetime(2026, 1, 2, 3, 4, 5), None, None, None]


def test_json_lines_with_trailing_text_or_a_fractional_id_are_refused(spark, small_store_dir):
    registry = load_registry(open_store(spark, small_store_dir).loaders)
    spec = next(s for s in registry.of_type("text") if s.is_json)
    key = spec.json_fields[4]
    lines = {f'{{"{key}": 5}}': True, f'{{"{key}": 5}} junk': False, f'{{"{key}": 5.0}}': False, f'{{"{key}": 5}}, {{}}': False}
    df = spark.createDataFrame([(spec.name, x) for x in lines], "loader string, line string")
    split = df.select("*", *[e.alias(n) for n, e in text_split_exprs(registry, F.col("loader"), F.col("line")).items()])
    got = split.select("line", text_field_exprs(registry, F.col("loader"))["fields_ok"].alias("ok")).collect()
    assert {r["line"]: bool(r["ok"]) for r in got} == lines


def test_times_that_are_no_times_give_null(spark):
    df = spark.createDataFrame([("ab:cd:ef",), ("07:08:09",)], "Time string").withColumn("Date", F.lit("2026-01-02").cast("date"))
    got = df.select(columns.hour_of_time().alias("h"), columns.event_ts().isNull().alias("none")).collect()
    assert [tuple(r) for r in got] == [(None, True), (7, False)]


def test_ranks_run_through_large_groups_without_repeats(spark):
    df = spark.range(300_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("o"), F.lit("kept").alias("more"))
    ranked = rank_by_sort(df, "g", ["o"], "r").groupBy("g").agg(F.countDistinct("r").alias("n"), F.min("r").alias("a"), F.max("r").alias("b"))
    assert {tuple(r)[1:] for r in ranked.collect()} == {(100_000, 0, 99_999)}
