"""What Spark makes of the queries: steps that would not bear large tables must not come back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logsieve import open_store
from logsieve.operators.positions import positions_within
from logsieve.operators.records import decode_lines, registry_of
from logsieve.plans import mining, reports
from logsieve.streaming import growing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranked_rows_are_never_broadcast(spark):
    rows = spark.range(100).select((F.col("id") % 3).alias("object_id"), F.col("id").alias("line_no"))
    assert "BroadcastHashJoin" not in _plan(positions_within(rows, "object_id", "line_no"))


def test_copies_are_found_without_joining_lines(spark, small_store_dir, monkeypatch):
    edges = []
    monkeypatch.setattr(mining, "connected_components", lambda links: edges.append(links) or links.selectExpr("src AS object_id", "src AS group_id"))
    mining.duplicate_object_groups(open_store(spark, small_store_dir))
    assert "Join [line#" not in _plan(edges[0])


def test_a_filter_on_decoded_lines_does_not_decode_again(spark, small_store_dir):
    store = open_store(spark, small_store_dir)
    lines = store.lines.withColumn("loader", F.lit("json_line_log").substr(F.lit(1), F.length("line") + 20))
    decoded = decode_lines(lines, registry_of(store))
    assert _plan(decoded.filter(~F.col("malformed"))).count("parseJson") <= _plan(decoded).count("parseJson")


@pytest.mark.parametrize("query", [reports.action_id_collisions, reports.dedupe_log_records, reports.duplicate_log_records, mining.log_template_mining])
def test_records_are_not_ranked_for_reports_without_positions(spark, small_store_dir, query):
    assert "row_number" not in _plan(query(open_store(spark, small_store_dir)))


def test_new_lines_are_decoded_where_they_are_read(spark, small_store_dir, tmp_path, monkeypatch):
    store, decoded = open_store(spark, small_store_dir), []
    monkeypatch.setattr(growing, "decode_lines", lambda lines, registry: decoded.append(lines) or decode_lines(lines, registry))
    growing.take_lines(store, store.lines, 0, str(tmp_path))
    assert "Exchange hashpartitioning" not in _plan(decoded[0])


def _grows_with_the_log(spark, folder, query, monkeypatch) -> bool:
    """Whether the result comes in as many tasks as the log has hundreds of records, if a task may take a hundred."""
    monkeypatch.setattr(reports, "RECORDS_PER_TASK", 100, raising=False)
    store = open_store(spark, folder)
    return query(store).rdd.getNumPartitions() >= (store.lines.count() + store.rows.count()) / 100 > 8


def test_action_ids_are_compared_in_more_tasks_in_a_larger_log(spark, small_store_dir, monkeypatch):
    assert _grows_with_the_log(spark, small_store_dir, reports.action_id_collisions, monkeypatch)


def test_records_are_deduplicated_in_more_tasks_in_a_larger_log(spark, small_store_dir, monkeypatch):
    assert _grows_with_the_log(spark, small_store_dir, reports.dedupe_log_records, monkeypatch)


def test_duplicates_are_counted_in_more_tasks_in_a_larger_log(spark, small_store_dir, monkeypatch):
    assert _grows_with_the_log(spark, small_store_dir, reports.duplicate_log_records, monkeypatch)


def test_templates_are_mined_where_lines_are_read(spark, small_store_dir):
    assert "ShuffledHashJoin" not in _plan(mining.log_template_mining(open_store(spark, small_store_dir)))


def test_action_ids_count_each_value_and_object_once(spark, monkeypatch):
    day = dt.date(2026, 3, 1)
    made_up = [(i % 7, "space_log", day, None, "GET", "User", 1, str(i % 50)) for i in range(1000)]
    made_up += [(9, "space_log", None, None, None, None, 2, None)] * 3 + [(8, "space_log", day, None, None, None, None, "x")]
    records = spark.createDataFrame(made_up, "object_id long, loader string, Date date, Time string, Action string, Role string, ActionID int, Description string")
    monkeypatch.setattr(reports, "valid_values", lambda store: records)
    monkeypatch.setattr(reports, "tasks_for", lambda store: 5)
    assert [tuple(r) for r in reports.action_id_collisions(None).collect()] == [(1, 1000, 50, 7)]
