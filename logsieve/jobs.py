"""Ready-to-run jobs over a store folder.

Each function takes a SparkSession and the folder holding the store tables
(one Parquet dataset per table, see :mod:`logsieve.sources.store`) and
returns the job's result as a lazy DataFrame.  Jobs that persist tables
(tagging manifests, ingested logs, quarantines, incremental state) write
under the session's shared checkpoint folder, one stable sub-folder per job
and store, so a rerun replaces the previous output.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve import open_store
from logsieve.operators import catalog as cat
from logsieve.operators.records import LOG_COLUMNS
from logsieve.plans import accounts, approx, ingest, loads, notifications, reads, recovery, reports, timeline
from logsieve.sources.workspace import job_folder


def _store(spark: SparkSession, sf_dir: str):
    return open_store(spark, sf_dir)


def daily_role_action_counts(spark, sf_dir):
    return reports.daily_role_action_counts(_store(spark, sf_dir))


def object_tags(spark, sf_dir):
    return cat.object_tags(_store(spark, sf_dir))


def list_objects(spark, sf_dir):
    return cat.list_objects(_store(spark, sf_dir), "weblogs/app")


def skip_untagged(spark, sf_dir):
    return cat.skip_untagged(_store(spark, sf_dir))


def excluded_objects(spark, sf_dir):
    return cat.excluded_objects(_store(spark, sf_dir))


def resolve_read_type(spark, sf_dir):
    return cat.resolve_read_type(_store(spark, sf_dir))


def hidden_and_empty_objects(spark, sf_dir):
    return cat.hidden_and_empty_objects(_store(spark, sf_dir))


def validate_objects(spark, sf_dir):
    return cat.validate_objects(_store(spark, sf_dir))


def tag_objects(spark, sf_dir):
    store = _store(spark, sf_dir)
    manifest = cat.tag_objects(store)
    cat.write_manifest(manifest.filter("loader is not null"), job_folder(spark, "tag_manifest", sf_dir))
    return manifest


def tag_drift(spark, sf_dir):
    return cat.tag_drift(_store(spark, sf_dir))


def tag_coverage_by_prefix(spark, sf_dir):
    return cat.tag_coverage_by_prefix(_store(spark, sf_dir))


def ambiguous_tag_rules(spark, sf_dir):
    return cat.ambiguous_tag_rules(_store(spark, sf_dir))


def duplicate_objects_by_etag(spark, sf_dir):
    return cat.duplicate_objects_by_etag(_store(spark, sf_dir))


def parquet_schema_groups(spark, sf_dir):
    return cat.parquet_schema_groups(_store(spark, sf_dir))


def read_text_lines(spark, sf_dir):
    return loads.read_text_lines(_store(spark, sf_dir))


def skip_header(spark, sf_dir):
    return loads.skip_header(_store(spark, sf_dir))


def load_space_log(spark, sf_dir):
    return loads.load_space_log(_store(spark, sf_dir))


def load_comma_log(spark, sf_dir):
    return loads.load_comma_log(_store(spark, sf_dir))


def load_parquet_log(spark, sf_dir):
    return loads.load_parquet_log(_store(spark, sf_dir))


def custom_line_loader(spark, sf_dir):
    return loads.load_json_line_log(_store(spark, sf_dir))


def conform_schema(spark, sf_dir):
    return ingest.conform_schema(_store(spark, sf_dir))


def truncate_on_malformed(spark, sf_dir):
    return ingest.truncate_on_malformed(_store(spark, sf_dir))


def union_sources(spark, sf_dir):
    return ingest.union_sources(_store(spark, sf_dir))


def ingest_store_logs(spark, sf_dir):
    return ingest.ingest_store_logs(_store(spark, sf_dir), job_folder(spark, "ingest_store_logs", sf_dir))


def ingest_store_logs_strict(spark, sf_dir):
    return ingest.ingest_store_logs_strict(_store(spark, sf_dir), job_folder(spark, "ingest_strict", sf_dir))


def ingest_with_quarantine(spark, sf_dir):
    return ingest.ingest_with_quarantine(_store(spark, sf_dir), job_folder(spark, "ingest_quarantine", sf_dir))


def ingest_distinct_content(spark, sf_dir):
    return ingest.ingest_distinct_content(_store(spark, sf_dir), job_folder(spark, "ingest_distinct", sf_dir))


def ingest_new_objects_since(spark, sf_dir):
    mark = datetime(2026, 4, 1, 0, 0, 0)
    return ingest.ingest_new_objects_since(_store(spark, sf_dir), mark, job_folder(spark, "ingest_since", sf_dir))


def scan_prefix(spark, sf_dir):
    return reads.scan_prefix(_store(spark, sf_dir), "weblogs/app/api/")


def scan_single_object(spark, sf_dir):
    return reads.scan_prefix(_store(spark, sf_dir), "weblogs/app/web/live/access.log")


def scan_object_list(spark, sf_dir):
    return reads.scan_object_list(_store(spark, sf_dir), job_folder(spark, "failed_list_requests", sf_dir))


def scan_ordered(spark, sf_dir):
    return reads.scan_ordered(_store(spark, sf_dir))


def preview_rows(spark, sf_dir):
    return reads.preview_rows(_store(spark, sf_dir), 30)


def route_by_tag(spark, sf_dir):
    return reads.scan_prefix(_store(spark, sf_dir), "weblogs/app/mixed/", with_loader=True)


def project_columns(spark, sf_dir):
    return reads.project_columns(ingest.union_sources(_store(spark, sf_dir)), ["Role", "Date", "ActionID"])


def serve_read_requests(spark, sf_dir):
    return reads.serve_read_requests(_store(spark, sf_dir), job_folder(spark, "failed_requests", sf_dir))


def hourly_action_volume(spark, sf_dir):
    return reports.hourly_action_volume(_store(spark, sf_dir))


def top_actions_per_role(spark, sf_dir):
    return reports.top_actions_per_role(_store(spark, sf_dir), 3)


def role_action_matrix(spark, sf_dir):
    return reports.role_action_matrix(_store(spark, sf_dir))


def malformed_records_report(spark, sf_dir):
    return reports.malformed_records_report(_store(spark, sf_dir))


def duplicate_log_records(spark, sf_dir):
    return reports.duplicate_log_records(_store(spark, sf_dir))


def dedupe_log_records(spark, sf_dir):
    return reports.dedupe_log_records(_store(spark, sf_dir))


def object_time_ranges(spark, sf_dir):
    return reports.object_time_ranges(_store(spark, sf_dir))


def action_id_collisions(spark, sf_dir):
    return reports.action_id_collisions(_store(spark, sf_dir))


def daily_volume_anomalies(spark, sf_dir):
    return reports.daily_volume_anomalies(_store(spark, sf_dir))


def records_by_loader_per_day(spark, sf_dir):
    return reports.records_by_loader_per_day(_store(spark, sf_dir))


def description_term_search(spark, sf_dir):
    return reports.description_term_search(_store(spark, sf_dir), "restart")


def monthly_role_share(spark, sf_dir):
    return reports.monthly_role_share(_store(spark, sf_dir))


def object_size_check(spark, sf_dir):
    return reports.object_size_check(_store(spark, sf_dir))


def upload_lag_report(spark, sf_dir):
    return reports.upload_lag_report(_store(spark, sf_dir))


def catalog_from_notifications(spark, sf_dir):
    return notifications.catalog_from_notifications(_store(spark, sf_dir))


def dedupe_notifications(spark, sf_dir):
    return notifications.dedupe_notifications(_store(spark, sf_dir).notifications)


def reconcile_listing_with_notifications(spark, sf_dir):
    return notifications.reconcile_listing_with_notifications(_store(spark, sf_dir))


def late_notification_report(spark, sf_dir):
    return notifications.late_notification_report(_store(spark, sf_dir))


def approx_distinct_action_ids_per_day(spark, sf_dir):
    return approx.approx_distinct_action_ids_per_day(_store(spark, sf_dir))


def approx_top_descriptions(spark, sf_dir):
    return approx.approx_top_descriptions(_store(spark, sf_dir), 20)


def approx_description_length_quantiles(spark, sf_dir):
    return approx.approx_description_length_quantiles(_store(spark, sf_dir))



def write_parquet_log(spark, sf_dir):
    """Rewrite the valid log as tagged Parquet log objects and read them back by position."""
    from logsieve.sources.files import read_parquet_log_files
    from logsieve.sources.files import write_parquet_log as write_objects

    log = ingest.union_sources(_store(spark, sf_dir)).select(*LOG_COLUMNS)
    manifest = write_objects(log, job_folder(spark, "write_parquet_log", sf_dir))
    return read_parquet_log_files(spark, manifest)


def catalog_upsert_stream(spark, sf_dir):
    """Stream the store's notifications into the upserted catalog table and return it."""
    from logsieve.streaming.catalog import run_catalog_upsert

    return run_catalog_upsert(spark, f"{sf_dir}/store_notifications.parquet", job_folder(spark, "catalog_upsert_stream", sf_dir))


def windowed_object_events_stream(spark, sf_dir):
    """Hourly object creations, removals and bytes created per bucket, from the notification stream."""
    from logsieve.streaming.windows import object_event_windows

    return object_event_windows(
        spark, f"{sf_dir}/store_notifications.parquet", job_folder(spark, "windowed_object_events_stream", sf_dir)
    )


def windowed_action_counts_stream(spark, sf_dir):
    """Hourly action counts by record time as log objects appear in the listing."""
    from logsieve.streaming.windows import action_count_windows

    return action_count_windows(_store(spark, sf_dir), job_folder(spark, "windowed_action_counts_stream", sf_dir))


def incremental_ingest_from_notifications(spark, sf_dir):
    """Keep the log table current from the notification stream: decode created objects, drop removed ones."""
    from logsieve.streaming.ingest import run_incremental_ingest

    return run_incremental_ingest(_store(spark, sf_dir), job_folder(spark, "incremental_ingest", sf_dir))


def duplicate_object_groups(spark, sf_dir):
    """Objects that are copies or partial copies of each other, grouped transitively."""
    from logsieve.plans.mining import duplicate_object_groups as groups

    return groups(_store(spark, sf_dir))


def sniff_object_format(spark, sf_dir):
    """Per text object, the registered text loader that decodes it best and whether its tag agrees."""
    from logsieve.plans.mining import sniff_object_format as sniff

    return sniff(_store(spark, sf_dir))


def suggest_loader_for_untagged(spark, sf_dir):
    """Loader suggestions for untagged objects, learned from tagged ones and written as a proposal."""
    from logsieve.plans.mining import suggest_loader_for_untagged as suggest
    from logsieve.plans.mining import write_suggestions

    store = _store(spark, sf_dir)
    suggestions = suggest(store)
    write_suggestions(store, suggestions, job_folder(spark, "loader_suggestions", sf_dir))
    return suggestions


def log_template_mining(spark, sf_dir):
    """Records per message template of the log's descriptions, variable parts masked."""
    from logsieve.plans.mining import log_template_mining as mine

    return mine(_store(spark, sf_dir))


def object_version_history(spark, sf_dir):
    """Every version of every object, with the time for which it held."""
    from logsieve.plans.history import object_version_history as history

    return history(_store(spark, sf_dir).notifications)


def refresh_daily_report(spark, sf_dir):
    """Groups of the daily report that the objects uploaded since 1 April change."""
    from logsieve.plans.daily_report import refresh_daily_report as refresh

    folder = f"{job_folder(spark, 'daily_report', sf_dir)}/{uuid.uuid4().hex}"  # a report of its own each time
    return refresh(_store(spark, sf_dir), folder, datetime(2026, 4, 1))


def untagged_upload_alerts(spark, sf_dir):
    """Uploads that were left without a loader tag for an hour, from the notification stream."""
    from logsieve.streaming.alerts import watch_untagged_uploads

    return watch_untagged_uploads(spark, f"{sf_dir}/store_notifications.parquet", job_folder(spark, "untagged_uploads", sf_dir))


def retag_dry_run(spark, sf_dir):
    """Valid records of each object under its present loader and under the one the tagging rules choose."""
    from logsieve.plans.retag import retag_dry_run as dry_run

    return dry_run(_store(spark, sf_dir))


def schema_drift_over_time(spark, sf_dir):
    return cat.schema_drift_over_time(_store(spark, sf_dir))


def read_request_outcomes(spark, sf_dir):
    return reads.read_request_outcomes(_store(spark, sf_dir))


def read_load_by_loader(spark, sf_dir):
    return accounts.read_load_by_loader(_store(spark, sf_dir))


def audit_stored_records(spark, sf_dir):
    return accounts.audit_stored_records(_store(spark, sf_dir))


def merge_logs_by_time(spark, sf_dir):
    return timeline.merge_logs_by_time(_store(spark, sf_dir), job_folder(spark, "merged_log", sf_dir))


def user_sessions(spark, sf_dir):
    return timeline.user_sessions(_store(spark, sf_dir))


def recover_unread_logs(spark, sf_dir):
    return recovery.recover_unread_logs(_store(spark, sf_dir), job_folder(spark, "recovered_logs", sf_dir))


def ingest_growing_logs(spark, sf_dir):
    """Decode the lines that arrived since the last run and return the whole log."""
    from logsieve.streaming.growing import ingest_growing_logs as ingest_lines

    return ingest_lines(_store(spark, sf_dir), job_folder(spark, "growing_logs", sf_dir))
